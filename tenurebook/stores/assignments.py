"""SCD Type 2 history of each employee's city, department and managers, from monthly snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import shift_month
from tenurebook.functions.rules import is_snapshot_row
from tenurebook.sources.monthly_table import MergedTable
from tenurebook.sources.workspace import new_scratch_path

ASSIGNMENT_COLUMNS = ("city_name", "department_name", "hrm_id", "hsd_id", "msd_id")
SCHEMA = """
    employee_id bigint, valid_from date, valid_to date, version int, city_name string,
    department_name string, hrm_id bigint, hsd_id bigint, msd_id bigint, last_month date
"""


class AssignmentHistory:
    """The table ``<out_dir>/assignment_history``: one row per continuous assignment interval.

    Intervals are partitioned by their last month. Only those in the latest partition can be
    extended, so a new snapshot rewrites that partition, adds its own and leaves the rest untouched.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = MergedTable(
            spark, f"{out_dir}/assignment_history", SCHEMA, "last_month"
        )

    def read(self) -> DataFrame:
        """Read the intervals, versioned per employee. ``valid_to`` is exclusive, null if open."""
        return self.table.read().drop("last_month")

    def extend(self, employees: DataFrame, end_month: date) -> None:
        """Merge in the snapshots through ``end_month`` that are newer than the stored history."""
        self.table.recover()
        snapshots = employees.filter(is_snapshot_row() & (col("period") <= end_month))
        latest_month = max(self.table.months(), default=None)
        if latest_month:
            if latest_month >= end_month:
                return
            snapshots = snapshots.filter(col("period") > latest_month)

        open_months = [latest_month] if latest_month else []
        open_df = self.table.read(open_months).drop("valid_to")
        intervals = open_df.unionByName(
            _monthly_assignments(snapshots), allowMissingColumns=True
        )
        versioned = _assign_versions(
            _merge_adjacent_intervals(intervals), self.table.read()
        )
        valid_to = when(col("last_month") < end_month, add_months("last_month", 1))
        self.table.rewrite(versioned.withColumn("valid_to", valid_to), open_months)


def assignment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored history through the previous month, then merge in the latest snapshot."""
    employees = SalesData(spark, data_dir).table("employees")
    history = AssignmentHistory(
        spark, out_dir or new_scratch_path(spark, "assignments")
    )
    (latest,) = employees.filter(is_snapshot_row()).agg(F.max("period")).first()
    if latest:
        history.extend(employees, shift_month(latest, -1))
        history.extend(employees, latest)
    return history.read()


def _monthly_assignments(snapshots: DataFrame) -> DataFrame:
    """Build a one-month interval per employee and snapshot.

    Multiple primary positions are deduplicated to the first in ascending order, nulls last.
    """
    order = [
        expr for name in ASSIGNMENT_COLUMNS for expr in (col(name).isNull(), col(name))
    ]
    return (
        snapshots.filter(col("employee_status_priority"))
        .groupBy("employee_id", col("period").alias("valid_from"))
        .agg(F.min(struct(*order)).alias("post"))
        .select(
            "employee_id",
            "valid_from",
            col("valid_from").alias("last_month"),
            *(f"post.{name}" for name in ASSIGNMENT_COLUMNS),
        )
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals with equal assignments. Assumes at most one per employee-month."""
    window = Window.partitionBy("employee_id").orderBy("valid_from")
    assignment = struct(*ASSIGNMENT_COLUMNS)
    is_adjacent = add_months(lag("last_month").over(window), 1) == col("valid_from")
    is_continuation = is_adjacent & (lag(assignment).over(window) == assignment)
    return (
        intervals.withColumn("starts", when(is_continuation, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(window))
        .groupBy("employee_id", "run", *ASSIGNMENT_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_month").alias("last_month"),
            F.max("version").alias("version"),
        )
    )


def _assign_versions(intervals: DataFrame, existing: DataFrame) -> DataFrame:
    """Number unversioned intervals, continuing from each employee's highest stored version."""
    max_versions = existing.groupBy("employee_id").agg(F.max("version").alias("used"))
    window = Window.partitionBy("employee_id").orderBy("valid_from")
    version_offset = count_if(col("version").isNull()).over(window)
    version = (coalesce("used", lit(0)) + version_offset).cast("int")
    return intervals.join(max_versions, "employee_id", "left").withColumn(
        "version", version
    )
