"""Repair recorded tenures using the other months of the same employment period.

Within one employment period, tenure should increase by one each month, so every record implies a
start month. When a majority of records agree on it, the rest are treated as incorrect or missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, max_by, size, when

from tenurebook.dataset import SalesData
from tenurebook.functions.months import month_index
from tenurebook.functions.rules import is_snapshot_row
from tenurebook.functions.tenure import tenure_band
from tenurebook.operators.joins import shuffle_join
from tenurebook.operators.sieve import split_by_bloom_filter
from tenurebook.sources.tables import get_copy_path
from tenurebook.sources.workspace import materialize, new_scratch_path

EMPLOYMENT_KEY = ["employee_id", "date_employment"]
MIN_VOTES = 2


def tenure_record_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of ``employees`` with repaired tenures, and return the changed records.

    The copy preserves all rows and all other values. Reports read it instead of the original when
    given ``<out_dir>,<data_dir>`` as their data directory.
    """
    output_path = get_copy_path(
        spark, data_dir, out_dir or new_scratch_path(spark, "repair"), "employees"
    )
    employees = SalesData(spark, data_dir).table("employees")
    employees_with_start = shuffle_join(
        employees, _infer_start_months(employees), EMPLOYMENT_KEY
    )
    recorded = col("experience_month")
    repaired = _repaired_tenure()
    mismatches = employees_with_start.filter(~repaired.eqNullSafe(recorded))
    changes = materialize(
        mismatches.select(
            *EMPLOYMENT_KEY, "period", "start", recorded, repaired.alias("repaired")
        ).distinct()
    )

    # Most rows need no repair and are copied without a shuffle.
    candidates, unchanged = split_by_bloom_filter(
        employees, changes, [*EMPLOYMENT_KEY, "period"]
    )
    start_months = changes.select(*EMPLOYMENT_KEY, "start").distinct()
    updated = shuffle_join(candidates, start_months, EMPLOYMENT_KEY, "left").withColumn(
        "experience_month", repaired
    )
    unchanged.unionByName(updated.drop("start")).write.mode("overwrite").parquet(
        output_path
    )
    return changes.select(
        *EMPLOYMENT_KEY,
        col("period").alias("date_slice"),
        recorded.alias("recorded_tenure"),
        col("repaired").alias("repaired_tenure"),
        tenure_band(recorded).alias("recorded_band"),
        tenure_band(col("repaired")).alias("repaired_band"),
    )


def _infer_start_months(employees: DataFrame) -> DataFrame:
    """Infer each employment period's ``start`` month index by majority vote of distinct records."""
    start = month_index("period") - col("experience_month").cast("long")
    records = employees.filter(is_snapshot_row()).select(
        *EMPLOYMENT_KEY, "period", start.alias("start")
    )
    votes = (
        records.dropna()
        .groupBy(*EMPLOYMENT_KEY, "start")
        .agg(size(collect_set("period")).alias("n"))
    )
    has_majority = (F.max("n") >= MIN_VOTES) & (2 * F.max("n") > F.sum("n"))
    return (
        votes.groupBy(*EMPLOYMENT_KEY)
        .agg(when(has_majority, max_by("start", "n")).alias("start"))
        .dropna()
    )


def _repaired_tenure() -> Column:
    """Return months since ``start``, or the recorded tenure on a null start or int overflow."""
    months_since_start = (month_index("period") - col("start")).try_cast("int")
    return coalesce(when(is_snapshot_row(), months_since_start), "experience_month")
