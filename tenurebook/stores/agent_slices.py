"""The agent slice store: agents who closed deals in each month, as of that month's last refresh."""

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange, month_index, reporting_month
from tenurebook.operators.reports import agent_slice
from tenurebook.sources.files import SharedPath
from tenurebook.sources.monthly_table import MonthlyTable
from tenurebook.sources.schemas import SLICE_SCHEMA

# An id packs the month, task and row number within the task. The 17 month bits cover year 9999.
TASK_BITS = 18
ROW_BITS = 28
# The low bits of monotonically_increasing_id that hold the row number within a task.
SPARK_ROW_BITS = 33


class MissingStoreError(LookupError):
    """Raised when the store was never created or its initial load was interrupted."""


class SliceStore:
    """The table ``<out_dir>/agent_slices``: slices with a surrogate ``id``, a folder per month.

    The store exists once its first load is complete. A marker file, written last, says so.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = MonthlyTable(
            spark, f"{out_dir}/agent_slices", f"id bigint, {SLICE_SCHEMA}"
        )
        self._marker = self.table.path / "_created"

    def exists(self) -> bool:
        """Return whether the initial load has completed, in this session or another."""
        return self._marker.exists()

    def require(self) -> None:
        """Raise ``MissingStoreError`` unless the store exists."""
        if not self.exists():
            raise MissingStoreError(f"there is no finished store at {self.table.path}")

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the given months, or all by default."""
        self.require()
        return self.table.read(months)

    def load(self, slices: DataFrame, months: Collection[date]) -> None:
        """Overwrite the given months with ``slices``, creating the store if it is missing.

        A month without slices is truncated. Other months keep their rows and ids, unless they are
        left over from an interrupted initial load.
        """
        if self.exists():
            self.table.replace(_with_surrogate_ids(slices), months)
            return
        self.table.replace(_with_surrogate_ids(slices), {*months, *self.table.months()})
        if not any(folder.names() for folder in self.table.folders(None)):
            self.table.clear(min(months, default=reporting_month()))
        self._marker.write_text()
        self.seal()

    def seal(self) -> SharedPath:
        """Return a completion marker, writing it if needed. SQL can read it, unlike ``_marker``."""
        self.require()
        sql_marker = self.table.path / "_seal" / "created"
        if not sql_marker.exists() or not sql_marker.read_text():
            sql_marker.write_text("created")
        return sql_marker


def create_store(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date | None = None
) -> DataFrame:
    """Create the store with the reporting month's slice, unless it exists, and return it."""
    store = SliceStore(spark, out_dir)
    if not store.exists():
        _recompute(store, SalesData(spark, data_dir, MonthRange.open_on(as_of)))
    return store.read()


def refresh_store(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date | None = None
) -> DataFrame:
    """Overwrite the reporting month in an existing store and return the whole store."""
    store = SliceStore(spark, out_dir)
    store.require()
    _recompute(store, SalesData(spark, data_dir, MonthRange.open_on(as_of)))
    return store.read()


def backfill_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    months: MonthRange,
    months_per_step: int = 24,
) -> DataFrame:
    """Recompute a range of months and return the whole store.

    An interrupted backfill of the same range resumes after its last completed step.
    """
    for _ in backfill_steps(spark, data_dir, out_dir, months, months_per_step):
        pass
    return SliceStore(spark, out_dir).read()


def backfill_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    months: MonthRange,
    months_per_step: int,
) -> Iterator[MonthRange]:
    """Backfill in steps of one job each, yielding each step's month range once it is written."""
    if months_per_step < 1:
        raise ValueError(f"a step takes at least one month, got {months_per_step}")
    store = SliceStore(spark, out_dir)
    checkpoint = (
        store.table.path / f"_backfill_{months.first:%Y-%m}_{months.last:%Y-%m}"
    )
    last_completed = checkpoint.read_text() if checkpoint.exists() else ""
    remaining = [month for month in months if month.isoformat() > last_completed]
    for start in range(0, len(remaining), months_per_step):
        chunk = remaining[start : start + months_per_step]
        step = MonthRange(chunk[0], chunk[-1])
        _recompute(store, SalesData(spark, data_dir, step))
        # Clear the checkpoint on completion so that the next backfill starts from the beginning.
        checkpoint.write_text("" if step.last == months.last else step.last.isoformat())
        yield step


def _recompute(store: SliceStore, data: SalesData) -> None:
    store.load(agent_slice(data.activity(), data.roster()), list(data.months))


def _with_surrogate_ids(slices: DataFrame) -> DataFrame:
    """Add surrogate ids without a shuffle. Months are always written in full, so ids are unique."""
    indexed = slices.withColumns(
        {
            "task": spark_partition_id(),
            "row": monotonically_increasing_id() % 2**SPARK_ROW_BITS,
        }
    )
    month = month_index("date_slice").cast("long")
    task = col("task")
    row = col("row")
    in_range = (task < 2**TASK_BITS) & (row < 2**ROW_BITS)
    packed = (month * 2**TASK_BITS + task) * 2**ROW_BITS + row
    error = raise_error("too many tasks, or rows in one task, to number the slices")
    return indexed.withColumn("id", when(in_range, packed).otherwise(error)).drop(
        "task", "row"
    )
