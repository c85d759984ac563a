"""Deposit history across the legacy and current systems, deduplicated to one row per deposit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tenurebook.dataset import SalesData
from tenurebook.functions.months import month_of
from tenurebook.operators.legacy import conform_legacy_deposits
from tenurebook.sources.monthly_table import MergedTable
from tenurebook.sources.workspace import new_scratch_path

DEPOSIT_COLUMNS = (
    "deposit_id",
    "rieltor_id",
    "date_deposit",
    "city_name",
    "deposit_status",
)
# Keep the highest row in this order. Legacy rows have no load time, so current rows rank higher.
PRECEDENCE_COLUMNS = (
    "loaded_at",
    "date_deposit",
    "deposit_status",
    "rieltor_id",
    "city_name",
)
SCHEMA = """
    deposit_id bigint, rieltor_id bigint, date_deposit date, city_name string,
    deposit_status string, loaded_at timestamp_ntz, in_legacy boolean, date_slice date
"""


class DepositHistory:
    """The table ``<out_dir>/deposit_history``. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = MergedTable(spark, f"{out_dir}/deposit_history", SCHEMA)

    def read(self) -> DataFrame:
        """Return each deposit with its source system and whether it exists in both systems."""
        is_current = col("loaded_at").isNotNull()
        return self.table.read().select(
            *DEPOSIT_COLUMNS,
            when(is_current, "current").otherwise("legacy").alias("origin"),
            (is_current & col("in_legacy")).alias("in_both"),
        )

    def merge_legacy(self, export: DataFrame) -> None:
        """Upsert the rows from the legacy export that have a parseable date."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        deposits = conform_legacy_deposits(export).withColumn(
            "loaded_at", null_timestamp
        )
        self._merge(deposits.withColumn("in_legacy", lit(True)))

    def merge_current(self, deposits: DataFrame) -> None:
        """Upsert rows from the deposits feed."""
        self._merge(deposits.withColumn("in_legacy", lit(False)))

    def _merge(self, deposits: DataFrame) -> None:
        candidates = _with_month(
            deposits.select(*DEPOSIT_COLUMNS, "loaded_at", "in_legacy")
        )
        self.table.upsert(candidates, ["deposit_id"], _deduplicate_deposits)


def deposit_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the legacy deposits, upsert the current feed and return the history."""
    data = SalesData(spark, data_dir)
    export = data.table("legacy_deposits")
    deposits = data.table("deposits")
    history = DepositHistory(
        spark, out_dir or new_scratch_path(spark, "deposit-history")
    )
    history.merge_legacy(export)
    history.merge_current(deposits)
    return history.read()


def _deduplicate_deposits(candidates: DataFrame) -> DataFrame:
    deduplicated = candidates.groupBy("deposit_id").agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("winner"),
        bool_or("in_legacy").alias("in_legacy"),
    )
    return _with_month(deduplicated.select("deposit_id", "winner.*", "in_legacy"))


def _with_month(deposits: DataFrame) -> DataFrame:
    return deposits.withColumn("date_slice", month_of("date_deposit"))
