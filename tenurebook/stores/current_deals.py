"""The latest version of each deal side, upserted from loads with duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange, month_of
from tenurebook.sources.monthly_table import MergedTable

DEAL_SIDE_KEY = ("deal_id", "rieltor_id", "deal_type_sell_buyer")
# Keep the highest version in this order. Listing every non-key column makes ties deterministic.
PRECEDENCE_COLUMNS = (
    "loaded_at",
    "date_deal_findep",
    "object_class",
    "city_name",
    "employee_group_0",
    "scripts_indicator",
    "note",
)
SCHEMA = """
    deal_id bigint, rieltor_id bigint, deal_type_sell_buyer string, date_deal_findep timestamp_ntz,
    city_name string, object_class string, employee_group_0 string, scripts_indicator boolean,
    note string, loaded_at timestamp_ntz, first_loaded_at timestamp_ntz, first_load_month date
"""


class CurrentDeals:
    """The table ``<out_dir>/current_deals``, with one row per deal, agent and side.

    Rows are partitioned by the month of their first load. New deals therefore land in the latest
    partition, and a batch rewrites an older one only if it corrects a deal there.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = MergedTable(
            spark, f"{out_dir}/current_deals", SCHEMA, "first_load_month"
        )

    def read(self) -> DataFrame:
        """Return the latest version of each deal side, with the timestamp of its first load."""
        return self.table.read().drop("first_load_month")

    def merge(self, batch: DataFrame) -> None:
        """Upsert rows from the deals feed. Merges are idempotent and order-independent."""
        versions = _with_month(batch.withColumn("first_loaded_at", col("loaded_at")))
        self.table.upsert(versions, DEAL_SIDE_KEY, _get_latest_versions)


def merge_deal_loads(
    spark: SparkSession, data_dir: str, out_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Upsert deals loaded in ``months`` (all by default) into ``current_deals`` and return it."""
    deals = SalesData(spark, data_dir).table("deals")
    current = CurrentDeals(spark, out_dir)
    current.merge(deals.filter(months.covers("loaded_at")) if months else deals)
    return current.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*DEAL_SIDE_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("winner"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return _with_month(latest.select(*DEAL_SIDE_KEY, "winner.*", "first_loaded_at"))


def _with_month(versions: DataFrame) -> DataFrame:
    return versions.withColumn("first_load_month", month_of("first_loaded_at"))
