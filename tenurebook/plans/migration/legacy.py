"""Migration of legacy exports to the current schema, and cutover reconciliation."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange, month_of
from tenurebook.functions.parsing import parse_legacy_date
from tenurebook.operators.legacy import (
    conform_legacy_deals,
    conform_legacy_deposits,
    filter_unparseable_dates,
)
from tenurebook.session import run_concurrently
from tenurebook.sources.workspace import new_scratch_path, save_table

# The quarter in which the legacy and current systems ran in parallel.
OVERLAP = MonthRange(date(2024, 1, 1), date(2024, 3, 1))


def legacy_deals_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write legacy deals to ``migrated_deals``, or ``quarantined_deals`` if the date is invalid."""
    legacy_deals = SalesData(spark, data_dir).table("legacy_deals")
    rejected = filter_unparseable_dates(legacy_deals, "date_deal_fin")
    return _migrate("deals", conform_legacy_deals(legacy_deals), rejected, out_dir)


def legacy_deposits_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write legacy deposits to ``migrated_deposits``, or ``quarantined_deposits`` if rejected."""
    legacy_deposits = SalesData(spark, data_dir).table("legacy_deposits")
    rejected = filter_unparseable_dates(legacy_deposits, "date_deposit")
    return _migrate(
        "deposits", conform_legacy_deposits(legacy_deposits), rejected, out_dir
    )


def legacy_cutover_reconciliation(
    spark: SparkSession, data_dir: str, months: MonthRange = OVERLAP
) -> DataFrame:
    """Return deal-agent pairs in the overlap that are missing from one system or differ in date."""
    data = SalesData(spark, data_dir)

    def read_deal_dates(table: str, date_expr: Column, alias: str) -> DataFrame:
        deal_dates = data.table(table).select(
            "deal_id", "rieltor_id", date_expr.alias(alias)
        )
        return deal_dates.filter(months.covers(alias)).withColumn(alias, to_date(alias))

    source_dfs = [
        read_deal_dates(
            "legacy_deals", parse_legacy_date("date_deal_fin"), "legacy_date"
        ),
        read_deal_dates("deals", col("date_deal_findep"), "feed_date"),
        read_deal_dates(
            "interregional_commissions", col("date_close_month"), "feed_date"
        ),
    ]
    legacy_date = col("legacy_date")
    feed_date = col("feed_date")
    mismatch_type = (
        when(feed_date.isNull(), "legacy_only")
        .when(legacy_date.isNull(), "current_only")
        .when(month_of(legacy_date) != month_of(feed_date), "month_differs")
        .otherwise("day_differs")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .filter(col("deal_id").isNotNull() & col("rieltor_id").isNotNull())
        .groupBy("deal_id", "rieltor_id")
        .agg(
            F.min(legacy_date).alias("legacy_date"), F.min(feed_date).alias("feed_date")
        )
        .filter(~legacy_date.eqNullSafe(feed_date))
        .withColumn("finding", mismatch_type)
    )


def _migrate(
    name: str, migrated: DataFrame, rejected: DataFrame, out_dir: str | None
) -> DataFrame:
    spark = migrated.sparkSession
    folder = out_dir or new_scratch_path(spark, "migration")
    writers = {
        "migrated": partial(save_table, migrated, folder, f"migrated_{name}"),
        "quarantined": partial(save_table, rejected, folder, f"quarantined_{name}"),
    }
    return run_concurrently(spark, writers)["migrated"]
