"""Monthly CSV extracts of agent counts by city and tenure band: all, with deals, with deposits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange
from tenurebook.operators.facts import counted_deposits
from tenurebook.operators.reports import MONTH_HEADERS, count_agents_by_city_band
from tenurebook.sources.csv_extract import save_extract
from tenurebook.sources.workspace import new_scratch_path


def export_roster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the month's agent headcount to ``roster_extract`` and return the file's rows."""
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    return write_city_extract("roster", data.roster(), None, out_dir)


def export_deals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write counts of agents with a classified deal, by roster city, to ``deals_extract``."""
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    return write_city_extract("deals", data.roster(), data.activity(), out_dir)


def export_deposits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    deposit_test: Column | None = None,
) -> DataFrame:
    """Write counts of agents who took a deposit to ``deposits_extract``.

    ``deposit_test`` is a predicate on the deposits table that overrides the default filter.
    """
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    deposits = counted_deposits(data.table("deposits"), data.months, deposit_test)
    return write_city_extract("deposits", data.roster(), deposits, out_dir)


def write_city_extract(
    kind: str, agents: DataFrame, events: DataFrame | None, out_dir: str | None
) -> DataFrame:
    """Write counts of all agents, or those with events, to ``<kind>_extract`` and read it back."""
    counts = count_agents_by_city_band(agents, events).withColumnRenamed(
        "date_slice", MONTH_HEADERS[kind]
    )
    folder = out_dir or new_scratch_path(agents.sparkSession, "extract")
    return save_extract(counts, folder, f"{kind}_extract", order_by="city_name")
