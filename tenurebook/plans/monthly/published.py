"""The monthly reports under their published names, for the month that is open on ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenurebook.plans.monthly import extracts, reports
from tenurebook.plans.monthly.close import close_month
from tenurebook.plans.monthly.routines import call_routine
from tenurebook.plans.periods import business_date


def deal_detail_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return deals with their agent, managers, tenure and class, using the strict commission rule."""
    return reports.month_detail(spark, data_dir, business_date(as_of))


def deal_detail_routine(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the deal detail from the SQL table function, which uses the looser pattern rule."""
    return call_routine(spark, data_dir, "deal_detail", business_date(as_of))


def experience_summary_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count deals by tenure band, city, managers and agent name under the strict commission rule."""
    return reports.month_summary(spark, data_dir, business_date(as_of))


def experience_summary_by_agent(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the summary with agent id as an extra grouping key, to separate same-name agents."""
    return reports.month_summary(
        spark, data_dir, business_date(as_of), split_namesakes=True
    )


def experience_summary_routine(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the summary from the SQL table function, which includes commissions of any status."""
    return call_routine(spark, data_dir, "experience_summary", business_date(as_of))


def monthly_agent_slice(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the agents who closed deals: the rows that the store persists for the month."""
    return reports.month_slice(spark, data_dir, business_date(as_of))


def agent_slice_routine(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the agent slice from the SQL table function."""
    return call_routine(spark, data_dir, "agent_slice", business_date(as_of))


def strict_roster(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the working agents under the strict roster policy."""
    return reports.month_roster(spark, data_dir, business_date(as_of))


def monthly_deal_count(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count local and interregional deals under the strict commission rule."""
    return reports.month_deal_count(spark, data_dir, business_date(as_of))


def roster_city_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Export counts of all agents by city and tenure band to CSV."""
    return extracts.export_roster(spark, data_dir, out_dir, business_date(as_of))


def deals_city_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Export counts of agents with deals by city and tenure band to CSV."""
    return extracts.export_deals(spark, data_dir, out_dir, business_date(as_of))


def deposits_city_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Export counts of agents with deposits by city and tenure band to CSV."""
    return extracts.export_deposits(spark, data_dir, out_dir, business_date(as_of))


def month_close_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the month-end close and return its manifest of row counts per output."""
    return close_month(spark, data_dir, out_dir, business_date(as_of))
