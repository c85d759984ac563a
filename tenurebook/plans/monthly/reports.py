"""Single-month reports. Each covers the month that is open on ``as_of``, today by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import CommissionRule, RosterPolicy
from tenurebook.operators.reports import (
    NAME_COLUMNS,
    SUMMARY_KEYS,
    agent_slice,
    deal_detail,
    experience_summary,
)
from tenurebook.operators.roster import COMPUTED_TENURE, RECORDED_TENURE


def month_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rule: CommissionRule = CommissionRule.STRICT,
) -> DataFrame:
    """Return roster agents' classified deals, with managers, tenures, bands and property class."""
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    return deal_detail(data.facts(rule), data.roster()).drop("date_slice")


def month_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rule: CommissionRule = CommissionRule.STRICT,
    *,
    split_namesakes: bool = False,
) -> DataFrame:
    """Count deals by tenure band for each city, pair of managers and agent name.

    ``split_namesakes`` also groups by agent id, so agents with the same name get separate rows.
    """
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    keys = (*SUMMARY_KEYS, "rieltor_id") if split_namesakes else SUMMARY_KEYS
    return experience_summary(data.facts(rule), data.roster(), keys)


def month_slice(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return agents who closed deals, with their managers, property classes and tenure bands."""
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    return agent_slice(data.activity(), data.roster())


def month_roster(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    policy: RosterPolicy = RosterPolicy.STRICT,
) -> DataFrame:
    """Return agents eligible under a roster policy, with their recorded and computed tenure."""
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    return data.roster(policy).select(
        "date_slice",
        "city_name",
        *NAME_COLUMNS,
        "rieltor_id",
        "date_employment",
        col(RECORDED_TENURE).alias("experience_metric"),
        col(COMPUTED_TENURE).alias("old_experience_month"),
    )


def month_deal_count(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rule: CommissionRule = CommissionRule.STRICT,
) -> DataFrame:
    """Return one row with the deal count of both feeds, regardless of agent or property class."""
    month = MonthRange.open_on(as_of)
    facts = SalesData(spark, data_dir, month).facts(rule)
    return facts.agg(
        lit(month.first).alias("date_slice"), count("*").alias("deal_count")
    )
