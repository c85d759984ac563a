"""Deal facts: the qualifying rows of both deal feeds, conformed to a common schema.

Everything before ``aggregate_agent_activity`` is stateless, so it also works on streams.

A feed may be partitioned by the month of its date column, as ``date_slice=<month>``. Monthly reports
then read a single partition. Partition pruning matters most for local deals, because Spark doesn't
skip Parquet row groups when filtering on a timestamp without time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tenurebook.functions.months import MonthRange, month_of
from tenurebook.functions.property_class import (
    class_flags,
    aggregate_class_flags,
    is_classed,
)
from tenurebook.functions.rules import (
    CommissionRule,
    is_counted_deposit,
    is_interregional_fact,
    is_local_fact,
)
from tenurebook.operators.roster import AGENT_MONTH_KEY

LOCAL = "local"
INTERREGIONAL = "interregional"


def local_facts(deals: DataFrame, months: MonthRange | None = None) -> DataFrame:
    """Return the booked purchases and sales from the local feed."""
    return _conform_feed(deals, LOCAL, "date_deal_findep", is_local_fact(), months)


def interregional_facts(
    commissions: DataFrame, rule: CommissionRule, months: MonthRange | None = None
) -> DataFrame:
    """Return the commission lines that satisfy the rule, timestamped at midnight."""
    predicate = is_interregional_fact(rule)
    return _conform_feed(
        commissions, INTERREGIONAL, "date_close_month", predicate, months
    )


def deal_facts(
    deals: DataFrame,
    commissions: DataFrame,
    rule: CommissionRule,
    months: MonthRange | None = None,
) -> DataFrame:
    """Union the facts from both feeds without deduplicating."""
    return local_facts(deals, months).unionByName(
        interregional_facts(commissions, rule, months)
    )


def filter_classified(facts: DataFrame) -> DataFrame:
    """Keep facts in one of the five property classes, which excludes types such as garages."""
    return facts.filter(is_classed())


def counted_deposits(
    deposits: DataFrame,
    months: MonthRange | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Return qualifying deposits with their month. ``predicate`` overrides the default rule."""
    if months:
        deposits = deposits.filter(months.covers("date_deposit"))
    qualifying = deposits.filter(
        is_counted_deposit() if predicate is None else predicate
    )
    return qualifying.withColumn("date_slice", month_of("date_deposit"))


def aggregate_agent_activity(facts: DataFrame) -> DataFrame:
    """Aggregate classified facts per month and agent: deal count, first deal date and class flags.

    Partial aggregation runs before the shuffle, so an agent with a large share of the facts
    doesn't skew downstream joins.
    """
    return (
        filter_classified(facts)
        .filter(col("rieltor_id").isNotNull())
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            count("*").alias("deal_count"),
            F.min("deal_date").alias("first_deal_date"),
            *aggregate_class_flags(),
        )
    )


def with_deal_counts(agent_months: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``deal_count`` (0 if there are no deals) and ``active`` to distinct agent-month rows."""
    return (
        agent_months.join(
            activity.select(*AGENT_MONTH_KEY, "deal_count"), AGENT_MONTH_KEY, "left"
        )
        .fillna({"deal_count": 0})
        .withColumn("active", col("deal_count") > 0)
    )


def _conform_feed(
    feed: DataFrame,
    source: str,
    date_column: str,
    predicate: Column,
    months: MonthRange | None,
) -> DataFrame:
    if "date_slice" not in feed.columns:
        feed = feed.withColumn("date_slice", month_of(date_column))
    elif months:
        feed = feed.filter(months.covers("date_slice"))
    if months:
        feed = feed.filter(months.covers(date_column))
    return feed.filter(predicate).select(
        lit(source).alias("source"),
        "deal_id",
        col(date_column).cast("timestamp_ntz").alias("deal_date"),
        "date_slice",
        "city_name",
        "rieltor_id",
        *(flag.alias(name) for name, flag in class_flags().items()),
        "scripts_indicator",
        "object_class",
        "loaded_at",
    )
