"""Row-level intermediate datasets behind the reports, for analysts to validate or build on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tenurebook.dataset import SalesData
from tenurebook.functions.property_class import class_flags, is_classed
from tenurebook.functions.rules import CommissionRule, is_interregional_fact
from tenurebook.operators.large_groups import with_group_aggregates
from tenurebook.operators.reports import POSITION_COLUMNS
from tenurebook.operators.roster import TENURE_COLUMNS


def sales_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales agents in every snapshot, with managers, both tenures and their bands."""
    agents = SalesData(spark, data_dir).roster()
    return agents.select(*POSITION_COLUMNS, "date_employment", *TENURE_COLUMNS)


def local_deal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying local purchases and sales with their five property class flags."""
    facts = SalesData(spark, data_dir).local_facts()
    return facts.drop("source", "object_class", "loaded_at")


def interregional_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each commission line qualifies as a deal under each of the three rules."""
    commissions = SalesData(spark, data_dir).table("interregional_commissions")
    rule_flags = [
        is_interregional_fact(rule).eqNullSafe(True).alias(f"rule_{rule}")
        for rule in CommissionRule
    ]
    return commissions.select("commission_id", "loaded_at", *rule_flags)


def object_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw property class per feed, with its row count and whether reports include it.

    A missing class gets null flags here, to distinguish it from a known but excluded class.
    """
    facts = SalesData(spark, data_dir).facts(CommissionRule.BASE)
    class_counts = facts.groupBy("source", "object_class").agg(
        count("*").alias("fact_count"),
        F.min("date_slice").alias("first_month"),
        F.max("date_slice").alias("last_month"),
    )
    flags = class_flags(keep_unknown=True)
    with_totals = with_group_aggregates(
        class_counts, ["source"], source_facts=F.sum("fact_count")
    )
    return with_totals.withColumns(flags).select(
        "source",
        "object_class",
        *flags,
        is_classed().eqNullSafe(True).alias("kept"),
        "fact_count",
        (col("fact_count") / col("source_facts")).alias("source_share"),
        "first_month",
        "last_month",
    )
