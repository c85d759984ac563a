"""Audits of late-arriving deals and their impact on stored, closed months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, count_if, when

from tenurebook.dataset import SalesData
from tenurebook.functions.aggregates import sum_if
from tenurebook.functions.months import GRACE_DAYS, arrival_delay_days, is_late
from tenurebook.functions.property_class import CLASS_FLAGS
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import filter_classified
from tenurebook.operators.quantiles import build_histogram, summarize_histogram
from tenurebook.operators.roster import AGENT_MONTH_KEY


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-deal share and the p95 and p99 arrival delays per feed and month."""
    facts = SalesData(spark, data_dir).facts(CommissionRule.BASE)
    delays = facts.withColumn("delay", arrival_delay_days("date_slice", "loaded_at"))
    keys = ["source", "date_slice"]
    total_count = F.sum("weight")
    late_count = sum_if("weight", col("delay") > GRACE_DAYS)
    return summarize_histogram(
        build_histogram(delays, keys, "delay"),
        keys,
        "delay",
        percentiles={"grace_days_95": 95, "grace_days_99": 99, "max_delay": 100},
        measures=[
            total_count.alias("fact_count"),
            late_count.alias("late_count"),
            (late_count / total_count).alias("late_share"),
        ],
    )


def slice_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent-months that would be added or gain class flags on refreshing closed months."""
    data = SalesData(spark, data_dir)
    late = col("late")
    late_only_flags = [
        when(bool_and(when(col(flag), late)), flag) for flag in sorted(CLASS_FLAGS)
    ]
    return (
        filter_classified(data.facts(CommissionRule.BASE))
        .withColumn("late", is_late("date_slice", "loaded_at"))
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            when(bool_and(late), "added").otherwise("changed").alias("change_kind"),
            concat_ws(",", *late_only_flags).alias("gained_flags"),
            count_if(late).alias("late_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("gained_flags") != "")
        .join(data.seats(), AGENT_MONTH_KEY)
    )
