"""Sales performance by tenure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.aggregates import sum_if
from tenurebook.functions.property_class import CLASS_FLAGS
from tenurebook.functions.rules import CommissionRule
from tenurebook.functions.tenure import tenure_band
from tenurebook.operators.facts import (
    filter_classified,
    counted_deposits,
    with_deal_counts,
)
from tenurebook.operators.quantiles import build_histogram, summarize_histogram
from tenurebook.operators.reports import count_detail_rows
from tenurebook.operators.roster import AGENT_MONTH_KEY, RECORDED_TENURE, unpivot_tenure

TOTAL_LABEL = "all"


def city_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare roster, deal and deposit agent counts and shares by month, city and tenure band."""
    data = SalesData(spark, data_dir)
    deposit_agents = (
        counted_deposits(data.table("deposits")).select(*AGENT_MONTH_KEY).distinct()
    )
    active = col("active")
    took_deposit = col("took_deposit")
    return (
        data.seats_with_deals("city_name", "experience")
        .join(
            deposit_agents.withColumn("took_deposit", lit(True)),
            AGENT_MONTH_KEY,
            "left",
        )
        .groupBy("date_slice", "city_name", "experience")
        .agg(
            count("*").alias("roster_agents"),
            count_if(active).alias("deal_agents"),
            count_if(took_deposit).alias("deposit_agents"),
            count_if(active & took_deposit).alias("both_agents"),
        )
        .withColumn("deal_share", col("deal_agents") / col("roster_agents"))
        .withColumn("deposit_share", col("deposit_agents") / col("roster_agents"))
    )


def property_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals and distinct agents by month, band and property class, with all subtotals.

    Subtotal rows use null for the month and ``all`` for the band or class. An agent with
    conflicting roster rows is assigned the band of their maximum tenure.
    """
    data = SalesData(spark, data_dir)
    band = coalesce(tenure_band(F.max(RECORDED_TENURE)), lit("unknown"))
    bands = data.roster().groupBy(*AGENT_MONTH_KEY).agg(band.alias("experience"))
    class_counts = [count_if(flag).alias(flag) for flag in CLASS_FLAGS]
    agent_months = (
        filter_classified(data.facts(CommissionRule.BASE))
        .groupBy(*AGENT_MONTH_KEY)
        .agg(*class_counts, count("*").alias(TOTAL_LABEL))
        .join(bands, AGENT_MONTH_KEY)
    )

    # A cube with a distinct count would shuffle each agent-month eight times per class. Instead,
    # keep the classes as columns, so only the all-month totals need regrouping by agent.
    classes = (*CLASS_FLAGS, TOTAL_LABEL)
    band_or_total = explode(array("experience", lit(TOTAL_LABEL)))
    monthly = agent_months.withColumn("experience", band_or_total)
    overall = monthly.groupBy("experience", "rieltor_id").agg(
        *(F.sum(name).alias(name) for name in classes)
    )
    class_metrics = [
        struct(
            lit(name).alias("property_class"),
            F.sum(name).alias("deal_count"),
            count_if(col(name) > 0).alias("agent_count"),
            (F.sum(name) / F.sum(TOTAL_LABEL)).alias("class_share"),
        )
        for name in classes
    ]
    return (
        monthly.unionByName(overall, allowMissingColumns=True)
        .groupBy("date_slice", "experience")
        .agg(array(*class_metrics).alias("cells"))
        .select("date_slice", "experience", inline("cells"))
        .filter(col("deal_count") > 0)
    )


def script_usage_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows by ``scripts_indicator`` value for each month, source and band."""
    data = SalesData(spark, data_dir)
    facts = data.facts(CommissionRule.STRICT)
    is_scripted = col("scripts_indicator")
    scripted = sum_if("pairs", is_scripted)
    unscripted = sum_if("pairs", ~is_scripted)
    return (
        count_detail_rows(facts, data.roster(), ["source", is_scripted], ["experience"])
        .groupBy("date_slice", "source", "experience")
        .agg(
            scripted.alias("scripted"),
            unscripted.alias("unscripted"),
            sum_if("pairs", is_scripted.isNull()).alias("unmarked"),
            try_divide(scripted, scripted + unscripted).alias("scripted_share"),
            # Each agent has at most one scripted row per group, so this counts distinct agents.
            count_if(is_scripted).alias("scripted_agents"),
        )
    )


def tenure_productivity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deals per agent-month at each month of tenure, including months with no deals."""
    data = SalesData(spark, data_dir)
    observations = with_deal_counts(unpivot_tenure(data.roster()), data.activity())
    keys = ["measure", "tenure"]
    deal_count = col("deal_count")
    case_count = F.sum("weight")
    return summarize_histogram(
        build_histogram(observations, keys, "deal_count"),
        keys,
        "deal_count",
        percentiles={"median_deals": 50, "p90_deals": 90},
        measures=[
            case_count.alias("case_count"),
            (sum_if("weight", deal_count > 0) / case_count).alias("active_share"),
            (F.sum(deal_count * col("weight")) / case_count).alias("mean_deals"),
        ],
    )
