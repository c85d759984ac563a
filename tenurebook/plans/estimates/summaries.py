"""Distinct agent counts, tenure quantiles and heavy hitters from mergeable aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange
from tenurebook.functions.property_class import class_name
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import filter_classified
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.quantiles import summarize_histogram
from tenurebook.operators.reports import count_detail_rows
from tenurebook.operators.roster import RECORDED_TENURE
from tenurebook.plans.periods import history_range
from tenurebook.sources.monthly_table import MonthlyTable
from tenurebook.sources.workspace import new_scratch_path

# A Theta sketch keeps the 2^13 smallest hashes: at most 64 KB, exact up to that many agents and
# within about 1% beyond. Unlike a HyperLogLog estimate, it doesn't depend on row order.
SKETCH_BITS = 13
TRAILING_MONTHS = 12


def approx_active_agents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: MonthRange | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Estimate monthly and trailing-year distinct agents with deals, per city and company-wide.

    The facts are scanned once to build a sketch per month and city, stored in ``agent_sketches``.
    ``months`` defaults to the two years up to ``as_of``.
    """
    months = months or history_range(as_of)
    facts = filter_classified(
        SalesData(spark, data_dir, months).facts(CommissionRule.BASE)
    )
    sketches = (
        facts.filter(col("rieltor_id").isNotNull())
        .groupBy("date_slice", "city_name")
        .agg(theta_sketch_agg("rieltor_id", SKETCH_BITS).alias("agents"))
    )
    path = f"{out_dir or new_scratch_path(spark, 'sketches')}/agent_sketches"
    table = MonthlyTable(spark, path, sketches.schema)
    table.replace(sketches, list(months))
    return estimate_agent_counts(table.read(list(months)))


def estimate_agent_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing agent counts per city and company-wide from the sketches."""
    company_sketches = sketches.groupBy(
        "date_slice", lit("company").alias("level")
    ).agg(theta_union_agg("agents", SKETCH_BITS).alias("agents"))
    city_sketches = sketches.withColumn("level", lit("city"))
    monthly_estimate = F.max(when(col("age") == 0, theta_sketch_estimate("agents")))
    trailing_estimate = theta_sketch_estimate(theta_union_agg("agents", SKETCH_BITS))
    return (
        city_sketches.unionByName(company_sketches, allowMissingColumns=True)
        .withColumn("age", explode(sequence(lit(0), lit(TRAILING_MONTHS - 1))))
        .withColumn("date_slice", add_months("date_slice", "age"))
        .groupBy("date_slice", "level", "city_name")
        .agg(
            monthly_estimate.alias("month_agents"),
            trailing_estimate.alias("trailing_agents"),
        )
        .filter(col("month_agents").isNotNull())
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal-weighted quartiles of recorded tenure per quarter and property class.

    Tenure has low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    data = SalesData(spark, data_dir)
    agents = data.roster().filter(col(RECORDED_TENURE) >= 0)
    facts = data.facts(CommissionRule.STRICT).withColumn("property_class", class_name())
    keys = ["quarter_start", "property_class"]
    histogram = (
        count_detail_rows(facts, agents, ["property_class"], [RECORDED_TENURE])
        .withColumn("quarter_start", trunc("date_slice", "quarter"))
        .groupBy(*keys, RECORDED_TENURE)
        .agg(F.sum("pairs").alias("weight"))
    )
    return summarize_histogram(
        histogram,
        keys,
        RECORDED_TENURE,
        percentiles={"p25": 25, "p50": 50, "p75": 75},
        measures=[F.sum("weight").alias("deal_count")],
    )


def approx_heavy_agents(
    spark: SparkSession, data_dir: str, min_percent: int = 5
) -> DataFrame:
    """Return accounts with at least ``min_percent`` of a listed city's deals, e.g. house accounts.

    The counts are exact: only a city's top ``100 // min_percent`` accounts can reach the
    threshold, and each task emits at most that many per city.
    """
    data = SalesData(spark, data_dir)
    facts = data.facts(CommissionRule.BASE).filter(col("rieltor_id").isNotNull())
    accounts = (
        lookup_join(facts, data.listed_cities(), ["city_name"])
        .groupBy("city_name", "rieltor_id")
        .agg(count("*").alias("estimated_deals"))
    )
    city_totals = accounts.groupBy("city_name").agg(
        F.sum("estimated_deals").alias("city_deals")
    )
    rank_window = Window.partitionBy("city_name").orderBy(
        desc("estimated_deals"), "rieltor_id"
    )
    return (
        accounts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 100 // min_percent)
        .join(city_totals, "city_name")
        .filter(col("estimated_deals") * 100 >= col("city_deals") * min_percent)
        .drop("place")
    )
