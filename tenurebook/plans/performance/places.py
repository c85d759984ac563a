"""Deal counts by region and deal flows between cities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import filter_classified
from tenurebook.operators.large_groups import with_group_aggregates
from tenurebook.operators.reports import aggregate_city_flows
from tenurebook.operators.roster import AGENT_MONTH_KEY


def regional_deal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roster agents' classified deals by month and region of the deal's city.

    Deals in an unlisted city, or one without a region, are grouped under a null region. Duplicate
    names in the city directory resolve to the city with the smallest id.
    """
    data = SalesData(spark, data_dir)
    regions = (
        data.table("cities")
        .groupBy("city_name")
        .agg(
            min_by("region_name", "city_id").alias("region_name"),
            lit(True).alias("listed"),
        )
    )
    facts = filter_classified(data.facts(CommissionRule.STRICT))
    return (
        facts.join(broadcast(regions), "city_name", "left")
        .groupBy(*AGENT_MONTH_KEY, "region_name")
        .agg(
            count("*").alias("deals"),
            count_if(col("listed").isNull()).alias("unlisted"),
        )
        .join(data.seats(), AGENT_MONTH_KEY)
        .groupBy("date_slice", "region_name")
        .agg(
            F.sum("deals").alias("deal_count"),
            count("*").alias("agent_count"),
            F.sum("unlisted").alias("unlisted_count"),
        )
    )


def cross_city_deal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classified deals closed outside the agent's home city, along with the reverse flow.

    These flows reconcile the deal detail (by deal city) with the agent slice (by home city).
    """
    data = SalesData(spark, data_dir)
    flows = aggregate_city_flows(
        filter_classified(data.facts(CommissionRule.BASE)), data.roster()
    )
    city_columns = ("home_city", "deal_city")
    pair_total = F.sum("deal_count").over(
        Window.partitionBy(least(*city_columns), greatest(*city_columns))
    )
    return (
        with_group_aggregates(flows, ["home_city"], outflow=F.sum("deal_count"))
        .withColumn("return_count", pair_total - col("deal_count"))
        .withColumn("outflow_share", col("deal_count") / col("outflow"))
        .drop("outflow")
    )
