"""Stratified sampling of deals for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tenurebook.dataset import SalesData
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.large_groups import with_group_row_number
from tenurebook.sources.workspace import materialize

# Sample keys are counted in 2^7 equal-width buckets to find each stratum's quota cutoff.
SAMPLE_KEY_RANGE_BITS = 7


def deal_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample 1 in ``one_in`` local deals per month and city, with at least one per stratum.

    Each deal gets a hash as its sample key, and the smallest keys are selected. The sample is
    deterministic for the same deals and seed, regardless of row order or duplicates.
    """
    facts = SalesData(spark, data_dir).local_facts()
    deals = materialize(facts.select("date_slice", "city_name", "deal_id").distinct())
    keyed_deals = deals.select(
        struct("date_slice", "city_name").alias("stratum"), "deal_id"
    )
    keyed_deals = keyed_deals.withColumn(
        "lot", xxhash64(lit(seed), "stratum", "deal_id")
    )
    ranked = with_group_row_number(
        _prune_sample_candidates(keyed_deals, one_in),
        "stratum",
        ["lot", "deal_id"],
        "draw_no",
    )
    sampled = ranked.filter(col("draw_no") <= col("quota"))
    return with_group_row_number(sampled, "stratum", ["deal_id"], "sample_no").select(
        "stratum.*", col("sample_no").cast("int"), "deal_id", "stratum_size"
    )


def _prune_sample_candidates(df: DataFrame, one_in: int) -> DataFrame:
    """Keep rows up to the bucket that fills each stratum's quota, so only those need sorting."""
    df = df.withColumn(
        "lot_range", shiftrightunsigned("lot", 64 - SAMPLE_KEY_RANGE_BITS)
    )
    stratum_window = Window.partitionBy("stratum")
    cutoffs = (
        df.groupBy("stratum", "lot_range")
        .agg(
            F.sum(count("*")).over(stratum_window).alias("stratum_size"),
            F.sum(count("*"))
            .over(stratum_window.orderBy("lot_range"))
            .alias("lots_so_far"),
        )
        .withColumn("quota", ceil(col("stratum_size") / one_in))
        .filter(col("lots_so_far") >= col("quota"))
        .groupBy("stratum", "stratum_size", "quota")
        .agg(F.min("lot_range").alias("last_range"))
    )
    return lookup_join(df, cutoffs, ["stratum"]).filter(
        col("lot_range") <= col("last_range")
    )
