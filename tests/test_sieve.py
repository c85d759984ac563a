"""Test that the Bloom filter has no false negatives, regardless of bitmap saturation."""

import pytest
from pyspark.sql.functions import col

from tenurebook.operators import sieve
from tests.rows import values


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    lookup_df = spark.range(0, 10_000, 10).select(col("id").cast("int"))
    split_dfs = sieve.split_by_bloom_filter(spark.range(10_000), lookup_df, ["id"])
    candidate_ids, unmatched_ids = (values(df, "id") for df in split_dfs)
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert set(candidate_ids) >= set(range(0, 10_000, 10))
    assert len(candidate_ids) < 1500


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_bloom_anti_join_is_exact_with_empty_or_saturated_bitmap(
    spark, monkeypatch, size
):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    df = spark.createDataFrame([(n,) for n in (None, 1, 1, 4, 4, 6000)], "id long")
    unmatched_df = sieve.bloom_anti_join(df, spark.range(size), ["id"])
    assert values(unmatched_df, "id") == [
        None,
        *(n for n in (1, 1, 4, 4, 6000) if n >= size),
    ]
