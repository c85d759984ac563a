"""Bloom filters for joins, so that only rows that may match need to be shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 32
WORDS_PER_PAGE = 16
# Caps the bitmap at 32 MB. Beyond eight million keys, the false positive rate increases.
MAX_PAGES = 1 << 18


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Each lookup key sets one bit in a bitmap of bounded size, and only the bitmap is broadcast. The
    lookup is read more than once, so it should be materialized.
    """
    num_pages = min(
        lookup.count() * BITS_PER_KEY // (64 * WORDS_PER_PAGE) + 1, MAX_PAGES
    )
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in key_schema))
    page_index = pmod(shiftright(key_hash, 32), lit(num_pages))
    word_index = pmod(shiftright(key_hash, 6), lit(WORDS_PER_PAGE)).cast("int")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )

    key_bits = lookup.select(
        page_index.alias("_page"), word_index.alias("word"), bit_mask.alias("bit")
    )
    words = (expr(f"bit_or(if(word = {n}, bit, 0))") for n in range(WORDS_PER_PAGE))
    # Repartition by page before aggregating so that each task doesn't build its own full bitmap.
    by_page = key_bits.hint("rebalance", "_page").groupBy("_page")
    bitmap = by_page.agg(array(*words).alias("_words"))
    probed = df.withColumn("_page", page_index).join(broadcast(bitmap), "_page", "left")
    is_set = coalesce(get("_words", word_index), lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_set).select(*df.columns), probed.filter(~is_set).select(
        *df.columns
    )


def bloom_anti_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an exact anti join, shuffling only the rows of ``df`` that pass the Bloom filter."""
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    return unmatched.unionByName(
        candidates.join(lookup.hint("merge"), list(keys), "left_anti")
    )
