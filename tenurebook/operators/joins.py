"""Skew-tolerant joins for data with a hot key, such as a shared house account.

These joins never force a broadcast or scan the data up front. Adaptive query execution (AQE) sees
the actual size of both sides after the shuffle, then broadcasts a small side or splits a skewed
partition. These functions only shape the query plan so that AQE can apply those optimizations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table, allowing AQE to split hot keys.

    Spark won't split a skewed join that shares its shuffle with an aggregate on the same keys, and
    most lookups are such aggregates. Adding a hash to the join keys gives the join its own shuffle.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match; wrap
    the keys in a single struct column for a null-safe join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"the rows of a {how} join can't be split")
    # Equal numbers of different widths hash differently, so cast both sides to the wider type.
    key_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = F.hash(*(col(key.name).cast(key.dataType) for key in key_schema))
    rows, lookup = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return rows.join(lookup, ["_key_hash", *keys], how).drop("_key_hash")


def shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, for when both sides grow with the data.

    Spark estimates a side's size from its source files, even if its rows have since been exploded
    a hundredfold, and would otherwise collect them all in one process to broadcast them.
    """
    return lookup_join(rows, lookup.hint("merge"), keys, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rebalance the left side, then run an inner join that may fan out.

    Spark splits a hot key only along map task boundaries, and files sorted by the key would put it
    in a single task. Round-robin partitioning also spreads exact duplicates, and Spark sorts
    before repartitioning, so task retries are deterministic.
    """
    return lookup_join(left.hint("rebalance"), right, keys)
