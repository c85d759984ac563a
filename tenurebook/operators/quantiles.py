"""Exact histogram-based quantiles of small integers, such as day, month or deal counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and value, with the row count as ``weight``."""
    return df.groupBy(*keys, value_column).agg(count("*").alias("weight"))


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each group into the ``measures``, followed by one column per named percentile.

    A percentile is the smallest value whose cumulative weight reaches that percentage of the total.
    The windows process one row per distinct value, regardless of group size. The comparison uses
    integers to avoid floating-point error when the cumulative weight is exactly at the threshold.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "weight_so_far": F.sum("weight").over(window.orderBy(value_column)),
            "group_weight": F.sum("weight").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("weight_so_far") * 100 >= col("group_weight") * percent
        return F.min(when(meets_threshold, col(value_column)))

    quantiles = [
        percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*measures, *quantiles)
