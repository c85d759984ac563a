"""Gap filling for sparse time series aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_column: str,
    steps: Column,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return one row per series and element of ``steps``, zero-filling counts for missing steps.

    ``df`` must have at most one row per series and step, and ``steps`` is an array that may depend
    on the keys. Each series is collected into one row, so steps should be bounded, as in a calendar.
    """
    points = map_from_entries(collect_list(struct(step_column, struct(*count_columns))))
    series = df.groupBy(*keys).agg(points.alias("points"))
    point = try_element_at("points", col(step_column))
    filled_counts = [zeroifnull(point[name]).alias(name) for name in count_columns]
    return series.withColumn(step_column, explode(steps)).select(
        *keys, step_column, *filled_counts
    )
