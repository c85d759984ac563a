"""Alternatives to window functions for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tenurebook.operators.joins import lookup_join
from tenurebook.sources.workspace import materialize


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates of each row's group, like ``aggregate.over(Window.partitionBy(*keys))``.

    The input is materialized once, aggregated in parallel and joined to the result.
    """
    keyed = materialize(df).withColumn("_group", struct(*keys))
    aggregated = keyed.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(keyed, aggregated, ["_group"]).drop("_group")


def with_group_row_number(
    df: DataFrame, group_key: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with the 1-based row number within each group, like ``row_number``.

    Range partitioning spreads a large group over many partitions, each numbered independently. The
    row number is the local number plus the group's row count in earlier partitions. ``group_key``
    must not be null; a struct with null fields is fine.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(group_key, *order_by)
        .sortWithinPartitions(group_key, *order_by)
        .withColumns(
            {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy(group_key).orderBy("_task")
    )
    offsets = partitioned.groupBy(group_key, "_task").agg(
        (running_count - F.max("_serial")).alias("_shift")
    )
    row_number = col("_serial") + col("_shift")
    return partitioned.join(offsets, [group_key, "_task"]).select(
        *df.columns, row_number.alias(output_column)
    )
