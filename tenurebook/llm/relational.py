"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# Composite document key. Ids may be null or duplicated, so it includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "version")


def version() -> Column:
    """Return a hash of ``text``, aliased as ``version``."""
    return xxhash64("text").alias("version")


def select_versioned_docs(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id``, ``version`` and ``text``."""
    return docs.select(col("doc_id").cast("long"), version(), "text")


def hint_text_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow document metadata being joined to the texts.

    The metadata grows with the corpus and compresses so well that its file size can't justify a
    broadcast. Building a hash table from it in each partition also avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def with_findings(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` (at most one row per document) to ``docs`` and derive columns from it.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. All other
    columns pass through, regardless of their names.
    """
    key_col, result_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("version", "found")
    )
    row = col(result_col)
    join_condition = col("doc_id").eqNullSafe(row["doc_id"]) & (
        col(key_col) == row["version"]
    )
    result_structs = hint_text_join(results.select(struct("*").alias(result_col)))
    joined = docs.withColumn(key_col, version()).join(
        result_structs, join_condition, "left"
    )
    return joined.withColumns(build_columns(row)).drop(key_col, result_col)


def with_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_col: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the preceding rows in each group.

    Rows are ordered by ``bucket``, then ``order_col``. Groups may be huge, so each bucket is summed
    separately: a task sees at most one bucket's rows, or one row per bucket of a group.
    """
    df = df.withColumns({"_section": bucket, "_value": value})
    keys = [*group_cols, "_section"]

    def sum_preceding(cols: Sequence[str], order_by: str) -> Column:
        w = (
            Window.partitionBy(*cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_value").over(w) - col("_value")

    totals = df.groupBy(*keys).agg(F.sum("_value").alias("_value"))
    joined = df.join(
        totals.select(*keys, sum_preceding(group_cols, "_section").alias(name)), keys
    )
    return joined.withColumn(name, col(name) + sum_preceding(keys, order_col)).drop(
        "_section", "_value"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions into spans with a ``start`` and an exclusive ``end``."""

    def to_spans(ordered: Column) -> Column:
        starts = F.filter(
            ordered, lambda pos, i: ~get(ordered, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            ordered, lambda pos, i: ~get(ordered, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
        )

    return evaluate_once(sort_array(array_distinct(positions)), to_spans)


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def remove_spans(values: Column, spans: Column) -> Column:
    """Remove the array elements covered by ``spans``, which must be sorted and zero-based."""

    def slice_between_spans(array: Column) -> Column:
        starts = concat(F.array(lit(0)), spans["end"])
        ends = concat(spans["start"], F.array(size(array)))
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(array, a + 1, b - a))
        )

    return evaluate_once(values, slice_between_spans)
