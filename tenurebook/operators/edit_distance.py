"""Fuzzy join on edit distance without a cross join.

If a name is split into ``max_edits + 1`` segments, at least one appears unchanged in any matching
text, shifted by at most ``max_edits`` positions. An equi-join on segments therefore generates
candidates with no false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
)

from tenurebook.operators.joins import lookup_join

SEGMENT_JOIN_KEY = ["name_length", "piece_no", "piece"]


def fuzzy_join(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """Join rows whose ``text`` and ``name`` are at most ``max_edits`` apart, adding ``distance``.

    The result is deduplicated, so each matching pair of distinct rows appears once.
    """
    segment_indices = _explode_range(lit(0), lit(max_edits))
    indexed = (
        names.withColumn("piece_no", segment_indices)
        .withColumn("name_length", F.length("name"))
        .withColumn("piece", _extract_segment("name", max_edits + 1, lit(0)))
    )
    length = F.length("text")
    probes = (
        texts.withColumn(
            "name_length", _explode_range(length - max_edits, length + max_edits)
        )
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", _explode_range(lit(-max_edits), lit(max_edits)))
        # Edits before the segment account for its shift; edits after it, for the remaining length difference.
        .filter(
            F.abs("shift") + F.abs(length - col("name_length") - col("shift"))
            <= max_edits
        )
        .withColumn("piece", _extract_segment("text", max_edits + 1, col("shift")))
    )
    return (
        lookup_join(probes, indexed, SEGMENT_JOIN_KEY)
        .drop(*SEGMENT_JOIN_KEY, "shift")
        .withColumn("distance", levenshtein("text", "name", max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def _extract_segment(column: str, num_segments: int, shift: Column) -> Column:
    """Extract segment ``piece_no`` using the bounds for ``name_length``, offset by ``shift``."""
    start, end = (
        floor((col("piece_no") + boundary) * col("name_length") / num_segments).cast(
            "int"
        )
        for boundary in (0, 1)
    )
    return when(start + shift >= 0, substring(column, start + shift + 1, end - start))
