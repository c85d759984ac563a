"""Deduplicate runs of lines using a corpus-wide suffix array over line ids.

Suffixes that start with the same run of lines form a suffix array interval in which every longest
common prefix (LCP) is at least as long as that run. The first occurrence in each interval is kept
and the rest are duplicates. Adjacent or overlapping duplicates are merged into maximal runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from tenurebook.llm.line_suffixes import (
    build_line_suffix_array,
    rank_bucket,
    find_repeated_line_runs,
    split_lines,
)
from tenurebook.llm.relational import (
    DOCUMENT_KEY,
    total_span_length,
    positions_to_spans,
    with_findings,
    with_exclusive_running_sum,
    remove_spans,
)
from tenurebook.sources.workspace import ScratchTables, materialize

MIN_LINES = 1
LONG_LINE_CHARS = 200


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Remove line runs that occur earlier in the same document or in one with a smaller id.

    A run qualifies if it has at least ``min_lines`` lines or is one line of at least
    ``long_line_chars`` characters. By default every duplicate line is removed, as boilerplate is
    often one short line; a higher ``min_lines`` keeps isolated short duplicates. Lines are trimmed
    for comparison. Blank lines are kept or removed with the preceding line and aren't counted.
    Replaces ``text`` and adds ``n_removed`` and the removed ``runs`` (zero-based line indices,
    end-exclusive).

    Rows with null or empty text or a null id are unchanged. Texts are never truncated. Duplicate
    rows count as one document and get the same result; different texts with the same id are ordered
    by hash. Other columns pass through unless an output column overwrites them. Empty input
    produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    with ScratchTables() as scratch:
        line_runs = find_repeated_line_runs(docs, scratch)
        suffixes = build_line_suffix_array(line_runs, scratch)
        duplicates = _find_duplicate_occurrences(line_runs, suffixes, min_lines)
        if min_lines > 1:
            duplicates = duplicates.union(
                _find_duplicate_occurrences(line_runs, suffixes, 1, long_line_chars)
            )
        merged_spans = positions_to_spans(flatten(collect_list("lines"))).alias("runs")
        duplicate_runs = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(merged_spans)
        )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        cleaned_text = array_join(
            remove_spans(split_lines(col("text")), finding["runs"]), "\n"
        )
        removed_runs = coalesce(finding["runs"], array())
        return {
            "text": when(finding["runs"].isNull(), col("text")).otherwise(cleaned_text),
            "n_removed": total_span_length(removed_runs),
            "runs": removed_runs,
        }

    return with_findings(docs, duplicate_runs, build_output_columns)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Apply ``remove_repeated_lines``, drop documents it empties and return only input columns."""
    wrapped = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated = remove_repeated_lines(wrapped, min_lines, long_line_chars)
    retained = deduplicated.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _find_first_occurrences(suffixes: DataFrame, n_lines: int) -> DataFrame:
    """Return the first occurrence in each interval of suffixes sharing an ``n_lines`` prefix."""
    starts_interval = (col("lcp") < n_lines).cast("long")
    candidates = suffixes.filter(col("length") >= n_lines)
    numbered = with_exclusive_running_sum(
        candidates, [], rank_bucket("rank"), "rank", starts_interval, "opened"
    )
    intervals = numbered.groupBy(col("opened") + starts_interval)
    return intervals.agg(F.min("place").alias("first")).select("first.*")


def _find_duplicate_occurrences(
    line_runs: DataFrame, suffixes: DataFrame, n_lines: int, min_chars: int = 0
) -> DataFrame:
    """Return the line indices (``lines``) of each duplicate run of ``n_lines`` lines.

    Only runs whose first line has at least ``min_chars`` characters are considered.
    """
    is_eligible = col("chars") >= min_chars
    return (
        line_runs.select("*", posexplode("ids.chars").alias("offset", "chars"))
        .filter(is_eligible & (size("ids") - col("offset") >= n_lines))
        .select(*DOCUMENT_KEY, (col("first_line") + col("offset")).alias("line"))
        .join(
            _find_first_occurrences(suffixes.filter(is_eligible), n_lines),
            [*DOCUMENT_KEY, "line"],
            "left_anti",
        )
        .select(
            *DOCUMENT_KEY, sequence("line", col("line") + n_lines - 1).alias("lines")
        )
    )
