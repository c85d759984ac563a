"""Build a line-level suffix array of a corpus by distributed prefix doubling.

A line's id is a 96-bit hash plus the length of its trimmed text. Blank lines are not symbols: they
belong to the preceding line. No repeat can span a line that occurs only once, so unique lines
terminate suffixes like the end of a document. Only the runs of repeated lines between them are
sorted, after deduplicating identical runs. The ``stretch`` column identifies each distinct run.

A suffix's rank is the number of suffixes that sort before it on the lines compared so far (Larsson
and Sadakane, "Faster suffix sorting"). Each step doubles that depth by pairing a rank with the one
``depth`` lines ahead. These ranks stay valid when others are refined, so a run is dropped from the
loop once none of its suffixes is tied, and later steps only process long repeats.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    btrim,
    col,
    collect_list,
    count,
    inline,
    lead,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tenurebook.llm.relational import (
    DOCUMENT_KEY,
    select_versioned_docs,
    with_exclusive_running_sum,
)
from tenurebook.operators.joins import lookup_join
from tenurebook.sources.workspace import ScratchTables

SUFFIX_KEY = ("stretch", "offset")
WHITE_SPACE = " \t\n\v\f\r"
LINE_SPLIT_PATTERN = r"\n(?=[^\S\n]*\S)"
# Running sums over ranks are computed in buckets of 2 ** SECTION_BITS.
SECTION_BITS = 18


def split_lines(text: Column) -> Column:
    """Split text into lines, each with its trailing blank lines. Rejoin them with line feeds."""
    return split(text, LINE_SPLIT_PATTERN)


def rank_bucket(rank: str) -> Column:
    """Return the index of the fixed-size bucket that contains a rank."""
    return shiftright(rank, SECTION_BITS)


def find_repeated_line_runs(docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``first_line`` and ``ids`` for each run of repeated lines, skipping null doc ids."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    logical_lines = F.filter(trimmed, lambda line, index: (line != "") | (index == 0))
    id_columns = {
        "hash": xxhash64("text"),
        "check": F.hash("text"),
        "chars": length("text"),
    }
    lines = scratch.write(
        select_versioned_docs(docs.filter(col("doc_id").isNotNull()))
        .select(*DOCUMENT_KEY, posexplode(logical_lines).alias("line", "text"))
        .withColumns(id_columns)
        .drop("text")
    )
    repeated = (
        lines.filter(col("chars") > 0).groupBy("hash").count().filter(col("count") > 1)
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    numbered_id = struct("line", struct(*id_columns).alias("id"))
    line_runs = scratch.write(
        lookup_join(lines, repeated, ["hash"], "left_semi")
        .distinct()
        .withColumn("skipped", col("line") - row_number().over(doc_window))
        .groupBy(*DOCUMENT_KEY, "skipped")
        .agg(
            F.min("line").alias("first_line"),
            sort_array(collect_list(numbered_id))["id"].alias("ids"),
        )
        .drop("skipped")
    )
    scratch.release(lines)
    return line_runs


def build_line_suffix_array(line_runs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return one row per distinct suffix of the line runs, valid while ``scratch`` is open.

    Columns: ``rank``; ``lcp``, the longest common prefix with the preceding suffix, in lines;
    ``length`` in lines; ``chars``, the length of its first line; and ``place``, the document and
    line of its first occurrence.
    """
    distinct_runs = scratch.write(
        line_runs.groupBy("ids")
        .agg(
            F.min(struct(*DOCUMENT_KEY, col("first_line").alias("line"))).alias("place")
        )
        .withColumns({"size": size("ids"), "stretch": monotonically_increasing_id()})
    )
    suffixes = distinct_runs.select(
        "*", posexplode("ids").alias("offset", "id")
    ).select(
        "stretch",
        "offset",
        "id",
        (col("size") - col("offset")).alias("length"),
        col("place")
        .withField("line", col("place.line") + col("offset"))
        .alias("place"),
    )
    ranks = scratch.write(
        _sort_suffixes(suffixes, scratch)
        .groupBy("rank", "parted_at", "length", col("id.chars").alias("chars"))
        .agg(
            count("*").alias("copies"),
            F.min(struct("place", *SUFFIX_KEY)).alias("first"),
        )
        .select("rank", "parted_at", "length", "chars", "copies", "first.*")
    )
    suffix_metadata = ranks.select("rank", "length", "chars", "place")
    return scratch.write(
        suffix_metadata.join(_compute_lcp(ranks, distinct_runs), "rank")
    )


def _sort_suffixes(suffixes: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add each suffix's final ``rank`` and ``parted_at``, the depth at which it last changed."""
    unsorted = suffixes.select(*SUFFIX_KEY, "length", col("id").alias("next"))
    unsorted = unsorted.withColumns({"rank": lit(0).cast("long"), "parted_at": lit(0)})
    steps = [
        scratch.write(_refine_ranks(unsorted, shiftright("next.hash", 52), depth=0))
    ]
    run_window = Window.partitionBy("stretch")
    depth = 1
    while (
        not steps[-1]
        .filter(unresolved := col("tied") & (col("length") >= depth))
        .isEmpty()
    ):
        next_rank = lead("rank", depth, -1).over(run_window.orderBy("offset"))
        paired = steps[-1].withColumns(
            {"next": next_rank, "open": F.max(unresolved).over(run_window)}
        )
        steps.append(
            scratch.write(
                _refine_ranks(paired.filter("open"), rank_bucket("next"), depth)
            )
        )
        depth *= 2
    # Rank and depth never decrease, so the maximum values come from a suffix's last step.
    latest = (F.max(name).alias(name) for name in ("rank", "parted_at"))
    return (
        reduce(DataFrame.union, steps)
        .groupBy(*SUFFIX_KEY)
        .agg(*latest)
        .join(suffixes, list(SUFFIX_KEY))
    )


def _refine_ranks(suffixes: DataFrame, bucket: Column, depth: int) -> DataFrame:
    """Break ties within each rank by ``next``, using counts rather than collecting suffixes."""
    counts = suffixes.groupBy("rank", "next").count()
    shifts = with_exclusive_running_sum(
        counts, ["rank"], bucket, "next", col("count"), "shift"
    )
    return lookup_join(suffixes, shifts, ["rank", "next"]).select(
        *SUFFIX_KEY,
        "length",
        (col("rank") + col("shift")).alias("rank"),
        when(col("shift") > 0, depth).otherwise(col("parted_at")).alias("parted_at"),
        (col("count") > 1).alias("tied"),
    )


def _compute_lcp(ranks: DataFrame, line_runs: DataFrame) -> DataFrame:
    """Compute each rank's longest common prefix (``lcp``) with its predecessor.

    Adjacent suffixes whose ranks diverged at depth d share at least d and fewer than 2 * d lines,
    so depths 0 and 1 need no comparison. Consecutive suffixes with consecutive predecessors reach
    the same mismatch, so only the last of them is compared, which keeps the work near linear.
    """
    predecessors = ranks.select(col("rank") + col("copies"), "stretch", "offset")
    alignment_key = ["stretch", "other", "lag"]
    alignment_window = Window.partitionBy(*alignment_key).orderBy("offset")
    chains = (
        ranks.filter(col("parted_at") > 1)
        .join(predecessors.toDF("rank", "other", "other_offset"), "rank")
        .withColumn("lag", col("other_offset") - col("offset"))
        .withColumn("chain", col("offset") - row_number().over(alignment_window))
        .groupBy(*alignment_key, "chain")
        .agg(
            F.max("offset").alias("last"),
            (2 * max_by("parted_at", "offset")).alias("reach"),
            collect_list(struct("rank", "offset")).alias("members"),
        )
    )
    for side, start in (("stretch", col("last")), ("other", col("last") + col("lag"))):
        chains = lookup_join(
            chains, line_runs.select("stretch", "ids").toDF(side, "ids"), [side]
        )
        chains = chains.withColumn(
            f"{side}_ids", F.slice("ids", start + 1, "reach")
        ).drop("ids")
    matches = zip_with("stretch_ids", "other_ids", lambda a, b: a.eqNullSafe(b))
    mismatch_offset = (
        col("last") + array_position(array_append(matches, False), False) - 1
    )
    match_ends = chains.select("members", mismatch_offset.cast("int").alias("end"))
    long_lcps = match_ends.select(inline("members"), "end").select(
        "rank", col("end") - col("offset")
    )
    short_lcps = ranks.filter(col("parted_at") <= 1).select("rank", "parted_at")
    return short_lcps.union(long_lcps).toDF("rank", "lcp")
