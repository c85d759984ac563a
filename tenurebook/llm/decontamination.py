"""Detect and remove benchmark contamination in training documents, using only built-in functions.

The benchmark's word n-grams are normalised and broadcast as a hash index. Each document n-gram is
looked up by hash during the scan, and candidate matches are verified against the actual words to
rule out collisions. Only matches are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tenurebook.llm.relational import (
    DOCUMENT_KEY,
    total_span_length,
    positions_to_spans,
    select_versioned_docs,
    with_findings,
    remove_spans,
)
from tenurebook.sources.workspace import materialize

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WINDOW_WORDS = 10
# A larger n-gram index is not broadcast; it falls back to a shuffle join with the same result.
MAX_BROADCAST_BYTES = 256 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Adds ``n_words``, ``n_hit`` (words covered by a matching n-gram), their ``spans`` (zero-based
    word indices, end-exclusive), and ``items``, the sorted ids of the matching items.

    Null text has no words, and an item without words has no n-grams. Texts are never truncated.
    Every row gets a result, including duplicate rows and rows with a null or non-unique id. Item
    ids are deduplicated; an item with a null id still matches. Other columns pass through unless
    an output column overwrites them. An empty benchmark matches nothing, and empty input produces
    empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    matches = _find_ngram_matches(
        select_versioned_docs(docs),
        _build_ngram_index(benchmark, window_words),
        max_broadcast_bytes,
    )
    positions = when(
        col("items").isNotNull(), sequence("at", col("at") + col("width") - 1)
    )
    findings = matches.groupBy(*DOCUMENT_KEY).agg(
        F.max("n_words").cast("long").alias("n_words"),
        positions_to_spans(flatten(collect_set(positions))).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )
    findings = findings.withColumn("n_hit", total_span_length(col("spans")))
    columns = ("n_words", "n_hit", "spans", "items")
    return with_findings(
        docs, findings, lambda finding: {name: finding[name] for name in columns}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    annotated = find_contamination(_wrap_in_struct(docs), benchmark, window_words)
    return annotated.filter(col("n_hit") == 0).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators, preserving all rows and columns."""
    annotated = find_contamination(_wrap_in_struct(docs), benchmark, window_words)
    prefix = regexp_extract("row.text", f"^[{SEPARATORS}]*", 0)
    words = regexp_extract_all("row.text", lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    cleaned_text = concat(prefix, array_join(remove_spans(words, col("spans")), ""))
    text = when(col("n_hit") > 0, cleaned_text).otherwise(col("row.text"))
    return annotated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy all columns into a ``row`` struct so that output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _extract_words() -> Column:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{SEPARATORS}]+"), 0).alias("words")


def _build_ngram_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build one row per ``hash``, with ``grams`` mapping its n-grams to their item ids."""
    width = least(size("words"), lit(window_words))
    ngrams = (
        benchmark.select("item_id", _extract_words())
        .filter(size("words") > 0)
        .withColumn("at", explode(sequence(lit(0), size("words") - width)))
        .groupBy(F.slice("words", col("at") + 1, width).alias("gram"))
        .agg(collect_set("item_id").alias("items"))
    )
    ngram_map = map_from_entries(collect_list(struct("gram", "items")))
    # Each word and id adds at most 16 bytes of overhead in the broadcast table.
    payload_bytes = octet_length(to_json(struct("gram", "items")))
    entry_bytes = 128 + payload_bytes + 16 * (size("gram") + size("items"))
    by_hash = ngrams.groupBy(xxhash64("gram").alias("hash"))
    return materialize(
        by_hash.agg(ngram_map.alias("grams"), F.sum(entry_bytes).alias("bytes"))
    )


def _find_ngram_matches(
    docs: DataFrame, ngram_index: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return verified matches, plus each document's first n-grams to retain its word count."""
    gram_widths = transform(map_keys("grams"), lambda gram: size(gram))
    index_bytes, widths = ngram_index.agg(
        F.sum("bytes"), array_distinct(flatten(collect_set(gram_widths)))
    ).first()
    lookup = ngram_index.select("hash", "grams")
    if (index_bytes or 0) <= max_broadcast_bytes:
        lookup = broadcast(lookup)

    ngrams = (
        docs.select(*DOCUMENT_KEY, _extract_words())
        .select("*", posexplode_outer("words").alias("at", "word"))
        .withColumn("width", explode(lit(widths or [1])))
        .withColumn("gram", F.slice("words", col("at") + 1, col("width")))
        .select(*DOCUMENT_KEY, size("words").alias("n_words"), "at", "gram")
    )
    return (
        ngrams.join(lookup, xxhash64("gram") == col("hash"), "left")
        .withColumns({"items": try_element_at("grams", "gram"), "width": size("gram")})
        .filter(col("items").isNotNull() | (coalesce("at", lit(0)) == 0))
    )
