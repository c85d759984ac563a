"""Run each operator on a data directory and return a compact report for comparing runs.

Texts and token ids are reported as digests. The operators themselves return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tenurebook.llm.chat_trees import build_chat_trees, read_chat_trees
from tenurebook.llm.decontamination import find_contamination
from tenurebook.llm.language_id import identify_language, train_language_id
from tenurebook.llm.line_dedup import remove_repeated_lines
from tenurebook.llm.minhash import find_near_duplicates
from tenurebook.llm.packing import pack_pieces
from tenurebook.llm.shingles import SimilarityConfig
from tenurebook.llm.substring_dedup import remove_repeated_passages
from tenurebook.llm.suffix_dedup import remove_repeated_bytes
from tenurebook.llm.tables import read_corpus_table
from tenurebook.llm.tokenizing import tokenize_pieces, tokenizer_path
from tenurebook.llm.top_k import build_index, quantise, search
from tenurebook.llm.toxicity import score_toxicity, train_toxicity

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component (three-word shingles, threshold 0.85)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five neighbours of every fiftieth vector by quantised inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text and removal counts after dropping later copies of line runs."""
    deduped = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_removed", size("runs").cast("long").alias("n_runs"), "text"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out a third of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = train_language_id(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss text after a round trip through its prefix tree."""
    tokenizer = tokenizer_path(CHAT_TOKENIZER)
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return read_chat_trees(build_chat_trees(turns, tokenizer), tokenizer).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position when packed into sequences of up to 2,048 tokens."""
    pieces = chunk_documents(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, adding a checksum of the token ids."""
    tokenizer = tokenizer_path(DOCUMENT_TOKENIZER)
    pieces = tokenize_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of 13+ words found in an earlier one."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(
        docs, train_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicated substrings of at least 200 bytes."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
