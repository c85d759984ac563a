"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the ``labels`` and ``benchmark`` tables. A stage consumes the full output of the previous one, and
all but the last preserve their input columns. Run ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

In every stage, null or empty text is kept and treated as having no words, text is never truncated,
extra columns pass through regardless of name, and empty input produces empty output. Rows with a
null id are filtered on their text but never treated as duplicates. Duplicate rows are kept or
dropped together until the near-duplicate stage reduces them to one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tenurebook.llm.decontamination import drop_contaminated
from tenurebook.llm.line_dedup import drop_repeated_lines
from tenurebook.llm.minhash import drop_near_duplicates
from tenurebook.llm.packing import assemble_sequences, pack_pieces
from tenurebook.llm.reports import SEQUENCE_TOKENS, chunk_documents
from tenurebook.llm.shingles import SimilarityConfig
from tenurebook.llm.tables import read_corpus_table
from tenurebook.llm.toxicity import drop_toxic, train_toxicity
from tenurebook.session import build_session
from tenurebook.sources.workspace import (
    discard_intermediates,
    new_scratch_path,
    save_table,
)


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents this empties."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a sequence."""
    return pack_pieces(chunk_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table named after it, which the next stage reads. Tables are written
    to ``out_dir``, which defaults to a new scratch directory on the cluster's shared storage.
    """
    output_path = out_dir or new_scratch_path(spark, "corpus")
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = save_table(stage(spark, df, sf_dir), output_path, name)
    return df


def main() -> None:
    """Run the pipeline and write the final ``sequences`` table alongside the stage outputs."""
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("out_dir", help="folder for the table of each stage")
    args = parser.parse_args()
    try:
        packed_df = run(build_session(), args.data_dir, args.out_dir)
        save_table(assemble_sequences(packed_df), args.out_dir, "sequences")
    finally:
        discard_intermediates()


if __name__ == "__main__":
    main()
