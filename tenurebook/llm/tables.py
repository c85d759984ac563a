"""Corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and select its declared columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(
        *CORPUS_COLUMNS[name]
    )
