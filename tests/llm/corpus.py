"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "version",
    "row",
    "found",
    "node",
    "root",
    "count",
    "rank",
    "line",
    "words",
    "at",
    "hash",
    "shard",
    "bucket",
    "label",
    "task",
    "number",
    "_key_hash",
    "_value",
    "a.b",
)

Docs = list[tuple[int | None, str | None]]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def edge_case_docs(passage: str) -> Docs:
    """Return documents with null or duplicate IDs, duplicate rows, and null, blank or long text.

    Several of the documents contain ``passage``.
    """
    rng = random.Random(7)
    duplicate_doc = (9003, random_text(rng, 60))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n "),
        duplicate_doc,
        duplicate_doc,
        (9004, random_text(rng, 40)),
        (9004, f"{random_text(rng, 40)}\n{passage}"),
        (None, passage),
        (None, None),
        (-5, "É é 🏠 \x00"),
        (2**63 - 1, passage),
        (9005, f"{random_text(rng, 60_000)}\n{passage}"),
    ]


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        table(spark, docs, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow()))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    quoted_names = [f"`{name}`" for name in CONFLICTING_COLUMNS]
    assert set(to_multiset(df, *quoted_names)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
