"""Validate the schema of every Parquet file in a table against its declared schema.

Spark infers the schema from one file and reads a column missing from another file as nulls, which
would silently drop that file's rows from the reports.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tenurebook.sources.files import SharedPath


class SourceError(ValueError):
    """Raised when a source table is missing, lacks a declared column or has a type mismatch."""


def validate_file_schemas(
    spark: SparkSession, files: Sequence[str], declared: StructType
) -> None:
    """Validate the files at the given URIs, raising a ``SourceError`` that names an invalid one."""
    expected = {field.name: field.dataType.simpleString() for field in declared}
    for file, actual in _get_distinct_schemas(spark, files, list(expected)):
        mismatches = [
            f"{column} should be {data_type} but is {actual.get(column, 'missing')}"
            for column, data_type in expected.items()
            if actual.get(column) != data_type
        ]
        if mismatches:
            raise SourceError(f"{unquote(file)}: {'; '.join(mismatches)}")


def _get_distinct_schemas(
    spark: SparkSession, files: Sequence[str], columns: list[str]
) -> list[tuple[str, dict[str, str]]]:
    """Return a sample file and its column types for each distinct schema of ``columns``."""
    if len(files) <= 1:
        paths = [SharedPath(spark, unquote(file)) for file in files]
        return [
            (files[0], _read_column_types(spark, str(path), path.version()))
            for path in paths
        ]
    paths_df = spark.createDataFrame(pa.table({"path": files}))
    schemas = _read_footers(
        paths_df.withColumn("content", lit(None).cast("binary")), columns
    )
    if any(types is None for _, types in schemas):
        # Only Spark can access this storage, and it has to read whole files, not just footers.
        binary_df = spark.read.format("binaryFile").load(
            [unquote(file) for file in files]
        )
        schemas = _read_footers(binary_df.select("path", "content"), columns)
    return [(file, types or {}) for file, types in schemas]


@lru_cache(maxsize=128)
def _read_column_types(
    spark: SparkSession, file: str, _version: object
) -> dict[str, str]:
    """Return a file's column types, cached per file version because reading them runs a job."""
    return dict(spark.read.parquet(file).dtypes)


def _read_footers(
    files: DataFrame, columns: list[str]
) -> list[tuple[str, dict[str, str] | None]]:
    """Read the distinct footer schemas on the executors, with ``None`` for unreadable files."""

    # Nested functions are serialized with the job, so executors don't need this package installed.
    def to_type_name(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
            return str(arrow_type)
        try:
            return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        except TypeError:
            return str(arrow_type)

    def read_types(path: str, content: bytes | None) -> list[str] | None:
        try:
            if content is None:
                file_system, location = FileSystem.from_uri(
                    path.replace("s3a://", "s3://", 1)
                )
                schema = pq.read_schema(location, filesystem=file_system)
            else:
                schema = pq.read_schema(pa.BufferReader(content))
        except (OSError, pa.ArrowException):
            return None
        actual = dict(zip(schema.names, schema.types))
        return [
            to_type_name(actual[name]) if name in actual else "missing"
            for name in columns
        ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = pa.array(
                [read_types(**file) for file in batch.to_pylist()],
                pa.list_(pa.string()),
            )
            yield pa.record_batch({"path": batch["path"], "types": types})

    footers = files.mapInArrow(read_partition, "path string, types array<string>")
    schemas = footers.groupBy("types").agg(F.min("path")).collect()
    return [(path, types and dict(zip(columns, types))) for types, path in schemas]
