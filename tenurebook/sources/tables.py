"""Read source tables from ``<data_dir>/<name>.parquet``, each a Parquet file or directory.

``data_dir`` may be a comma-separated list of directories. A table is read from the first one that
contains it, so a corrected copy can override the original.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenurebook.functions.months import MonthRange
from tenurebook.sources.files import SharedPath
from tenurebook.sources.footers import SourceError, validate_file_schemas
from tenurebook.sources.monthly_table import MonthlyTable
from tenurebook.sources.schemas import MONTH_DATE_COLUMNS, SOURCE_SCHEMAS


@cache
def declared_schema(name: str) -> StructType:
    """Return the required schema of a source table."""
    return StructType.fromDDL(SOURCE_SCHEMAS[name])


def monthly_schema(name: str) -> StructType:
    """Return a source table's schema with the ``date_slice`` partition column added."""
    return StructType(list(declared_schema(name))).add("date_slice", "date")


def table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    """Resolve the path of a source table."""
    for directory in dict.fromkeys([data_dir, *data_dir.split(",")]):
        if (path := SharedPath(spark, f"{directory}/{name}.parquet")).exists():
            return path
    raise SourceError(f"{data_dir}/{name}.parquet does not exist")


def read_table(
    spark: SparkSession, data_dir: str, name: str, months: MonthRange | None = None
) -> DataFrame:
    """Read a source table's declared columns, followed by any partition columns.

    Every input file's schema is validated first. If the table is partitioned by ``date_slice``,
    partitions outside ``months`` are pruned before file listing; otherwise all rows are returned.
    """
    path = table_path(spark, data_dir, name)
    schema = declared_schema(name)
    monthly_table = MonthlyTable(spark, str(path), monthly_schema(name))
    if months and name in MONTH_DATE_COLUMNS and path.has_entry("date_slice=*"):
        df = monthly_table.read(list(months))
    else:
        df = read_unchecked(spark, data_dir, name)
    validate_file_schemas(spark, df.inputFiles(), schema)
    return df


def read_unchecked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full source table without validating its file schemas."""
    return spark.read.schema(declared_schema(name)).parquet(
        str(table_path(spark, data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a stream of the files that land in its directory.

    One file is validated up front; the streaming jobs validate each file as they process it.
    """
    path = table_path(spark, data_dir, name)
    schema = declared_schema(name)
    static_df = (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(str(path))
    )
    validate_file_schemas(spark, sorted(static_df.inputFiles())[:1], schema)
    # The streaming file source accepts a single file only as a glob pattern.
    pattern = (
        f"{str(path).rpartition('/')[0]}/{{{name}.parquet}}"
        if path.is_file()
        else str(path)
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(pattern)


def validate_source_files(spark: SparkSession, files: Sequence[str]) -> None:
    """Validate files of one source table, inferred from their path. Skip non-source files."""
    tables = {f"{name}.parquet": name for name in SOURCE_SCHEMAS}
    if matched_tables := [
        tables[part] for part in files[0].split("/") if part in tables
    ]:
        validate_file_schemas(spark, files, declared_schema(matched_tables[-1]))


def get_copy_path(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> str:
    """Return the path for a source table's copy in ``out_dir``. It must differ from the source."""
    target = SharedPath(spark, f"{out_dir}/{name}.parquet")
    if target.qualified() == table_path(spark, data_dir, name).qualified():
        raise SourceError(f"{target} is a source; write its copy into another folder")
    return str(target)
