"""Single-file CSV extracts of small results, for use in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenurebook.sources.files import SharedPath

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue, the reader would also parse quoted empty strings as null.
UNUSED_NULL_MARKER = "\0"


def save_extract(df: DataFrame, output_dir: str, name: str, order_by: str) -> DataFrame:
    """Write ``<output_dir>/<name>/<name>.csv`` in code-point order and read it back.

    A single task writes the file, so ``df`` should be an aggregate small enough for a spreadsheet.
    """
    spark = df.sparkSession
    extract_dir = SharedPath(spark, output_dir) / name
    sorted_df = df.repartition(1).sortWithinPartitions(order_by)
    sorted_df.write.mode("overwrite").options(**DIALECT).csv(
        str(extract_dir), compression="none"
    )
    (part_file,) = (entry for entry in extract_dir.names() if entry.startswith("part-"))
    extract_path = extract_dir / f"{name}.csv"
    (extract_dir / part_file).rename(extract_path)
    return read_extract(spark, str(extract_path), df.schema)


def read_extract(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an extract with the given schema, failing on a mismatched header or malformed record."""
    return spark.read.options(**DIALECT).csv(
        path,
        schema=schema,
        multiLine=True,
        nullValue=UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
