"""Full copies of the four raw sources, partitioned by month and loaded incrementally.

The output directory can be used like any other data directory. A single-month job then reads only
that month's partition instead of scanning the full history of the raw feeds.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tenurebook.dataset import SalesData
from tenurebook.functions.months import month_of
from tenurebook.session import run_concurrently
from tenurebook.sources.monthly_table import BatchLog
from tenurebook.sources.schemas import MONTH_DATE_COLUMNS
from tenurebook.sources.tables import get_copy_path, monthly_schema


def copy_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Append rows loaded in ``[since, before)``, using ``period`` as a snapshot's load time.

    A load is identified by its start date, so start each where the previous one ended. Rerunning a
    load, after an interruption or with a later end date, overwrites only its own rows. Rows with a
    null load time belong to the load with no start date. No row is modified or dropped, and undated
    rows go to the null partition. All input files are validated before anything is written.
    """
    data, writers = SalesData(spark, data_dir), {}
    for name, date_column in MONTH_DATE_COLUMNS.items():
        df = data.table(name)
        load_time = col("period" if name == "employees" else "loaded_at")
        if since:
            df = df.filter(load_time >= since)
        if before:
            df = df.filter((load_time < before) | load_time.isNull())
        table = BatchLog(
            spark, get_copy_path(spark, data_dir, out_dir, name), monthly_schema(name)
        )
        batch = df.withColumn("date_slice", month_of(date_column))
        writers[name] = partial(table.append, batch, _get_batch_id(since))
    run_concurrently(spark, writers)


def describe_copies(
    spark: SparkSession, out_dir: str, since: date | None = None
) -> DataFrame:
    """Return the row count, distinct person count and latest load time per copied table and month.

    ``load_rows`` counts the rows from the load that starts on ``since``.
    """

    def summarize_table(name: str) -> DataFrame:
        df = BatchLog(spark, f"{out_dir}/{name}.parquet", monthly_schema(name)).read()
        if name == "employees":
            null_timestamp = lit(None).cast("timestamp_ntz")
            df = df.withColumns(
                {"rieltor_id": col("employee_id"), "loaded_at": null_timestamp}
            )
        return df.groupBy(lit(name).alias("table_name"), "date_slice").agg(
            count("*").alias("row_count"),
            count_if(col("batch_id") == _get_batch_id(since)).alias("load_rows"),
            count_distinct("rieltor_id").alias("person_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, MONTH_DATE_COLUMNS))


def _get_batch_id(since: date | None) -> int:
    return int(f"{since:%Y%m%d}") if since else 0
