"""The archive of manually maintained city extracts, the only source for years before the feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from tenurebook.dataset import SalesData
from tenurebook.functions.tenure import BANDS
from tenurebook.operators.extract_archive import (
    COUNT_COLUMNS,
    EXTRACT_KEY,
    FIELDS,
    validate_lines,
    get_latest_counts,
)
from tenurebook.sources.quarantine import write_validated_rows
from tenurebook.sources.workspace import new_scratch_path


def extract_archive_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archive into ``extract_archive`` and return every line's verdict and values.

    Valid lines are written as typed rows. Invalid lines are quarantined with their raw text and
    never fail the load.
    """
    lines = validate_lines(SalesData(spark, data_dir).table("extract_lines"))
    written = write_validated_rows(
        lines, out_dir or new_scratch_path(spark, "archive"), "extract_archive"
    )
    return written.select("file_id", "line_no", "kind", "verdict", *FIELDS)


def extract_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the latest uploaded counts to one row per kind, month, city and band."""
    latest = get_latest_counts(SalesData(spark, data_dir).table("extract_lines"))
    lineage_columns = ("file_id", "upload_count")
    by_band = latest.unpivot(
        [*EXTRACT_KEY, *lineage_columns], list(BANDS), "experience", "agent_count"
    )
    return by_band.select(*EXTRACT_KEY, "experience", "agent_count", *lineage_columns)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived deal and deposit counts that exceed, or lack, a matching roster count."""
    latest = get_latest_counts(SalesData(spark, data_dir).table("extract_lines"))
    # Each window partition has at most three rows, one per extract kind.
    month_city_window = Window.partitionBy("date_slice", "city_name")
    is_roster = col("kind") == "roster"
    roster_counts = F.max(when(is_roster, struct(*COUNT_COLUMNS))).over(
        month_city_window
    )
    exceeds_roster = {name: col(name) > col("roster")[name] for name in COUNT_COLUMNS}
    mismatch_type = (
        when(col("roster").isNull(), "no_roster")
        .when(exceeds_roster["sum"], "total_exceeds")
        .when(greatest(*(exceeds_roster[band] for band in BANDS)), "band_exceeds")
    )
    return (
        latest.withColumn("roster", roster_counts)
        .select(
            *EXTRACT_KEY,
            mismatch_type.alias("finding"),
            col("sum").alias("agent_count"),
            col("roster.sum").alias("roster_count"),
        )
        .filter(~is_roster & col("finding").isNotNull())
    )
