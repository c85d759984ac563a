"""Validation and parsing of manually maintained city-by-band CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tenurebook.functions.parsing import parse_csv_fields, parse_iso_date
from tenurebook.functions.tenure import BANDS
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.reports import MONTH_HEADERS
from tenurebook.sources.quarantine import OK

COUNT_COLUMNS = (*BANDS, "sum")
FIELDS = ("city_name", *COUNT_COLUMNS, "date_slice")
EXTRACT_KEY = ("kind", "date_slice", "city_name")

# A leading byte-order mark and a trailing carriage return, which spreadsheets add.
LINE_WRAPPING_PATTERN = r"\A\x{FEFF}|\r\z"
COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its file's ``kind``, a ``verdict`` and, if valid, its parsed values.

    The verdict is the first failed check: bad_header, bad_shape, bad_number, bad_date or bad_sum.
    """
    data_lines = lookup_join(
        lines.filter(col("line_no") > 1), _detect_file_kinds(lines), ["file_id"], "left"
    )
    raw_fields = {name: col("fields")[position] for position, name in enumerate(FIELDS)}
    parsed_fields = {
        "city_name": raw_fields["city_name"],
        **{name: _parse_count(raw_fields[name]) for name in COUNT_COLUMNS},
        "date_slice": parse_iso_date(raw_fields["date_slice"]),
    }
    band_parse_errors = [
        col(band).isNull() & (raw_fields[band] != "") for band in BANDS
    ]
    verdict = (
        when(col("kind").isNull(), "bad_header")
        .when(col("fields").isNull() | (col("city_name") == ""), "bad_shape")
        .when(greatest(col("sum").isNull(), *band_parse_errors), "bad_number")
        .when(~dayofmonth("date_slice").eqNullSafe(1), "bad_date")
        .when(sum(map(zeroifnull, BANDS)) != col("sum"), "bad_sum")
        .otherwise(OK)
    )
    return (
        data_lines.withColumn(
            "fields", parse_csv_fields(_clean_line_text(), len(FIELDS))
        )
        .withColumns(parsed_fields)
        .withColumn("verdict", verdict)
        .withColumns({name: when(col("verdict") == OK, col(name)) for name in FIELDS})
        .drop("fields")
    )


def get_latest_counts(lines: DataFrame) -> DataFrame:
    """Return the latest uploaded valid line per kind, month and city, with empty counts as 0.

    ``upload_count`` is the number of files that contain a valid line for that key.
    """
    counts = [zeroifnull(name).alias(name) for name in COUNT_COLUMNS]
    line = struct("uploaded_at", "file_id", "line_no", *counts)
    return (
        validate_lines(lines)
        .groupBy(*EXTRACT_KEY, "file_id")
        # Filtering on the verdict before grouping would make Spark parse each line once per check.
        .agg(F.max(when(col("verdict") == OK, line)).alias("line"))
        .filter(col("line").isNotNull())
        .groupBy(*EXTRACT_KEY)
        .agg(F.max("line").alias("line"), count("*").alias("upload_count"))
        .select(*EXTRACT_KEY, "line.*", "upload_count")
    )


def _detect_file_kinds(lines: DataFrame) -> DataFrame:
    kinds = [
        when(_clean_line_text() == ",".join((*FIELDS[:-1], month_header)), kind)
        for kind, month_header in MONTH_HEADERS.items()
    ]
    return lines.filter(col("line_no") == 1).select(
        "file_id", coalesce(*kinds).alias("kind")
    )


def _clean_line_text() -> Column:
    return regexp_replace("line_text", LINE_WRAPPING_PATTERN, "")


def _parse_count(text: Column) -> Column:
    return when(text.rlike(COUNT_PATTERN), text.try_cast("long"))
