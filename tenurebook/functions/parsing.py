"""Parse exported text into typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    trim,
    when,
)

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
# A quoted or unquoted CSV field. Possessive quantifiers prevent backtracking on long lines.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_legacy_date(column: str) -> Column:
    """Parse a valid yyyy-MM-dd or dd.MM.yyyy date, ignoring surrounding spaces."""
    return parse_iso_date(regexp_replace(trim(column), DOTTED_DATE_PATTERN, "$3-$2-$1"))


def parse_legacy_boolean(column: str) -> Column:
    """Parse 1, 0, true or false as a boolean, ignoring case and surrounding spaces."""
    normalized = lower(trim(column))
    return when(normalized.isin("1", "true"), True).when(
        normalized.isin("0", "false"), False
    )


def parse_csv_fields(line: Column, count: int) -> Column:
    """Split a CSV line into unquoted fields; return null unless it has ``count`` valid fields.

    Spark's ``from_csv`` silently repairs broken quoting, so it can't detect malformed lines.
    """
    well_formed = line.rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{count - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"))
    return when(well_formed, transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
