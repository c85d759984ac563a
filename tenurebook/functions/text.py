"""Comparison and normalization of manually entered text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# The abbreviation for "town" that some offices put before a city's name.
TOWN_PREFIX_PATTERN = r"^г\. "


def to_sql_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def isin_ignore_case(column: str, *values: str) -> Column:
    """Return ``isin_ignore_case_sql`` as a column expression."""
    return expr(isin_ignore_case_sql(column, *values))


def isin_ignore_case_sql(column: str, *values: str) -> str:
    """Build a case-insensitive SQL IN predicate for lowercase ``values``. Null input yields null.

    Lowercasing non-ASCII text is the most expensive step of a feed scan. Common case variants are
    compared as bytes first, so only the remaining rows need to be lowercased.
    """
    variants = [
        form for value in values for form in (value.capitalize(), value, value.upper())
    ]
    return f"({column} IN ({to_sql_literals(*variants)}) OR lower({column}) IN ({to_sql_literals(*values)}))"


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this, so it uses a Python UDF: apply it to distinct values only.
    """

    @arrow_udf("string")
    def to_nfc(values: pa.Array) -> pa.Array:
        texts = [
            value and unicodedata.normalize("NFC", value)
            for value in values.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return to_nfc(text)


def clean_city_name(name: Column) -> Column:
    """Normalize a city name's Unicode form and case, trim it and strip the town prefix."""
    trimmed = trim(translate(lower(normalize_nfc(name)), NO_BREAK_SPACE, " "))
    return regexp_replace(trimmed, TOWN_PREFIX_PATTERN, "")


def clean_person_name(name: Column) -> Column:
    """Normalize Unicode form, case, whitespace and ё in a person's name; return null if blank."""
    normalized = translate(lower(normalize_nfc(name)), "ё" + NO_BREAK_SPACE, "е ")
    return nullif(trim(regexp_replace(normalized, r"\s+", " ")), lit(""))
