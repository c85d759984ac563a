"""Tenure in months and the three tenure bands used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# Employees hired on or before this day of the month are credited with the full month.
FULL_MONTH_HIRE_DAY = 10

# Maps each band label to its minimum tenure. Despite its label, "3_6" starts at 4.
BAND_STARTS = {"0_3": 0, "3_6": 4, "6_plus": 7}
LONG_PREFIX = "experience_"
BANDS = tuple(LONG_PREFIX + label for label in BAND_STARTS)
NEWCOMER_BAND = BANDS[0]


def computed_tenure(hire_date: str, month: str) -> Column:
    """Compute tenure in months as of ``month`` from the hire date; negative before the hire."""
    return expr(computed_tenure_sql(hire_date, month))


def computed_tenure_sql(hire_date: str, month: str) -> str:
    """Build the SQL expression for ``computed_tenure``."""
    month_diff = f"(year({month}) - year({hire_date})) * 12 + month({month}) - month({hire_date})"
    return f"{month_diff} + int(dayofmonth({hire_date}) <= {FULL_MONTH_HIRE_DAY})"


def tenure_band_sql(tenure: str) -> str:
    """Build the SQL expression for ``tenure_band``."""
    cases = [
        f"WHEN {tenure} >= {n} THEN '{LONG_PREFIX}{band}'"
        for band, n in BAND_STARTS.items()
    ]
    return f"CASE {' '.join(reversed(cases))} END"


def tenure_band(tenure: Column, prefix: str = LONG_PREFIX) -> Column:
    """Return the band label for a tenure, or null if the tenure is null or negative."""
    cases = [
        when(tenure >= start, prefix + label) for label, start in BAND_STARTS.items()
    ]
    return coalesce(*reversed(cases))
