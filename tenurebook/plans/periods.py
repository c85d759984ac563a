"""Default reporting periods for jobs, derived from a single business date."""

import os
from datetime import date

from tenurebook.functions.months import MonthRange, shift_month

# Schedulers set this environment variable to rerun or backfill an earlier date.
AS_OF_VARIABLE = "TENUREBOOK_AS_OF"


def business_date(as_of: date | None = None) -> date:
    """Return ``as_of``, falling back to the environment variable and then to today."""
    env_date = os.environ.get(AS_OF_VARIABLE)
    return as_of or (date.fromisoformat(env_date) if env_date else date.today())


def closed_month(as_of: date | None = None) -> date:
    """Return the last complete calendar month before the business date."""
    return shift_month(latest_month(as_of), -1)


def latest_month(as_of: date | None = None) -> date:
    """Return the calendar month containing the business date."""
    return business_date(as_of).replace(day=1)


def history_range(as_of: date | None = None) -> MonthRange:
    """Return the 24 months ending with the latest month, for year-over-year comparisons."""
    return MonthRange(shift_month(latest_month(as_of), -23), latest_month(as_of))
