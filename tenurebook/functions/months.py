"""Calendar month utilities. A month is always represented by the date of its first day."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    greatest,
    last_day,
    lit,
    sequence,
    to_date,
    trunc,
)

# A month stays open for this many days after month end so that its last deals can be booked.
GRACE_DAYS = 3


def reporting_month(as_of: date | None = None) -> date:
    """Return the reporting month that is open on ``as_of`` (default: today).

    Not idempotent: the first day of a month resolves to the previous month, so resolve a date once
    and pass the result downstream.
    """
    effective_date = (as_of or date.today()) - timedelta(days=GRACE_DAYS)
    return date(effective_date.year, effective_date.month, 1)


def reporting_month_of(as_of: Column) -> Column:
    """Compute ``reporting_month`` for a date column."""
    return month_of(date_sub(as_of, GRACE_DAYS))


def shift_month(month: date, offset: int) -> date:
    """Return the month ``offset`` months later, or earlier if negative."""
    year, month_of_year = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_of_year + 1, 1)


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of month."""
    return month_index(end) - month_index(start)


def arrival_delay_days(month: Column | str, loaded_at: Column | str) -> Column:
    """Return the days from month end to ``loaded_at``, or 0 if the row arrived by month end."""
    return greatest(datediff(to_date(loaded_at), last_day(month)), lit(0))


def is_late(month: Column | str, loaded_at: Column | str) -> Column:
    """Check whether a row arrived after its month was closed."""
    return arrival_delay_days(month, loaded_at) > GRACE_DAYS


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1:
            raise ValueError(
                f"months are given by their first day, got {self.first}, {self.last}"
            )
        if self.first > self.last:
            raise ValueError(
                f"first month {self.first} is after last month {self.last}"
            )

    @classmethod
    def open_on(cls, as_of: date | None = None) -> MonthRange:
        """Return a range containing only the reporting month of ``as_of`` (default: today)."""
        month = reporting_month(as_of)
        return cls(month, month)

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def __iter__(self) -> Iterator[date]:
        return (shift_month(self.first, offset) for offset in range(len(self)))

    def covers(self, column: str) -> Column:
        """Build a range filter on a date or timestamp column that supports predicate pushdown."""
        end = shift_month(self.last, 1)
        return (col(column) >= lit(self.first)) & (col(column) < lit(end))

    def as_array(self) -> Column:
        """Return the months as an array column of dates."""
        return sequence(lit(self.first), lit(self.last), expr("INTERVAL 1 MONTH"))
