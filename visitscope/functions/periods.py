"""Calendar periods as half-open date ranges.

Filters are written as ranges on the stored column (``c >= start AND
c < end``) rather than as ``year(c) = y``, so Parquet statistics and
partition pruning can use them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The reporting date: the given one, or today in UTC."""
    if as_of is None:
        return today_utc()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic: ``day`` must be a month start."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def full_months(as_of: dt.date | str | None, months: int) -> tuple[dt.date, dt.date]:
    """The last ``months`` full calendar months before as_of's month, as [start, end)."""
    end = month_start(resolve_as_of(as_of))
    return add_months(end, -months), end


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_range(month: dt.date | str) -> tuple[dt.date, dt.date]:
    start = month_start(as_date(month))
    return start, add_months(start, 1)


def in_range(col: Column | str, bounds: tuple[dt.date, dt.date]) -> Column:
    """``start <= col < end`` on a date column."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = bounds
    return (c >= F.lit(start)) & (c < F.lit(end))


def in_range_ntz(col: Column | str, bounds: tuple[dt.date, dt.date]) -> Column:
    """``start <= col < end`` on a local wall-clock timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = bounds
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


def days_between(bounds: tuple[dt.date, dt.date]) -> int:
    start, end = bounds
    return (end - start).days


def month_of(col: Column | str) -> Column:
    """First day of the calendar month of a date or local timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def week_of(col: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def month_index(col: Column | str) -> Column:
    """Months since year 0 of a date, so consecutive months differ by one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c).cast("long") * 12 + F.month(c).cast("long") - 1
