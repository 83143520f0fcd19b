"""Date expressions. Sessions run in UTC, so a timestamp's date is its UTC day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import as_col

#: The play period covered by the raw logs.
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2025, 3, 31)


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in the session zone (UTC for every job)."""
    return F.to_date(as_col(ts))


def date_id(d) -> Column:
    """``yyyymmdd`` integer key of a date."""
    d = as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_id(key) -> Column:
    """Date of a ``yyyymmdd`` integer key."""
    return F.to_date(as_col(key).cast("string"), "yyyyMMdd")


def day_range_filter(day_col, start: dt.date, end: dt.date) -> Column:
    """Inclusive day range test on a date column."""
    return as_col(day_col).between(F.lit(start), F.lit(end))


def timestamp_range_filter(ts_col, start: dt.date, end: dt.date) -> Column:
    """Half-open instant range covering the UTC days ``start`` to ``end``.

    Written on the raw timestamp so that Parquet row-group statistics can skip data.
    """
    lo = dt.datetime.combine(start, dt.time(0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    c = as_col(ts_col)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def month_start(d) -> Column:
    return F.trunc(as_col(d), "month")
