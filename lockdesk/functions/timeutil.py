"""Date and print-time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def as_ts(t) -> dt.datetime:
    """A UTC timestamp parameter (naive values are read as UTC)."""
    if isinstance(t, dt.datetime):
        return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    if isinstance(t, dt.date):
        return dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc)
    s = str(t).replace("Z", "+00:00")
    v = dt.datetime.fromisoformat(s)
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def day_end(d) -> dt.datetime:
    """Midnight UTC that starts the day after ``d`` (the exclusive cutoff of an as-of date)."""
    d = as_date(d) + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def months_back_start(d, months: int) -> dt.date:
    """Same day-of-month ``months`` earlier (clamped to month end), as add_months does."""
    d = as_date(d)
    y, m = divmod(d.month - 1 - months, 12)
    y, m = d.year + y, m + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def month_start_back(d, months: int) -> dt.date:
    """First day of the month ``months`` before the month of ``d``."""
    d = as_date(d)
    y, m = divmod(d.month - 1 - months, 12)
    return dt.date(d.year + y, m + 1, 1)


def date_range(start, end) -> list[dt.date]:
    start, end = as_date(start), as_date(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def ceil_minutes(ts: Column, minutes: int = 15) -> Column:
    """First ``minutes`` boundary (UTC, from the hour) at or after ``ts``; boundaries stay put."""
    micros = F.unix_micros(ts)
    step = F.lit(minutes * 60 * 1_000_000).cast("long")
    return F.timestamp_micros(micros + F.pmod(-micros, step))


def ts_lit(t) -> Column:
    return F.lit(as_ts(t)).cast("timestamp")


def date_lit(d) -> Column:
    return F.lit(as_date(d)).cast("date")
