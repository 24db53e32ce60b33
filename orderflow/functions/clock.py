"""Clock handling.

Many results depend on "now" (customer status, lookback windows, freshness).
Operators take the clock as an argument so a rerun over the same input gives
the same answer; it may be a Python ``datetime``, an ISO string read as UTC, or
a Column.  ``None`` means the wall clock of the query (``current_timestamp``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NOW = "2026-01-01 00:00:00"


def as_instant(now: str | dt.datetime | Column | None) -> Column:
    """Return ``now`` as a timestamp Column (UTC for strings and naive datetimes)."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now.cast("timestamp")
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        now = now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(now)))


def _interval(seconds: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(seconds)))


def parse_duration(value: str | int | float | dt.timedelta) -> float:
    """Seconds in a duration given as seconds, a timedelta or text like '10 minutes'."""
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    if isinstance(value, (int, float)):
        return float(value)
    amount, unit = str(value).strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return float(amount) * scale


def instant_minus(now: Column, duration: str | int | float | dt.timedelta) -> Column:
    """``now`` minus a duration, as an exact instant."""
    return now - _interval(parse_duration(duration))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def whole_minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MINUTE", start, end)


def whole_hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("HOUR", start, end)
