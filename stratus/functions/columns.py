"""Scalar column helpers: NaN handling, UTC literals, calendar keys."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so aggregates skip it as they skip nulls."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def as_date(value: date | str) -> date:
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, datetime):
        return value.date()
    return date.fromisoformat(str(value))


def utc_midnight(day: date | str) -> datetime:
    d = as_date(day)
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def utc_lit(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)


def day_range_filter(ts: Column | str, start: date | str, end: date | str) -> Column:
    """``start 00:00 UTC <= ts < (end + 1 day) 00:00 UTC``: both end days whole."""
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = utc_midnight(start)
    hi = utc_midnight(as_date(end) + timedelta(days=1))
    return (col >= utc_lit(lo)) & (col < utc_lit(hi))


def hour_of(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", col)


def hour_bit(ts: Column | str) -> Column:
    """An integer with only the bit of the hour set (0 to 23), so that one number can hold the hours of a day."""
    return F.call_function("shiftleft", F.lit(1), F.hour(ts))
