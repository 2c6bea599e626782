"""Time-zone helpers.

Stored times are UTC instants and the session runs in UTC.  Only the local
dashboard views (door totals since midnight, log timestamps, hour-of-day
labels, the trip-deviation rule) work in the site's zone, Europe/Berlin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BERLIN = "Europe/Berlin"


def utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime from text, a naive datetime or a date."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal of a UTC instant (naive values are read as UTC)."""
    return F.lit(utc(value))


def local_midnight_utc(now: Column, tz: str = BERLIN) -> Column:
    """The UTC instant of 00:00 local time on ``now``'s local date."""
    return F.to_utc_timestamp(F.date_trunc("day", F.from_utc_timestamp(now, tz)), tz)


def local_date(time: Column, tz: str = BERLIN) -> Column:
    return F.to_date(F.from_utc_timestamp(time, tz))


def local_hour(time: Column, tz: str = BERLIN) -> Column:
    return F.hour(F.from_utc_timestamp(time, tz))


def local_format(time: Column, pattern: str, tz: str = BERLIN) -> Column:
    return F.date_format(F.from_utc_timestamp(time, tz), pattern)
