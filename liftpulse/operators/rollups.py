"""Hourly and daily floor rollups, their incremental refresh and live tail.

A rollup bucket holds the mean, minimum and maximum floor and the event count
of one lift in one UTC hour or day.  The stored rollup outlives the raw rows,
so the refresh recomputes only whole buckets inside a look-back window and
never touches buckets whose raw rows may have expired.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftpulse.functions import ts, utc

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
UNITS = {"hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1)}
ROLLUP_COLUMNS = ["bucket", "elevator_id", "avg_floor", "min_floor", "max_floor", "trip_count"]


def rollup(events: DataFrame, unit: str = "hour") -> DataFrame:
    """One row per lift and UTC bucket (``unit`` is ``hour`` or ``day``)."""
    return (events.groupBy(F.date_trunc(unit, "time").alias("bucket"), "elevator_id")
            .agg(F.avg("floor").alias("avg_floor"),
                 F.min("floor").alias("min_floor"),
                 F.max("floor").alias("max_floor"),
                 F.count(F.lit(1)).alias("trip_count"))
            .select(*ROLLUP_COLUMNS))


def hourly_rollup(events: DataFrame) -> DataFrame:
    return rollup(events, "hour")


def daily_rollup(events: DataFrame) -> DataFrame:
    return rollup(events, "day")


def newest_buckets(events: DataFrame, n: int, unit: str = "hour") -> DataFrame:
    """The ``n`` newest buckets; of one time, those of smaller lift ids come first.

    Only the newest rows are rolled up, going back further while buckets are
    lacking, so a long history isn't read for a few rows.
    """
    ends = events.agg(F.unix_micros(F.min("time")).alias("lo"), F.unix_micros(F.max("time")).alias("hi")).first()
    if ends["lo"] is None:
        return rollup(events, unit)
    back = 1
    while True:
        since = EPOCH + ((dt.timedelta(microseconds=ends["hi"]) // UNITS[unit]) - back) * UNITS[unit]
        newest = rollup(events.where(F.col("time") >= ts(since)), unit).orderBy(F.desc("bucket"), "elevator_id").limit(n)
        if since <= EPOCH + dt.timedelta(microseconds=ends["lo"]) or newest.count() == n:
            return newest
        back *= 8


def rollup_range(rollup_df: DataFrame, elevator_id: int, start, end) -> DataFrame:
    """One lift's buckets in the half-open range ``[start, end)``."""
    return rollup_df.where((F.col("elevator_id") == elevator_id)
                           & (F.col("bucket") >= ts(start)) & (F.col("bucket") < ts(end)))


def refresh_window(now, start_offset: dt.timedelta, end_offset: dt.timedelta,
                   unit: str) -> tuple[dt.datetime, dt.datetime]:
    """The first and last-exclusive bucket starts lying wholly in the window.

    The window is ``[now - start_offset, now - end_offset)``; a bucket is
    refreshed only when it starts at or after the window start and ends at or
    before the window end.
    """
    now = utc(now)
    step = UNITS[unit]
    lo, hi = now - start_offset, now - end_offset
    first = EPOCH + -((EPOCH - lo) // step) * step
    last = EPOCH + ((hi - EPOCH) // step) * step
    return first, max(first, last)


def refresh_rollup(stored: DataFrame, events: DataFrame, now,
                   start_offset: dt.timedelta, end_offset: dt.timedelta,
                   unit: str = "hour", raw_since=None) -> DataFrame:
    """The rollup after an incremental refresh at ``now``.

    Buckets inside the window are recomputed from ``events``; every other
    stored bucket is kept as it is, and no bucket outside the window is
    added.  ``raw_since`` is the oldest time whose raw rows still exist; a
    bucket starting before it is never recomputed.
    """
    first, last = refresh_window(now, start_offset, end_offset, unit)
    if raw_since is not None:
        first = max(first, utc(raw_since))
    if last <= first:
        return stored.select(*ROLLUP_COLUMNS)
    lo, hi = ts(first), ts(last)
    fresh = rollup(events.where((F.col("time") >= lo) & (F.col("time") < hi)), unit)
    kept = stored.where(~((F.col("bucket") >= lo) & (F.col("bucket") < hi)))
    return kept.select(*ROLLUP_COLUMNS).unionByName(fresh)


def first_raw_bucket(events: DataFrame, unit: str) -> dt.datetime | None:
    """Start of the bucket that holds the oldest raw row (None without rows)."""
    oldest = events.agg(F.unix_micros(F.date_trunc(unit, F.min("time"))).alias("t")).first()["t"]
    return None if oldest is None else EPOCH + dt.timedelta(microseconds=oldest)


def backfill_rollup(stored: DataFrame, events: DataFrame, unit: str = "hour") -> DataFrame:
    """The rollup after recomputing it over the whole raw history.

    Buckets older than the first raw row can't be recomputed and stay; all
    later ones are replaced.  Without raw rows nothing changes.
    """
    first = first_raw_bucket(events, unit)
    if first is None:
        return stored.select(*ROLLUP_COLUMNS)
    return stored.where(F.col("bucket") < ts(first)).select(*ROLLUP_COLUMNS).unionByName(rollup(events, unit))


def realtime_rollup(stored: DataFrame, events: DataFrame, unit: str = "hour") -> DataFrame:
    """Stored buckets plus the not-yet-stored tail aggregated on read.

    The split point is the end of the latest stored bucket; events at or after
    it are rolled up on the fly.  The split is one scalar, read from the
    stored rollup, so the tail filter is pushed into the event scan.
    """
    latest = stored.agg(F.max(F.unix_micros("bucket")).alias("b")).first()["b"]
    if latest is None:
        return rollup(events, unit)
    split = EPOCH + dt.timedelta(microseconds=latest) + UNITS[unit]
    tail = rollup(events.where(F.col("time") >= ts(split)), unit)
    return stored.select(*ROLLUP_COLUMNS).unionByName(tail)
