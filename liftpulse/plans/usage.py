"""Usage jobs over the stored floor history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.functions import short_label, ts
from liftpulse.operators import rollups, usage
from liftpulse.plans.defaults import LIFT_LABELS, NOW


def _events_and_lifts(spark: SparkSession, root: str):
    return read_table(spark, root, "lift_events"), read_table(spark, root, "lifts")


def current_floor(spark: SparkSession, root: str) -> DataFrame:
    """Latest known floor and last-seen time of every lift with history."""
    return usage.current_floor(*_events_and_lifts(spark, root))


def trips_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Floor events per lift and UTC clock hour."""
    return usage.trips_per_hour(*_events_and_lifts(spark, root))


def floor_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each lift was seen at each floor."""
    return usage.floor_frequency(*_events_and_lifts(spark, root))


def hourly_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Per lift and UTC hour of day: total events and mean per active day."""
    return usage.hourly_pattern(*_events_and_lifts(spark, root))


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Per lift and UTC weekday: total events and mean per active day."""
    return usage.weekday_pattern(*_events_and_lifts(spark, root))


def floor_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Events per lift, UTC hour of day and floor."""
    return usage.floor_by_hour(*_events_and_lifts(spark, root))


def predicted_floor(spark: SparkSession, root: str) -> DataFrame:
    """Where each lift should wait at each hour of the day."""
    return usage.predicted_floor(*_events_and_lifts(spark, root))


def daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Floor events per lift and UTC date."""
    return usage.daily_trips(*_events_and_lifts(spark, root))


def events_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Stored floor events per lift and source."""
    return usage.events_by_source(*_events_and_lifts(spark, root))


def api_events(spark: SparkSession, root: str) -> DataFrame:
    """Floor events that came from live polling, with lift name and location."""
    return usage.api_events(*_events_and_lifts(spark, root))


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly floor rollup per lift over the whole stored history."""
    return rollups.hourly_rollup(read_table(spark, root, "lift_events"))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily floor rollup per lift over the whole stored history."""
    return rollups.daily_rollup(read_table(spark, root, "lift_events"))


def hourly_rollup_range(spark: SparkSession, root: str, elevator_id: int = 1,
                        start=dt.datetime(2026, 4, 1), end=dt.datetime(2026, 4, 8)) -> DataFrame:
    """One lift's hourly buckets within a half-open range."""
    # Widen the scan by one hour so a range that is not hour-aligned still
    # sees every row of its first bucket; the bucket filter is exact.
    events = read_table(spark, root, "lift_events").where(
        (F.col("elevator_id") == elevator_id)
        & (F.col("time") >= ts(start - dt.timedelta(hours=1))) & (F.col("time") < ts(end)))
    return rollups.rollup_range(rollups.hourly_rollup(events), elevator_id, start, end)


def recent_events(spark: SparkSession, root: str, elevator_id: int = 1, now=NOW,
                  hours: int = 24) -> DataFrame:
    """One lift's valid or suspect floor events in the hours before ``now``."""
    events = read_table(spark, root, "lift_events")
    lo = ts(now - dt.timedelta(hours=hours))
    return (events.where((F.col("elevator_id") == elevator_id)
                         & (F.col("time") > lo) & (F.col("time") <= ts(now))
                         & F.col("quality_flag").isin(1, 2))
            .select("time", "floor", "source", "quality_flag"))


def newest_hourly_buckets(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest buckets of the hourly rollup."""
    return rollups.newest_buckets(read_table(spark, root, "lift_events"), n).select(
        "bucket", "elevator_id", "avg_floor", "trip_count")


def floor_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Traffic matrix: how often each lift moved from one floor to another."""
    return usage.floor_transitions(*_events_and_lifts(spark, root))


def lift_labels(spark: SparkSession, root: str, rules=LIFT_LABELS) -> DataFrame:
    """Every lift with the short label that charts show, in order of its name."""
    return (read_table(spark, root, "lifts")
            .select("id", "name", short_label(F.col("name"), rules).alias("label")).orderBy("name"))


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------
# Times are compared as naive UTC timestamps (``time AT TIME ZONE 'UTC'``).

CURRENT_FLOOR_SQL = """
SELECT l.name AS elevator_name, l.location, e.floor AS current_floor,
       e.time AT TIME ZONE 'UTC' AS last_seen
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
WHERE (e.elevator_id, e.time) IN (SELECT elevator_id, max(time) FROM lift_events GROUP BY 1)
"""

TRIPS_PER_HOUR_SQL = """
SELECT e.elevator_id, l.name AS elevator_name,
       date_trunc('hour', e.time AT TIME ZONE 'UTC') AS hour, count(*) AS trip_count
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
GROUP BY 1, 2, 3
"""

FLOOR_FREQUENCY_SQL = """
SELECT l.name AS elevator_name, e.floor, count(*) AS visits
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
GROUP BY 1, 2
"""

HOURLY_PATTERN_SQL = """
WITH d AS (
  SELECT elevator_id, hour(time AT TIME ZONE 'UTC') AS hour_of_day,
         count(*) AS total_events,
         count(DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM lift_events GROUP BY 1, 2)
SELECT l.name AS elevator_name, d.hour_of_day, d.total_events,
       ((200 * d.total_events + d.days) // (2 * d.days)) / 100.0 AS avg_trips_per_hour
FROM d JOIN lifts l ON l.id = d.elevator_id
"""

WEEKDAY_PATTERN_SQL = """
WITH d AS (
  SELECT elevator_id, dayofweek(time AT TIME ZONE 'UTC') AS day_of_week,
         count(*) AS total_events,
         count(DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM lift_events GROUP BY 1, 2)
SELECT l.name AS elevator_name, d.day_of_week, d.total_events,
       ((200 * d.total_events + d.days) // (2 * d.days)) / 100.0 AS avg_trips_per_day
FROM d JOIN lifts l ON l.id = d.elevator_id
"""

FLOOR_BY_HOUR_SQL = """
SELECT l.name AS elevator_name, hour(e.time AT TIME ZONE 'UTC') AS hour_of_day, e.floor,
       count(*) AS occurrences
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
GROUP BY 1, 2, 3
"""

PREDICTED_FLOOR_SQL = """
WITH c AS (
  SELECT elevator_id, hour(time AT TIME ZONE 'UTC') AS hour_of_day, floor, count(*) AS n
  FROM lift_events GROUP BY 1, 2, 3),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY elevator_id, hour_of_day) AS tot,
         row_number() OVER (PARTITION BY elevator_id, hour_of_day
                            ORDER BY n DESC, floor ASC) AS rk
  FROM c)
SELECT l.name AS elevator_name, r.hour_of_day, r.floor AS recommended_floor,
       r.n AS occurrences, ((2000 * r.n + r.tot) // (2 * r.tot)) / 10.0 AS confidence_pct
FROM r JOIN lifts l ON l.id = r.elevator_id
WHERE r.rk = 1
"""

DAILY_TRIPS_SQL = """
SELECT e.elevator_id, l.name AS elevator_name, CAST(e.time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS trip_count
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
GROUP BY 1, 2, 3
"""

EVENTS_BY_SOURCE_SQL = """
SELECT l.name AS elevator_name, e.source, count(*) AS events
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
GROUP BY 1, 2
"""

API_EVENTS_SQL = """
SELECT e.time AT TIME ZONE 'UTC' AS time, e.elevator_id, l.name AS elevator_name, l.location,
       e.floor, e.quality_flag
FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
WHERE e.source = 'api'
"""

RECENT_EVENTS_SQL = """
SELECT time AT TIME ZONE 'UTC' AS time, floor, source, quality_flag
FROM lift_events
WHERE elevator_id = 1 AND quality_flag IN (1, 2)
  AND time AT TIME ZONE 'UTC' > TIMESTAMP '2026-04-29 12:00:00'
  AND time AT TIME ZONE 'UTC' <= TIMESTAMP '2026-04-30 12:00:00'
"""

_ROLLUP_SQL = """
SELECT date_trunc('{unit}', time AT TIME ZONE 'UTC') AS bucket, elevator_id,
       avg(floor)::DOUBLE AS avg_floor, min(floor) AS min_floor, max(floor) AS max_floor,
       count(*) AS trip_count
FROM lift_events {where}
GROUP BY 1, 2
"""

HOURLY_ROLLUP_SQL = _ROLLUP_SQL.format(unit="hour", where="")
DAILY_ROLLUP_SQL = _ROLLUP_SQL.format(unit="day", where="")
HOURLY_ROLLUP_RANGE_SQL = _ROLLUP_SQL.format(
    unit="hour",
    where="WHERE elevator_id = 1 AND time AT TIME ZONE 'UTC' >= TIMESTAMP '2026-04-01 00:00:00' "
          "AND time AT TIME ZONE 'UTC' < TIMESTAMP '2026-04-08 00:00:00'")

NEWEST_HOURLY_BUCKETS_SQL = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS bucket, elevator_id,
       avg(floor) AS avg_floor, count(*) AS trip_count
FROM lift_events GROUP BY 1, 2 ORDER BY bucket DESC, elevator_id LIMIT 20
"""

FLOOR_TRANSITIONS_SQL = """
WITH steps AS (
  SELECT elevator_id, lag(floor) OVER (PARTITION BY elevator_id ORDER BY time) AS from_floor,
         floor AS to_floor
  FROM lift_events)
SELECT s.elevator_id, l.name AS elevator_name, s.from_floor, s.to_floor, count(*) AS moves
FROM steps s JOIN lifts l ON l.id = s.elevator_id
WHERE s.from_floor <> s.to_floor GROUP BY 1, 2, 3, 4
"""

LIFT_LABELS_SQL = """
SELECT id, name, CASE WHEN contains(name, 'Atrium') THEN 'Atrium'
                      WHEN contains(name, 'links Campus') THEN 'Campus Li.'
                      WHEN contains(name, 'rechts Campus') THEN 'Campus Re.'
                      WHEN contains(name, 'Campus') THEN 'Campus' ELSE name END AS label
FROM lifts
"""
