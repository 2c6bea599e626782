"""Jobs over the stored tables: maintenance report and rollup backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.operators import panels
from liftpulse.operators.usage import lift_names
from liftpulse.plans import dashboards, ingest, store
from liftpulse.plans.defaults import RANGE_END, RANGE_START
from liftpulse.session import work_path
from liftpulse.streaming import stored

REPORT_DOORS = ("DOOR_A",)


def maintenance_report(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END,
                       lift_ids: Sequence[int] | None = None, doors: Sequence[str] | None = REPORT_DOORS,
                       base: str | None = None) -> DataFrame:
    """Errors, door, motor, distance, drive and availability figures of each chosen lift.

    ``base`` is the folder of stored feeds; new payloads are streamed into it
    first, and only the time chunks of the range are read.  ``None`` for
    ``lift_ids`` or ``doors`` chooses all.
    """
    base = base or work_path(spark, "stored_feeds", unique=True)
    stored.ingest_controller(spark, root, base)
    lifts = lift_names(read_table(spark, root, "lifts"))
    if lift_ids is not None:
        lifts = lifts.where(F.col("elevator_id").isin(list(lift_ids)))
    feeds = {feed.name: stored.read_stored(spark, root, base, feed) for feed in stored.CONTROLLER_FEEDS.values()}
    return panels.maintenance_report(feeds, lifts, start, end, doors)


def rollup_backfill(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Both stored rollups after recomputing them over the whole raw history.

    The rollups are laid out by time chunk below ``base``; buckets older than
    the raw history stay, and a second run changes nothing.
    """
    base = base or work_path(spark, "rollups", unique=True)
    events = read_table(spark, root, "lift_events")
    both = None
    for unit, name in (("hour", "ev_hourly"), ("day", "ev_daily")):
        path = f"{base}/{name}"
        store.overwrite(read_table(spark, root, name), path, time_col="bucket")
        store.backfill_stored_rollup(spark, path, events, unit)
        one = store.read_rollup(spark, path).drop(store.CHUNK).select(F.lit(unit).alias("grain"), "*")
        both = one if both is None else both.unionByName(one)
    return both


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

_RANGE = "time BETWEEN TIMESTAMP '2026-04-23 12:00:00' AND TIMESTAMP '2026-04-30 12:00:00'"

MAINTENANCE_REPORT_SQL = f"""
WITH errors AS ({ingest.CONTROLLER_EVENT_INGEST_SQL}), doors AS ({ingest.DOOR_STATS_INGEST_SQL}),
     counts AS ({ingest.COUNT_STATS_INGEST_SQL}), times AS ({ingest.TIME_STATS_INGEST_SQL}),
     available AS ({dashboards.AVG_AVAILABILITY_SQL})
SELECT l.id AS elevator_id, l.name AS elevator_name,
       (SELECT count(*) FROM errors WHERE elevator_id = l.id AND event_type = 'ERROR' AND {_RANGE}) AS errors,
       coalesce((SELECT sum(reversing_count) FROM doors
                 WHERE elevator_id = l.id AND door = 'DOOR_A' AND {_RANGE}), 0) AS reversals,
       coalesce((SELECT sum(cycles_count) FROM doors
                 WHERE elevator_id = l.id AND door = 'DOOR_A' AND {_RANGE}), 0) AS cycles,
       coalesce((SELECT sum(motor_start_up + motor_start_down) FROM counts
                 WHERE elevator_id = l.id AND {_RANGE}), 0) AS motor_starts,
       coalesce((SELECT sum(total_distance_mm) FROM counts WHERE elevator_id = l.id AND {_RANGE}), 0) / 1000 AS distance_m,
       coalesce((SELECT sum(drive_ms) FROM times WHERE elevator_id = l.id AND {_RANGE}), 0) AS drive_ms,
       (SELECT avg_availability FROM available WHERE elevator_name = l.name) AS availability
FROM lifts l
"""

_BACKFILL_SQL = """
SELECT '{unit}' AS grain, bucket AT TIME ZONE 'UTC' AS bucket, elevator_id, avg_floor, min_floor, max_floor, trip_count
FROM ev_{name} WHERE NOT coalesce(bucket AT TIME ZONE 'UTC' >= (
    SELECT date_trunc('{unit}', min(time AT TIME ZONE 'UTC')) FROM lift_events), false)
UNION ALL
SELECT '{unit}', date_trunc('{unit}', time AT TIME ZONE 'UTC') AS bucket, elevator_id, avg(floor)::DOUBLE,
       min(floor), max(floor), count(*)
FROM lift_events GROUP BY bucket, elevator_id
"""

ROLLUP_BACKFILL_SQL = _BACKFILL_SQL.format(unit="hour", name="hourly") + "UNION ALL" + _BACKFILL_SQL.format(
    unit="day", name="daily")
