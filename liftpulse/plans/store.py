"""Writing job results into chunked Parquet tables.

Stored time-series tables are laid out in 7-day chunks (``chunk=yyyy-MM-dd``
partitions).  Appends add files to the chunks they touch; rewrites (rollup
refreshes, floor corrections) replace only the chunks that hold changed rows,
through dynamic partition overwrite, and never touch the others.  A rewrite
first cuts the lineage with a reliable checkpoint in the shared folder, so
the chunks being replaced are not read while they are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.functions import ts, utc
from liftpulse.operators import quality, rollups, tables
from liftpulse.operators.anomalies import append_alerts
from liftpulse.session import checkpoint_root, materialize

CHUNK = "chunk"


def read_chunked(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A chunked table with its ``chunk`` partition column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append(df: DataFrame, path: str, time_col: str = "time", days: int = 7) -> None:
    """Append rows to the chunks they fall into."""
    tables.write_timeseries(df, path, time_col=time_col, days=days, mode="append")


def overwrite(df: DataFrame, path: str, time_col: str = "time", days: int = 7) -> None:
    """Write a whole table; chunks at ``path`` that ``df`` has no rows for stay."""
    tables.write_timeseries(df, path, time_col=time_col, days=days, mode="overwrite")


def rewrite_chunks(spark: SparkSession, stored: DataFrame, changed: DataFrame, path: str,
                   keys: Sequence[str], time_col: str = "time", days: int = 7) -> list[str]:
    """Replace the rows of ``changed`` in the chunks that hold them.

    ``stored`` is the table at ``path`` (with its ``chunk`` column); rows of
    ``changed`` replace stored rows with the same key, and only the chunks
    that ``changed`` touches are rewritten.  Returns the rewritten chunks.
    """
    checkpoint_root(spark)
    changed = materialize(tables.with_chunk(changed, time_col, days))
    touched = [r[CHUNK] for r in changed.select(CHUNK).distinct().collect()]
    if not touched:
        return []
    kept = (stored.where(F.col(CHUNK).isin(touched))
            .join(changed.select(*keys), list(keys), "left_anti"))
    merged = materialize(kept.unionByName(changed.select(*kept.columns)))
    (merged.repartition(CHUNK).sortWithinPartitions(time_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(CHUNK).parquet(path))
    return sorted(touched)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The buckets of a stored rollup."""
    return read_chunked(spark, path).where("bucket is not null")


def store_rollup(events: DataFrame, path: str, unit: str = "hour") -> None:
    """Write a rollup table laid out by time chunk of its bucket."""
    append(rollups.rollup(events, unit), path, time_col="bucket")


def refresh_stored_rollup(spark: SparkSession, path: str, events: DataFrame, now,
                          start_offset: dt.timedelta, end_offset: dt.timedelta,
                          unit: str = "hour", raw_since=None) -> list[str]:
    """Recompute the refresh window's buckets in a stored rollup; other chunks stay.

    Buckets of the window with no raw rows are removed from their chunk, as
    a recomputation without rows yields no bucket.  An overwrite only touches
    chunks that get rows, so a chunk without any bucket left gets one row with
    a NULL bucket, which :func:`read_rollup` leaves out.
    """
    first, last = rollups.refresh_window(now, start_offset, end_offset, unit)
    if raw_since is not None:
        first = max(first, utc(raw_since))
    if last <= first:
        return []
    lo, hi = ts(first), ts(last)
    fresh = rollups.rollup(events.where((F.col("time") >= lo) & (F.col("time") < hi)), unit)
    return _replace_buckets(spark, path, fresh, first, last)


def backfill_stored_rollup(spark: SparkSession, path: str, events: DataFrame, unit: str = "hour") -> list[str]:
    """Recompute a stored rollup over the whole raw history; older buckets stay.

    The replaced range is open-ended and may begin inside a stored chunk.  A
    second run changes nothing, and neither does one without raw rows.
    """
    first = rollups.first_raw_bucket(events, unit)
    return [] if first is None else _replace_buckets(spark, path, rollups.rollup(events, unit), first)


def _replace_buckets(spark: SparkSession, path: str, fresh: DataFrame, first: dt.datetime,
                     last: dt.datetime | None = None) -> list[str]:
    """Put ``fresh`` in place of the stored buckets from ``first`` up to ``last``, and return the chunks written.

    Only chunks that overlap the range are read and written; the chunk names
    prune the scan.
    """
    stored = read_chunked(spark, path)
    replaced = F.col("bucket") >= ts(first)
    overlaps = F.col(CHUNK) >= tables.chunk_name(ts(first))
    if last is not None:
        replaced &= F.col("bucket") < ts(last)
        overlaps &= F.col(CHUNK) <= tables.chunk_name(ts(last - dt.timedelta(microseconds=1)))
    stored = stored.where(overlaps)
    checkpoint_root(spark)
    merged = materialize(tables.with_chunk(
        stored.where(~replaced).drop(CHUNK).unionByName(fresh.select(*rollups.ROLLUP_COLUMNS)), "bucket"))
    emptied = (stored.select(F.col(CHUNK).cast("string")).distinct()
               .join(merged.select(CHUNK).distinct(), CHUNK, "left_anti"))
    merged = materialize(merged.unionByName(emptied, allowMissingColumns=True))
    (merged.hint("rebalance", F.col(CHUNK)).sortWithinPartitions(CHUNK, "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(CHUNK).parquet(path))
    return sorted(r[CHUNK] for r in merged.select(CHUNK).distinct().collect())


def store_corrections(spark: SparkSession, events_path: str, log: DataFrame) -> list[str]:
    """Apply the correction log to a stored floor history, rewriting touched chunks only."""
    stored = read_chunked(spark, events_path)
    fixes = quality.latest_corrections(log)
    hit = stored.join(fixes, ["time", "elevator_id"])
    changed = hit.select(
        "time", "elevator_id", F.col("new_floor").alias("floor"), "source", "sensor_id",
        "attributes", F.lit(quality.VALID).cast("smallint").alias("quality_flag"))
    return rewrite_chunks(spark, stored, changed, events_path, ["time", "elevator_id"])


def expired_chunk_paths(spark: SparkSession, path: str, now, keep, days: int = 7) -> list[str]:
    """Partition folders of a chunked table that retention would drop.

    The library lists them; removing them is left to the table's owner, so a
    job never deletes data under a path it was handed.
    """
    chunks = read_chunked(spark, path).select(CHUNK).distinct()
    expired = tables.expired_chunks(spark, chunks, now, keep, days)
    return sorted(f"{path.rstrip('/')}/{CHUNK}={r[CHUNK]}" for r in expired.collect())


def append_dead_letters(dead: DataFrame, path: str) -> None:
    """Append dead-letter rows (laid out by attempt time)."""
    append(dead, path, time_col="attempted_at")


def write_quarantine(rows: DataFrame, path: str, time_col: str = "time") -> None:
    """Append quarantined rows, e.g. floors outside the stored range."""
    append(rows, path, time_col=time_col)


def append_alert_log(spark: SparkSession, alerts: DataFrame, path: str) -> DataFrame:
    """Append alert rows keyed by (lift, day); a rerun adds nothing. Returns the added rows."""
    try:
        existing = spark.read.parquet(path).select(*alerts.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = alerts.limit(0)
    added = append_alerts(existing.limit(0), alerts).join(
        existing.select("elevator", "check_day"), ["elevator", "check_day"], "left_anti")
    checkpoint_root(spark)
    added = materialize(added)
    added.write.mode("append").parquet(path)
    return added


def store_violations(violations: DataFrame, path: str) -> None:
    """Write constraint violations to a quarantine table."""
    append(violations, path)


def sensors_after_repair(sensors: DataFrame, lifts: DataFrame) -> DataFrame:
    """Sensors that survive a lift repair (those of deleted lifts go)."""
    return quality.sensors_of_kept_lifts(sensors, lifts)
