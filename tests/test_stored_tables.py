"""Streams into stored tables, scoped reads and chunk writes.

The rows of these tests are made up or cut from the small fleet folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from liftpulse import schemas
from liftpulse.catalog import read_table
from liftpulse.operators import panels
from liftpulse.plans import ingest, store, stored_tables
from liftpulse.streaming import jobs, stored
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc
LANDED = ("floor_polls", "controller_payloads", "weather_payloads")
BATCH_JOBS = {
    "floor_events": jobs.floor_poll_ingest, "availability": ingest.availability_ingest,
    "controller_events": ingest.controller_event_ingest, "door_stats": ingest.door_stats_ingest,
    "count_stats": ingest.count_stats_ingest, "time_stats": ingest.time_stats_ingest,
    "weather_daily": ingest.weather_daily_ingest, "weather_hourly": ingest.weather_hourly_ingest}


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(spark, source: str, root: str, name: str, part: int, parts: int) -> None:
    """Add the ``part``-th of ``parts`` spans of poll times to a landed table, as one file."""
    rows = read_table(spark, source, name)
    first, last = rows.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    span = F.floor((F.unix_micros("received_at") - first) * parts / (last - first + 1))
    rows.where(span == part).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_streams_survive_a_crash_and_go_on(spark, sf_small, monkeypatch):
    root, base = _scratch(), _scratch()
    for name in ("lifts", "lift_events", "poll_sources"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{root}/{name}.parquet")
    for part in (0, 1):
        for name in LANDED:
            _land(spark, sf_small, root, name, part, 3)
    write, left = stored._write_slice, [12]

    def breaks(rows, path, batch_id):
        write(rows, path, batch_id)  # the slice is there, but the stream doesn't know
        left[0] -= 1
        if not left[0]:
            raise OSError("made-up crash")

    monkeypatch.setattr(stored, "_write_slice", breaks)
    with pytest.raises(Exception, match="made-up crash"):
        stored.live_ingest_run(spark, root, base, max_files=1)
    monkeypatch.undo()
    stored.live_ingest_run(spark, root, base, max_files=1)
    for name in LANDED:
        _land(spark, sf_small, root, name, 2, 3)
    columns, once = spark_rows(stored.live_ingest_run(spark, root, base, max_files=1))
    assert_same_rows(spark_rows(stored.live_ingest_run(spark, root, base))[1], once, "a run without new files")
    feeds = (stored.FLOOR_EVENTS, *stored.CONTROLLER_FEEDS.values(), *stored.WEATHER_FEEDS)
    for feed in feeds:
        names, want = spark_rows(BATCH_JOBS[feed.name](spark, sf_small))
        _, got = spark_rows(stored.read_stored(spark, root, base, feed).select(*names))
        assert_same_rows(got, want, feed.name)
    assert {r[columns.index("table_name")] for r in once} == {f.name for f in feeds}
    payloads = {r[columns.index("table_name")]: r[columns.index("payloads")] for r in once}
    assert payloads["weather_daily"] == read_table(spark, sf_small, "weather_payloads").count()


def test_report_reads_only_chunks_of_the_range(spark, sf_small):
    base = _scratch()
    whole = stored_tables.maintenance_report(spark, sf_small, base=base)
    few = [r.id for r in read_table(spark, sf_small, "lifts").orderBy("id").limit(2).collect()]
    part = stored_tables.maintenance_report(spark, sf_small, lift_ids=few, doors=["none"], base=base)
    keep = [c for c in whole.columns if c not in ("reversals", "cycles")]
    assert_same_rows(spark_rows(part.select(*keep))[1], spark_rows(whole.where(F.col("elevator_id").isin(few)).select(*keep))[1])
    assert part.agg(F.sum("cycles")).first()[0] == 0 < whole.agg(F.sum("cycles")).first()[0]
    errors = stored.read_stored(spark, sf_small, base, stored.CONTROLLER_FEEDS["events"])
    day = dt.datetime(2026, 4, 28, tzinfo=UTC)
    rows = panels.scope(errors, day, day + dt.timedelta(hours=5), spark.createDataFrame([(few[0],)], "elevator_id long"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chunk" in plan and "2026-04-23" in plan
    read = {name.split("chunk=")[1][:10] for name in rows.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read <= {"2026-04-23"}


def test_backfill_keeps_older_buckets_and_settles(spark):
    path = f"{_scratch()}/ev_hourly"

    def at(*day_and_hour):
        return dt.datetime(2026, 3, *day_and_hour, tzinfo=UTC)

    # 5 March begins a stored chunk, the raw history starts inside it, and the last stored chunk has no raw rows
    rows = [(at(5, 1), 1, 9.0, 9, 9, 4), (at(6, 7), 1, 9.0, 9, 9, 4), (at(6, 9), 1, 9.0, 9, 9, 4), (at(29, 9), 1, 9.0, 9, 9, 4)]
    store.overwrite(spark.createDataFrame(rows, schemas.ROLLUP), path, time_col="bucket")
    events = spark.createDataFrame([(dt.datetime(2026, 3, 6, 7, 30, tzinfo=UTC), 1, 2), (at(12, 3), 2, 4)],
                                   "time timestamp, elevator_id long, floor short")
    want = [(5, 1, 9.0), (6, 1, 2.0), (12, 2, 4.0)]
    for raw in (events, events, events.limit(0)):
        store.backfill_stored_rollup(spark, path, raw)
        got = store.read_rollup(spark, path).orderBy("bucket").select(F.dayofmonth("bucket"), "elevator_id", "avg_floor")
        assert [tuple(r) for r in got.collect()] == want


def test_a_busy_week_is_written_by_several_tasks(spark):
    path = f"{_scratch()}/events"
    start = F.lit("2026-03-05 00:00:00").cast("timestamp")
    busy = spark.range(300_000).select((start + F.make_interval(secs=F.col("id"))).alias("time"), F.rand(1).alias("x"))
    quiet = spark.range(5).select((start + F.make_interval(weeks=F.col("id").cast("int") + 1)).alias("time"), F.lit(0.0).alias("x"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k")
    try:
        store.append(busy.unionByName(quiet), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {c: len([f for f in os.listdir(f"{path}/{c}") if f.endswith(".parquet")]) for c in os.listdir(path) if "=" in c}
    assert files.pop("chunk=2026-03-05") > 2 and set(files.values()) == {1}
    assert store.read_chunked(spark, path).count() == 300_005
