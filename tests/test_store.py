"""Chunked writes: appends, chunk rewrites and retention listings on a scratch folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.operators import anomalies, quality, rollups
from liftpulse.plans import maintenance, store
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc


def _files(path):
    out = {}
    for folder, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(folder, n)
                out[full] = os.path.getmtime(full)
    return out


def test_corrections_rewrite_only_touched_chunks(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lift_events")
    events = read_table(spark, sf_small, "lift_events")
    store.append(events, path)
    before = _files(path)
    log = read_table(spark, sf_small, "floor_corrections")
    touched = store.store_corrections(spark, path, log)
    after = _files(path)
    untouched = [f for f in before if not any(f"chunk={c}" in f for c in touched)]
    assert touched and untouched
    assert all(after.get(f) == before[f] for f in untouched)
    cols, got = spark_rows(store.read_chunked(spark, path).drop("chunk"))
    _, want = spark_rows(quality.apply_corrections(events, log).select(*cols))
    assert_same_rows(got, want, "stored corrections")


def test_rollup_refresh_rewrites_window_chunks(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ev_hourly")
    events = read_table(spark, sf_small, "lift_events")
    cut = dt.datetime(2026, 4, 20, tzinfo=UTC)
    store.store_rollup(events.where(F.col("time") < F.lit(cut)), path, "hour")
    now = dt.datetime(2026, 4, 30, 12, tzinfo=UTC)
    store.refresh_stored_rollup(spark, path, events, now, dt.timedelta(hours=3),
                                dt.timedelta(hours=1))
    stored = rollups.rollup(events.where(F.col("time") < F.lit(cut)), "hour")
    want_df = rollups.refresh_rollup(stored, events, now, dt.timedelta(hours=3),
                                     dt.timedelta(hours=1))
    cols, got = spark_rows(store.read_chunked(spark, path).drop("chunk"))
    _, want = spark_rows(want_df.select(*cols))
    assert_same_rows(got, want, "stored refresh")


def test_rollup_refresh_removes_buckets_without_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ev_hourly")
    kept = dt.datetime(2026, 3, 2, 10, 15, tzinfo=UTC)
    gone = dt.datetime(2026, 4, 30, 9, 30, tzinfo=UTC)
    events = spark.createDataFrame([(kept, 1, 3), (gone, 1, 5)],
                                   "time timestamp, elevator_id long, floor short")
    store.store_rollup(events, path, "hour")
    now = dt.datetime(2026, 4, 30, 12, tzinfo=UTC)
    offsets = dt.timedelta(hours=3), dt.timedelta(hours=1)
    for left in (events.where("floor = 3"), events.where("floor = 3"), events):
        store.refresh_stored_rollup(spark, path, left, now, *offsets)
        cols, got = spark_rows(store.read_rollup(spark, path).drop("chunk"))
        _, want = spark_rows(rollups.rollup(left, "hour").select(*cols))
        assert_same_rows(got, want, "refresh of a chunk that lost its rows")


def test_retention_lists_expired_chunks(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lift_events")
    store.append(read_table(spark, sf_small, "lift_events"), path)
    now = dt.datetime(2027, 1, 15, tzinfo=UTC)
    expired = store.expired_chunk_paths(spark, path, now,
                                        lambda t: t.replace(year=t.year - 1))
    assert expired and all(os.path.isdir(p) for p in expired)
    kept = maintenance.chunk_retention(spark, sf_small)
    chunks = {p.rsplit("=", 1)[1] for p in expired}
    left = store.read_chunked(spark, path).where(~F.col("chunk").isin(list(chunks)))
    assert left.count() == kept.count()


def test_alert_log_rerun_adds_nothing(spark):
    daily = spark.createDataFrame(
        [(1, "A", dt.date(2026, 1, 5) + dt.timedelta(weeks=i), c)
         for i, c in enumerate([10, 10, 10, 10, 10, 40])],
        "elevator_id long, elevator_name string, day date, trip_count long")
    alerts = anomalies.anomaly_alerts(anomalies.trip_anomalies(daily),
                                      dt.datetime(2026, 2, 10, tzinfo=UTC))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "alert_log")
    assert store.append_alert_log(spark, alerts, path).count() == 1
    assert store.append_alert_log(spark, alerts, path).count() == 0
    assert spark.read.parquet(path).count() == 1
