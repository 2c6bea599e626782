"""Streams equal their batch jobs, also across a stop and a restart.

The landed tables are copied into a fresh folder with the polls and payloads
split into three file drops; the stream processes the first two drops, stops,
and is restarted from its checkpoint after the third drop lands.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from liftpulse.catalog import read_table, table_path
from liftpulse.plans import analytics, ingest, maintenance
from liftpulse.streaming import jobs
from tests.compare import assert_same_rows, spark_rows

STATIC = ["lifts", "lift_sensors", "lift_events", "poll_sources"]


def _drops(df, n=3):
    bounds = df.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    span = (bounds.hi - bounds.lo) / n
    cuts = [bounds.lo + span * i for i in range(1, n)]
    parts, lo = [], None
    for c in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo))
        if c is not None:
            cond = cond & (F.col("received_at") < F.lit(c))
        parts.append(df.where(cond))
        lo = c
    return parts


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        read_table(spark, sf_small, name).write.parquet(table_path(root, name))
    drops = {name: _drops(read_table(spark, sf_small, name))
             for name in ("floor_polls", "controller_payloads")}
    return root, drops


def _land(spark, root, drops, k):
    for name, parts in drops.items():
        parts[k].coalesce(1).write.mode("append").parquet(table_path(root, name))


def test_poll_stream_restart_equals_batch(spark, landing):
    root, drops = landing
    base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "polls")
    _land(spark, root, drops, 0)
    _land(spark, root, drops, 1)
    jobs.floor_poll_ingest(spark, root, base=base)
    _land(spark, root, drops, 2)
    streamed = jobs.floor_poll_ingest(spark, root, base=base)
    batch, _, _ = maintenance.ingest_polls(
        read_table(spark, root, "lift_events"), read_table(spark, root, "floor_polls"),
        read_table(spark, root, "poll_sources"), read_table(spark, root, "lifts"))
    cols, got = spark_rows(streamed)
    _, want = spark_rows(batch.select(*cols))
    assert_same_rows(got, want, "floor_poll_ingest")
    cols, got = spark_rows(jobs.poll_outputs(spark, base)["dead_letters"])
    _, want = spark_rows(maintenance.unknown_lift_dead_letters(spark, root).select(*cols))
    assert_same_rows(got, want, "dead letters")

    lk_base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "last")
    last = jobs.last_known_floor(spark, root, base=lk_base)
    known, _ = maintenance.map_polls(read_table(spark, root, "floor_polls"),
                                     read_table(spark, root, "poll_sources"),
                                     read_table(spark, root, "lifts"))
    valid = known.where((F.col("floor") >= 0) & (F.col("floor") <= 100))
    want_last = (valid.groupBy("source", "elevator_name")
                 .agg(F.max_by("floor", F.struct("received_at", "pos")).cast("smallint")
                      .alias("floor"), F.max("received_at").alias("as_of")))
    cols, got = spark_rows(last)
    _, want = spark_rows(want_last.select(*cols))
    assert_same_rows(got, want, "last_known_floor")


def test_controller_stream_equals_batch(spark, landing, sf_small):
    root, _ = landing
    for feed, batch_fn in (("events", ingest.controller_event_ingest),
                           ("doors", ingest.door_stats_ingest),
                           ("overview", ingest.availability_ingest)):
        base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed)
        streamed = jobs.controller_stream(spark, root, feed, base=base,
                                          max_files_per_trigger=1)
        cols, got = spark_rows(streamed)
        _, want = spark_rows(batch_fn(spark, sf_small).select(*cols))
        assert_same_rows(got, want, feed)


def test_alert_stream_equals_replay(spark, sf_small):
    base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "alerts")
    cols, got = spark_rows(jobs.alert_stream(spark, sf_small, base=base))
    _, want = spark_rows(analytics.alert_states(spark, sf_small).select(*cols))
    assert_same_rows(got, want, "alert_stream")
