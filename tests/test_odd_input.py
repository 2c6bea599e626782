"""Odd input and restarts.  All payloads and rows here are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from liftpulse.operators import quality, tables
from liftpulse.plans import analytics, maintenance
from liftpulse.sources import controller, floor_polls
from liftpulse.streaming import jobs
from tests.compare import assert_same_rows, spark_rows

NOON = dt.datetime(2026, 4, 1, 12)


def _feed(spark, feed, *bodies):
    rows = [(feed, "A", NOON, b) for b in bodies]
    return spark.createDataFrame(rows, "feed string, elevator_name string, received_at timestamp, body string")


@pytest.fixture(scope="module")
def lifts(spark):
    return spark.createDataFrame([(7, "A")], "id long, name string")


def test_poll_floor_types_and_leading_newline(spark):
    sources = spark.createDataFrame([("gw", None, None, None)], "source string, name_path string, floor_path string, fixed_name string")
    bodies = ['\n{"name": "A", "currentFloor": 3}', '[{"name": "B", "currentFloor": true}, {"name": "C", "currentFloor": "4"}]']
    polls = spark.createDataFrame([("gw", NOON, b) for b in bodies], "source string, received_at timestamp, body string")
    got = {(r.elevator_name, r.floor) for r in floor_polls.poll_elements(polls, sources).collect()}
    assert got == {("A", 3), ("C", 4)}


def test_broken_overview_gives_no_snapshot(spark, lifts):
    bodies = ['{"availability": {"percentage": 9', '\n{"availability": {"percentage": 98.5}}', "[]"]
    rows = controller.flatten_availability(_feed(spark, "overview", *bodies), lifts).collect()
    assert [r.availability_pct for r in rows] == [98.5]


def test_stray_scalar_and_time_without_date(spark, lifts):
    body = '[5, {"id": "1", "date": "2026-04-01T10:00:00Z", "category": "DOOR"}, {"id": "2", "date": "10:15:00"}]'
    rows = controller.parse_errors(_feed(spark, "events", body), lifts).collect()
    assert [(r.api_event_id, r.category) for r in rows] == [("1", "DOOR")]


def test_row_without_time_is_not_valid(spark):
    columns = "time timestamp, elevator_id long, floor short, source string, sensor_id long, attributes string, quality_flag short"
    events = spark.createDataFrame([(None, 7, 1, "api", None, "{}", 0), (NOON, 7, 1, "api", None, "{}", 0)], columns)
    sensors = spark.createDataFrame([], "id long")
    valid, broken = quality.split_valid(events, spark.createDataFrame([(7,)], "id long"), sensors)
    assert valid.count() == 1 and [r.rule for r in broken.collect()] == ["required"]


def test_first_write_wins_in_the_repeated_autumn_hour(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        rows = spark.sql("select timestamp_micros(x) as time, 7L as id from values (1792886400000000L), (1792890000000000L) t(x)")
        assert tables.insert_into(rows, rows, ["time", "id"], [F.col("time")], time_col="time").count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_header_only_file_is_reported(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("lifts", "lift_sensors"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{root}/{name}.parquet")
    lines = spark.read.parquet(f"{sf_small}/floor_csv_lines.parquet")
    header = spark.createDataFrame([("/in/empty.csv", 1, "Timestamp;FLOOR")], lines.schema)
    lines.unionByName(header).write.parquet(f"{root}/floor_csv_lines.parquet")
    row = maintenance.import_report(spark, root).where("file_path = '/in/empty.csv'").first()
    assert (row.data_lines, row.discarded, row.offered) == (0, 0, 0)


def test_alert_stream_after_a_restart_with_late_input(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = os.path.join(root, "alerts")
    for name in os.listdir(sf_small):
        if name not in ("lift_events.parquet", "controller_payloads.parquet"):
            os.symlink(f"{sf_small}/{name}", f"{root}/{name}")
    for half in (0, 1):
        for name, time in (("lift_events", "time"), ("controller_payloads", "received_at")):
            rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
            rows.where(F.pmod(F.xxhash64(time), F.lit(2)) == half).write.mode("append").parquet(f"{root}/{name}.parquet")
        states = jobs.alert_stream(spark, root, base=base)
    columns, got = spark_rows(states)
    _, want = spark_rows(analytics.alert_states(spark, sf_small).select(*columns))
    assert_same_rows(got, want, "alert_stream")
