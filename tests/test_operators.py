"""Operator edge cases on small rows built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftpulse import schemas
from liftpulse.operators import alerts, anomalies, panels, tables, usage, weather_joins

UTC = dt.timezone.utc


def lifts_df(spark):
    return spark.createDataFrame([(1, "A", "Hof", 10, "{}"), (2, "B", None, 1, "{}")],
                                 schemas.LIFTS)


def events_df(spark, rows):
    return spark.createDataFrame(
        [(t, e, f, "csv", None, "{}", 1) for t, e, f in rows], schemas.LIFT_EVENTS)


def test_predicted_floor_tie_goes_to_lowest_floor(spark):
    base = dt.datetime(2026, 4, 1, 8, tzinfo=UTC)
    ev = events_df(spark, [(base + dt.timedelta(minutes=i), 1, f)
                           for i, f in enumerate([5, 1, 5, 1])])
    row = usage.predicted_floor(ev, lifts_df(spark)).first()
    assert (row.hour_of_day, row.recommended_floor, row.occurrences, row.confidence_pct) == \
        (8, 1, 2, 50.0)


def test_ratio_rounding_is_exact(spark):
    from liftpulse.functions import ratio_round
    df = spark.createDataFrame([(1005, 1000), (1, 8), (2, 3), (5, 0)], "a long, b long")
    got = [r.v for r in df.select(ratio_round(F.col("a"), F.col("b"), 2).alias("v")).collect()]
    assert got == [1.01, 0.13, 0.67, None]


def test_hourly_pattern_counts_active_days_only(spark):
    d1 = dt.datetime(2026, 4, 1, 8, tzinfo=UTC)
    d2 = dt.datetime(2026, 4, 3, 8, tzinfo=UTC)
    ev = events_df(spark, [(d1, 1, 0), (d1 + dt.timedelta(minutes=1), 1, 0),
                           (d2, 1, 0), (d2 + dt.timedelta(hours=1), 1, 0)])
    rows = {r.hour_of_day: r for r in usage.hourly_pattern(ev, lifts_df(spark)).collect()}
    assert rows[8].total_events == 3 and rows[8].avg_trips_per_hour == 1.5
    assert rows[9].avg_trips_per_hour == 1.0


def _daily(spark, counts, start=dt.date(2026, 1, 5)):
    """One lift, one value per week on the same weekday."""
    return spark.createDataFrame(
        [(1, "A", start + dt.timedelta(weeks=i), c) for i, c in enumerate(counts)],
        "elevator_id long, elevator_name string, day date, trip_count long")


@pytest.mark.parametrize("counts,z,status", [
    ([10, 10, 10, 30], 1.5, "Normal"),
    ([10, 10, 10, 10, 30], 1.79, "Auffällig"),
    ([10, 10, 10, 10, 10, 40], 2.04, "Ausreißer"),
])
def test_anomaly_examples(spark, counts, z, status):
    out = anomalies.trip_anomalies(_daily(spark, counts)).orderBy("day").collect()
    assert (out[-1].z_score, out[-1].anomaly_status) == (z, status)


def test_anomalies_need_spread_lenient_scores_all(spark):
    daily = _daily(spark, [10, 10, 10])
    assert anomalies.trip_anomalies(daily).count() == 0
    lenient = anomalies.trip_anomalies_lenient(daily).collect()
    assert [(r.z_score, r.anomaly_status, r.expected_trips) for r in lenient] == \
        [(0.0, "Normal", 10.0)] * 3


def test_alert_run_message_and_severity(spark):
    scored = anomalies.trip_anomalies(_daily(spark, [10, 10, 10, 10, 10, 40]))
    now = dt.datetime(2026, 2, 10, 7, tzinfo=UTC)
    row = anomalies.anomaly_alerts(scored, now, days_back=1).first()
    assert row.severity == "KRITISCH" and row.check_day == dt.date(2026, 2, 9)
    assert row.message == ("Anomalie erkannt | Aufzug: A | Tag: 2026-02-09 | Fahrten: 40 "
                           "(erwartet: 15.0) | Z-Score: +2.04 | Status: Ausreißer")
    log = anomalies.append_alerts(anomalies.anomaly_alerts(scored, now).limit(0),
                                  anomalies.anomaly_alerts(scored, now))
    again = anomalies.append_alerts(log, anomalies.anomaly_alerts(scored, now))
    assert log.count() == again.count() == 1


def test_alert_rules_on_empty_input(spark):
    now = dt.datetime(2026, 4, 30, 12, tzinfo=UTC)
    empty_ev = events_df(spark, []).limit(0)
    assert alerts.alert_no_data(empty_ev, now).first().asDict() == {"value": 0, "breach": True}
    avail = spark.createDataFrame([], "time timestamp, elevator_id long, availability_pct double")
    assert alerts.alert_availability(avail, now).first().asDict() == \
        {"value": 100.0, "breach": False}
    dev = alerts.alert_trip_deviation(empty_ev, now).first()
    assert (dev.today, dev.base, dev.value, dev.breach) == (0, 1.0, 100.0, True)


def test_alert_states_hold_times(spark):
    ticks = [dt.datetime(2026, 4, 30, 10, tzinfo=UTC) + dt.timedelta(minutes=10 * i)
             for i in range(5)]
    flags = [False, True, True, True, False]
    ev = spark.createDataFrame([(r, t, 0.0, b) for r in ("no_data", "trip_deviation")
                                for t, b in zip(ticks, flags)],
                               "rule string, tick timestamp, value double, breach boolean")
    got = {(r.rule, r.tick.minute + 60 * (r.tick.hour - 10)): r.state
           for r in alerts.alert_states(ev).collect()}
    assert [got[("no_data", m)] for m in (0, 10, 20, 30, 40)] == \
        ["normal", "pending", "firing", "firing", "normal"]
    assert [got[("trip_deviation", m)] for m in (0, 10, 20, 30, 40)] == \
        ["normal", "pending", "pending", "firing", "normal"]
    changes = alerts.state_changes(alerts.alert_states(ev)).where("rule = 'no_data'").count()
    assert changes == 4


def test_replay_matches_single_evaluation(spark, sf_small):
    from liftpulse.catalog import read_table
    from liftpulse.plans import ingest
    events = read_table(spark, sf_small, "lift_events")
    errors = ingest.controller_event_ingest(spark, sf_small)
    avail = ingest.availability_ingest(spark, sf_small)
    start = dt.datetime(2026, 4, 29, 12, tzinfo=UTC)
    end = dt.datetime(2026, 4, 30, 12, tzinfo=UTC)
    replay = alerts.replay_rules(spark, events, errors, avail, start, end)
    for tick in (start, dt.datetime(2026, 4, 29, 23, 10, tzinfo=UTC), end):
        got = {r.rule: (r.value, r.breach) for r in
               replay.where(F.col("tick") == F.lit(tick)).collect()}
        single = {
            "no_data": alerts.alert_no_data(events, tick).first(),
            "trip_deviation": alerts.alert_trip_deviation(events, tick).first(),
            "error_rate": alerts.alert_error_rate(errors, tick).first(),
            "availability": alerts.alert_availability(avail, tick).first(),
        }
        for rule, row in single.items():
            assert got[rule][1] == row.breach, (rule, tick)
            assert got[rule][0] == pytest.approx(float(row.value)), (rule, tick)


def test_door_totals_since_local_midnight_on_dst_day(spark):
    now = dt.datetime(2026, 3, 29, 12, tzinfo=UTC)
    doors = spark.createDataFrame(
        [(dt.datetime(2026, 3, 28, 22, 59, tzinfo=UTC), 5, 1),
         (dt.datetime(2026, 3, 28, 23, 0, tzinfo=UTC), 2, None),
         (dt.datetime(2026, 3, 29, 11, 0, tzinfo=UTC), None, 3)],
        "time timestamp, reversing_count int, photocell_activations int")
    row = panels.door_totals_today(doors, now).first()
    assert (row.reversals, row.photocell_activations) == (2, 3)
    empty = panels.door_totals_today(doors.limit(0), now).first()
    assert (empty.reversals, empty.photocell_activations) == (0, 0)


def test_error_classes_and_null_category(spark):
    t = dt.datetime(2026, 4, 28, 8, tzinfo=UTC)
    errs = spark.createDataFrame(
        [(t, "DOOR", None), (t, None, 3), (t, "SYSTEM", 3), (t, "SAFETY_CIRCUIT", 3)],
        "time timestamp, category string, floor smallint")
    per_hour = {r.error_class: r.error_count for r in
                panels.errors_per_hour(errs, t, t).collect()}
    assert per_hour == {"DOOR": 1, "SONSTIGE": 1, "SAFETY_CIRCUIT": 1}
    cats = {r.category: r.error_count for r in panels.errors_by_category(errs, t, t).collect()}
    assert cats[None] == 1 and len(cats) == 4
    floors = {r.floor_label: (r.door, r.drive, r.other) for r in
              panels.errors_by_floor(errs, t, t).collect()}
    assert floors == {"?": (1, 0, 0), "3": (0, 0, 2)}


def test_band_edges(spark):
    df = spark.createDataFrame([(25.0, 20.0), (-0.1, 0.0), (4.99, 0.5), (None, None)],
                               "t double, p double")
    got = df.select(weather_joins.temp_band(F.col("t")).alias("a"),
                    weather_joins.rain_band(F.col("p")).alias("b")).collect()
    assert (got[0].a, got[0].b) == ("7: ueber 25 C", "5: Stark (>20mm)")
    assert (got[1].a, got[1].b) == ("1: unter 0 C", "1: Kein Regen (0mm)")
    assert (got[2].a, got[2].b) == ("2: 0 bis 5 C", "2: Sehr leicht (<1mm)")


def test_reversals_null_temperature_in_top_band(spark):
    doors = spark.createDataFrame([(dt.datetime(2026, 4, 28, 23, 30, tzinfo=UTC), 3)],
                                  "time timestamp, reversing_count int")
    weather = spark.createDataFrame([(dt.datetime(2026, 4, 29, 12, tzinfo=UTC), None)],
                                    "time timestamp, temperature_avg double")
    row = panels.reversals_by_temp_band(doors, weather).first()
    assert (row.temp_band, row.avg_reversals, row.row_count) == ("> 30°C", 3.0, 1)


def test_first_write_wins_is_idempotent_and_keeps_null_keys(spark):
    t = dt.datetime(2026, 4, 1, tzinfo=UTC)
    target = spark.createDataFrame([(t, 1, "a", "stored")], "time timestamp, k long, id string, v string")
    batch = spark.createDataFrame(
        [(t, 1, "a", "new", 1), (t, 2, "b", "first", 1), (t, 2, "b", "second", 2),
         (t, 3, None, "x", 1), (t, 3, None, "x", 2)],
        "time timestamp, k long, id string, v string, o long")
    once = tables.insert_into(target, batch, ["time", "k", "id"], [F.col("o")], ["id"])
    got = sorted((r.k, r.v) for r in once.collect())
    assert got == [(1, "stored"), (2, "first"), (3, "x"), (3, "x")]
    twice = tables.insert_into(once, batch, ["time", "k", "id"], [F.col("o")], ["id"])
    assert twice.count() == 4 + 2  # NULL-key rows never conflict, so they add again


def test_upsert_last_write_wins_with_nulls(spark):
    target = spark.createDataFrame([(1, 10.0, "keep")], "k long, v double, s string")
    batch = spark.createDataFrame([(1, None, "new", 2), (1, 5.0, "new", 1), (2, 7.0, "b", 1)],
                                  "k long, v double, s string, o long")
    out = {r.k: r for r in tables.upsert(target, batch, ["k"], [F.col("o")], ["v"]).collect()}
    assert out[1].v is None and out[1].s == "keep" and out[2].s == "b"


def test_retention_drops_whole_chunks(spark):
    now = dt.datetime(2027, 1, 15, tzinfo=UTC)
    days = [dt.datetime(2026, 1, 14, tzinfo=UTC), dt.datetime(2026, 1, 15, tzinfo=UTC),
            dt.datetime(2026, 1, 16, tzinfo=UTC)]
    ev = events_df(spark, [(d, 1, 0) for d in days])
    kept = tables.apply_retention(ev, now, lambda t: t.replace(year=t.year - 1))
    assert sorted(r.time.day for r in kept.collect()) == [15, 16]


def test_rollup_refresh_window(spark):
    from liftpulse.operators import rollups
    first, last = rollups.refresh_window(dt.datetime(2026, 4, 30, 12, tzinfo=UTC),
                                         dt.timedelta(hours=3), dt.timedelta(hours=1), "hour")
    assert (first.hour, last.hour) == (9, 11)
    first, last = rollups.refresh_window(dt.datetime(2026, 4, 30, 12, tzinfo=UTC),
                                         dt.timedelta(days=3), dt.timedelta(days=1), "day")
    assert (first.day, last.day) == (28, 29)


def _made_up_series(seed: int, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and trips made up for the test."""
    rng = np.random.default_rng(seed)
    X = np.column_stack([np.arange(days) % 7, rng.integers(0, 20, days), rng.normal(size=days)])
    return X, X[:, 0] * 3 + X[:, 1] + rng.integers(0, 5, days)


def test_notifications_are_the_state_changes(spark, sf_small):
    from liftpulse.plans import analytics
    states = analytics.alert_states(spark, sf_small).toPandas().sort_values(["rule", "tick"])
    notes = analytics.alert_notifications(spark, sf_small).toPandas()
    want = 0
    for _, grp in states.groupby("rule"):
        s = list(grp["state"])
        want += 1 + sum(1 for a, b in zip(s, s[1:]) if a != b)
    assert len(notes) == want
    assert (notes["previous_state"].fillna("") != notes["state"]).all()
