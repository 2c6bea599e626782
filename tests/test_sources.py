"""Payload and file parsing on small rows built by the tests.

All payloads, lift names and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from liftpulse import schemas
from liftpulse.sources import climate, controller, floor_files, floor_polls, weather

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 28, 8, 0, tzinfo=UTC)


def lifts_df(spark, rows=((1, "A", None, 10, "{}"), (2, "B", "Hof", 1, "{}"))):
    return spark.createDataFrame(list(rows), schemas.LIFTS)


def payloads(spark, rows):
    return spark.createDataFrame(
        [(feed, name, T0 + dt.timedelta(minutes=i), body) for i, (feed, name, body) in
         enumerate(rows)], schemas.CONTROLLER_PAYLOADS)


def test_poll_floors_follow_int_semantics(spark):
    sources = spark.createDataFrame([("gw", None, None, None, 60)], schemas.POLL_SOURCES)
    bodies = ['{"name":"A","currentFloor":3}', '{"name":"A","currentFloor":"3"}',
              '{"name":"A","currentFloor":3.7}', '{"name":"A","currentFloor":"3.7"}',
              '{"name":"A","currentFloor":null}', '[{"name":"A","currentFloor":" -2 "}, 7]',
              '{"currentFloor":4}']
    polls = spark.createDataFrame([("gw", T0 + dt.timedelta(minutes=i), b)
                                   for i, b in enumerate(bodies)], schemas.FLOOR_POLLS)
    got = [(r.elevator_name, r.floor) for r in
           floor_polls.poll_elements(polls, sources).orderBy("received_at").collect()]
    assert got == [("A", 3), ("A", 3), ("A", 3), ("A", -2)]


def test_poll_paths_and_fixed_name(spark):
    sources = spark.createDataFrame(
        [("south", "lift.label", "car.floor", None, 60), ("hot", None, "status.floor", "B", 60)],
        schemas.POLL_SOURCES)
    polls = spark.createDataFrame(
        [("south", T0, '[{"lift":{"label":"A"},"car":{"floor":5}}]'),
         ("hot", T0, '{"status":{"floor":1}}')], schemas.FLOOR_POLLS)
    got = sorted((r.source, r.elevator_name, r.floor) for r in
                 floor_polls.poll_elements(polls, sources).collect())
    assert got == [("hot", "B", 1), ("south", "A", 5)]


def test_event_type_from_fst_id_and_null_ids_never_conflict(spark):
    body = ('[{"id":1,"date":"2026-04-28T07:00:00Z","category":"DOOR","fstId":4},'
            '{"id":2,"date":"2026-04-28T07:01:00Z","category":"DRIVE","fstId":0},'
            '{"id":3,"date":"2026-04-28T07:02:00Z","category":null},'
            '{"id":4,"date":"2026-04-28T07:03:00Z","fstId":""},'
            '{"date":"2026-04-28T07:04:00Z","details":{"text":"x"}},'
            '{"id":6,"date":""}]')
    rows = payloads(spark, [("events", "A", body), ("events", "A", body),
                            ("events", "Z", body)])
    out = controller.flatten_errors(rows, lifts_df(spark))
    types = {r.api_event_id: r.event_type for r in out.collect() if r.api_event_id}
    assert types == {"1": "ERROR", "2": "EVENT", "3": "EVENT", "4": "EVENT"}
    null_ids = out.where(F.col("api_event_id").isNull()).collect()
    assert len(null_ids) == 2 and all(r.details == '{"text":"x"}' for r in null_ids)
    assert out.where(F.col("api_event_id") == "3").first().details == "{}"


def test_door_key_keeps_first_poll_and_record(spark):
    rec = ('{{"timestamp":"2026-04-28T07:00:00Z","floor":{f},"doorsPeriods":'
           '{{"DOOR_A":{{"avg":{{"openingTime":{o}}},"count":{{"reversing":1}}}}}}}}')
    first = "[" + rec.format(f=2, o=100) + "," + rec.format(f=3, o=200) + "]"
    later = "[" + rec.format(f=4, o=300) + "]"
    out = controller.flatten_doors(payloads(spark, [("doors", "A", first),
                                                    ("doors", "A", later)]), lifts_df(spark))
    rows = out.collect()
    assert len(rows) == 1 and rows[0].floor == 2 and rows[0].door == "DOOR_A"
    assert rows[0].avg_opening_ms == 100 and rows[0].photocell_activations is None


def test_overview_objects_only(spark):
    rows = payloads(spark, [
        ("overview", "A", '{"availability":{"percentage":99.2,"availabilityLevel":"TARGET"},'
                          '"connection":{"online":true}}'),
        ("overview", "A", "[]"), ("overview", "A", "{}")])
    out = controller.flatten_availability(rows, lifts_df(spark)).orderBy("time").collect()
    assert [(r.availability_pct, r.online) for r in out] == [(99.2, True), (None, None)]


def test_weather_payload_daily_and_hourly(spark):
    body = ('{"P0917":{"days":[{"dayDate":"2024-01-02","temperatureMin":-12,'
            '"temperatureMax":48,"precipitation":7,"windSpeed":11,"sunshine":95,"icon":4},'
            '{"dayDate":"2024-02-30","temperatureMin":1}],'
            '"forecast1":{"start":1704153600000,"timeStep":3600000,"temperature":[12,15],'
            '"precipitationTotal":[3]}}}')
    polls = spark.createDataFrame([(T0, body)], schemas.WEATHER_PAYLOADS)
    day = weather.weather_daily(polls, "P0917").collect()
    assert len(day) == 1
    d = day[0]
    assert (d.temperature_min, d.temperature_max, d.temperature_avg, d.precipitation) == \
        (-1.2, 4.8, 1.8, 0.7)
    assert d.time == dt.datetime(2024, 1, 2, 12, 0) and d.source == "dwd_daily"
    hours = weather.weather_hourly(polls, "P0917").orderBy("time").collect()
    assert [(h.temperature, h.precipitation) for h in hours] == [(1.2, 0.3), (1.5, None)]
    assert hours[0].time == dt.datetime(2024, 1, 2, 0, 0)
    assert weather.invalid_day_count(polls, "P0917").first().invalid_days == 1


def test_weather_latest_poll_wins_with_nulls(spark):
    a = '{"P0917":{"days":[{"dayDate":"2024-01-02","temperatureMin":10,"temperatureMax":20}]}}'
    b = '{"P0917":{"days":[{"dayDate":"2024-01-02","temperatureMin":30}]}}'
    polls = spark.createDataFrame([(T0, a), (T0 + dt.timedelta(hours=1), b)],
                                  schemas.WEATHER_PAYLOADS)
    d = weather.weather_daily(polls, "P0917").first()
    assert d.temperature_min == 3.0 and d.temperature_max is None and d.temperature_avg is None


def _climate_lines(spark, archive, member, lines):
    return spark.createDataFrame([(archive, member, i + 1, line.encode("latin-1"))
                                  for i, line in enumerate(lines)], schemas.CLIMATE_LINES)


def test_climate_measures_and_missing_values(spark):
    lines = _climate_lines(spark, "x_hist.zip", "produkt_klima_tag_1.txt", [
        "STATIONS_ID;MESS_DATUM; FM; RSK; SDK; TMK;eor",
        "  917;20240102;  2.5; -999;  1.5;  3.4;eor",
        "  917;20240230;  1.0;  1.0;  1.0;  1.0;eor",
        "  917;20240103; -9999;  0.2;0.025;  abc;eor"])
    rows = climate.read_climate(lines).orderBy("time").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.wind_speed, a.sunshine_min, a.precipitation, a.temperature_avg) == (9.0, 90, None, 3.4)
    assert a.temperature_max is None and a.temperature_min is None
    assert (b.wind_speed, b.sunshine_min, b.temperature_avg) == (None, 2, None)


def test_archive_upsert_keeps_icon_and_source(spark):
    live = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 12, tzinfo=UTC), "P0917", 1.0, 2.0, 1.5, 0.0, 5.0, 10, 7,
          "dwd_daily")], schemas_daily())
    lines = (_climate_lines(spark, "a_hist.zip", "produkt_klima_tag_a.txt", [
        "MESS_DATUM;TMK;TXK", "20240102;  5.0;  9.0", "20240104;  1.0;  2.0"])
        .unionByName(_climate_lines(spark, "b_akt.zip", "produkt_klima_tag_b.txt", [
            "MESS_DATUM;TMK", "20240102;  6.0"]))
        .unionByName(_climate_lines(spark, "c_akt.zip", "Metadaten.txt", ["x"])))
    out = {r.time.day: r for r in climate.import_climate(live, lines, "P0917").collect()}
    assert out[2].temperature_avg == 6.0 and out[2].temperature_max is None
    assert out[2].icon == 7 and out[2].source == "dwd_daily" and out[2].wind_speed is None
    assert out[4].source == "dwd_opendata" and out[4].icon is None
    missing = [r.archive for r in climate.archives_without_product(lines).collect()]
    assert missing == ["c_akt.zip"]


def schemas_daily():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("time", T.TimestampType()), T.StructField("station_id", T.StringType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("temperature_avg", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("sunshine_min", T.IntegerType()), T.StructField("icon", T.IntegerType()),
        T.StructField("source", T.StringType())])


def test_csv_lines_parse_and_dedup(spark):
    path = "drop/A.csv"
    lines = spark.createDataFrame([
        (path, 1, "Timestamp;FLOOR "), (path, 2, "2026-04-01 08:00:00;4"),
        (path, 3, "2026-04-01 08:00:00;4"), (path, 4, "2026-04-01 08:00:00;5"),
        (path, 5, ";3"), (path, 6, "2026-04-01 09:00:00;n/a"),
        (path, 7, "2026-04-01 09:00:00;-1"), (path, 8, "2026-04-01 10:00:00;101"),
        (path, 9, " 2026-04-01 11:00:00 ; +7 ")], schemas.FLOOR_CSV_LINES)
    parsed = floor_files.parse_lines(lines)
    assert parsed.where(F.col("status") == "bad").count() == 3
    kept = floor_files.clean_lines(parsed).orderBy("time", "floor_value").collect()
    assert [(int(r.floor_value), r.line_no, r.quarantine) for r in kept] == \
        [(4, 2, False), (5, 4, False), (101, 8, True), (7, 9, False)]
    assert kept[0].lift_name == "A"
