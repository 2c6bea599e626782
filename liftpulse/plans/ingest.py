"""Batch ingest jobs: landed payloads and archives to the stored tables.

Each job returns the table it would store.  The same operators run inside the
streaming jobs of :mod:`liftpulse.streaming`, one micro-batch at a time.  With
``since``, only records from then on are sure to be complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.functions import ts
from liftpulse.operators import weather_joins
from liftpulse.plans.defaults import STATION_ID
from liftpulse.sources import climate, controller, weather


# how far a controller's clock may run ahead of the poller's
CLOCK_AHEAD = dt.timedelta(days=1)


def _payloads(spark: SparkSession, root: str, since: dt.datetime | None):
    """Payloads that can hold records from ``since`` on, and the lifts.

    A record is polled after it happened, so older polls hold none of them and
    the scan can skip their rows.  Late records come with newer polls.
    """
    payloads = read_table(spark, root, "controller_payloads")
    if since is not None:
        payloads = payloads.where(F.col("received_at") >= ts(since - CLOCK_AHEAD))
    return payloads, read_table(spark, root, "lifts")


def availability_ingest(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Overview payloads to availability snapshots (append-only, repeats kept)."""
    return controller.flatten_availability(*_payloads(spark, root, since))


def controller_event_ingest(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Event payloads to the error/event table, repeats of overlapping polls dropped."""
    return controller.flatten_errors(*_payloads(spark, root, since))


def door_stats_ingest(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Door-period payloads to one row per period, lift and door."""
    return controller.flatten_doors(*_payloads(spark, root, since))


def count_stats_ingest(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Hourly counter payloads to one row per lift and period."""
    return controller.flatten_count_stats(*_payloads(spark, root, since))


def time_stats_ingest(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Hourly duration payloads to one row per lift and period."""
    return controller.flatten_time_stats(*_payloads(spark, root, since))


def weather_daily_ingest(spark: SparkSession, root: str, station_id: str = STATION_ID) -> DataFrame:
    """Daily forecast-service entries to station-day rows, last write wins."""
    return weather.weather_daily(read_table(spark, root, "weather_payloads"), station_id)


def weather_hourly_ingest(spark: SparkSession, root: str,
                          station_id: str = STATION_ID) -> DataFrame:
    """Hourly forecast arrays to station-hour rows, last write wins."""
    return weather.weather_hourly(read_table(spark, root, "weather_payloads"), station_id)


def climate_archive_import(spark: SparkSession, root: str,
                           station_id: str = STATION_ID) -> DataFrame:
    """The daily weather table: live daily rows with the climate archives upserted."""
    daily = weather_daily_ingest(spark, root, station_id)
    return climate.import_climate(daily, read_table(spark, root, "climate_lines"), station_id)


def daily_weather(spark: SparkSession, root: str, station_id: str = STATION_ID) -> DataFrame:
    """The daily weather table used by the weather joins and forecasts."""
    return climate_archive_import(spark, root, station_id)


def weather_forecast_skill(spark: SparkSession, root: str, station_id: str = STATION_ID) -> DataFrame:
    """How good the forecast service's daily weather was, by days ahead; every revision counts."""
    forecasts = weather.parse_daily(read_table(spark, root, "weather_payloads"), station_id).where("time is not null")
    return weather_joins.forecast_skill(forecasts, climate.observed_days(read_table(spark, root, "climate_lines"), station_id))


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------
# Each ``*_CTE`` defines the stored table of one controller feed as a named
# subquery, so the dashboard panels can build on it.

_ITEMS = """
{name}_p AS (
  SELECT c.received_at, l.id AS elevator_id, c.body
  FROM controller_payloads c JOIN lifts l ON l.name = c.elevator_name
  WHERE c.feed = '{feed}'),
{name}_i AS (
  SELECT received_at, elevator_id, unnest(json_extract(body, '$[*]')) AS item,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
  FROM {name}_p)"""


def _iso(expr: str) -> str:
    return (f"TRY_CAST(CASE WHEN trim({expr}) = '' THEN NULL ELSE trim({expr}) END "
            f"AS TIMESTAMPTZ) AT TIME ZONE 'UTC'")


ERRORS_CTE = _ITEMS.format(name="ev", feed="events") + f""",
ev_e AS (
  SELECT {_iso("json_extract_string(item, '$.date')")} AS time, elevator_id,
         json_extract_string(item, '$.id') AS api_event_id,
         CASE WHEN coalesce(CASE json_type(item, '$.fstId')
                WHEN 'VARCHAR' THEN json_extract_string(item, '$.fstId') <> ''
                WHEN 'BOOLEAN' THEN json_extract_string(item, '$.fstId') = 'true'
                WHEN 'NULL' THEN false
                WHEN 'OBJECT' THEN json_extract(item, '$.fstId')::VARCHAR <> '{{}}'
                WHEN 'ARRAY' THEN json_extract(item, '$.fstId')::VARCHAR <> '[]'
                ELSE TRY_CAST(json_extract_string(item, '$.fstId') AS DOUBLE) <> 0 END, false)
              THEN 'ERROR' ELSE 'EVENT' END AS event_type,
         json_extract_string(item, '$.category') AS category,
         TRY_CAST(json_extract_string(item, '$.floor') AS SMALLINT) AS floor,
         TRY_CAST(json_extract_string(item, '$.posMM') AS INTEGER) AS pos_mm,
         json_extract_string(item, '$.e4Id') AS e4_id,
         json_extract_string(item, '$.fstId') AS fst_id,
         CASE WHEN coalesce(json_type(item, '$.details'), 'NULL') = 'NULL' THEN '{{}}'
              ELSE json_extract(item, '$.details')::VARCHAR END AS details,
         received_at, pos
  FROM ev_i),
errors AS (
  SELECT time, elevator_id, api_event_id, event_type, category, floor, pos_mm, e4_id, fst_id,
         details
  FROM (SELECT *, row_number() OVER (PARTITION BY time, elevator_id, api_event_id
                                     ORDER BY received_at, pos) AS rk
        FROM ev_e WHERE time IS NOT NULL)
  WHERE api_event_id IS NULL OR rk = 1)"""

DOORS_CTE = _ITEMS.format(name="dr", feed="doors") + f""",
dr_r AS (
  SELECT received_at, pos, elevator_id,
         {_iso("json_extract_string(item, '$.timestamp')")} AS time,
         TRY_CAST(json_extract_string(item, '$.floor') AS SMALLINT) AS floor,
         json_extract(item, '$.doorsPeriods') AS periods,
         unnest(json_keys(item, '$.doorsPeriods')) AS door_key
  FROM dr_i),
dr_e AS (
  SELECT time, elevator_id, floor,
         coalesce(json_extract_string(periods, '$."' || door_key || '".door'), door_key) AS door,
         TRY_CAST(json_extract_string(periods, '$."' || door_key || '".avg.openingTime')
                  AS INTEGER) AS avg_opening_ms,
         TRY_CAST(json_extract_string(periods, '$."' || door_key || '".avg.closingTime')
                  AS INTEGER) AS avg_closing_ms,
         TRY_CAST(json_extract_string(periods, '$."' || door_key || '".count.reversing')
                  AS INTEGER) AS reversing_count,
         TRY_CAST(json_extract_string(periods, '$."' || door_key || '".count.cycles')
                  AS INTEGER) AS cycles_count,
         TRY_CAST(json_extract_string(periods, '$."' || door_key || '".photocell.activations')
                  AS INTEGER) AS photocell_activations,
         TRY_CAST(json_extract_string(periods, '$."' || door_key || '".photocell.timeSpent')
                  AS INTEGER) AS photocell_time_ms,
         received_at, pos
  FROM dr_r WHERE time IS NOT NULL),
doors AS (
  SELECT time, elevator_id, floor, door, avg_opening_ms, avg_closing_ms, reversing_count,
         cycles_count, photocell_activations, photocell_time_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY time, elevator_id, door
                                     ORDER BY received_at, pos) AS rk FROM dr_e)
  WHERE rk = 1)"""


def _num(path: str, kind: str) -> str:
    return f"TRY_CAST(json_extract_string(item, '{path}') AS {kind})"


COUNTS_CTE = _ITEMS.format(name="ct", feed="counts") + f""",
ct_e AS (
  SELECT {_iso("json_extract_string(item, '$.timestamp')")} AS time, elevator_id,
         {_num('$.count.carCalls', 'INTEGER')} AS car_calls,
         {_num('$.count.landingCalls', 'INTEGER')} AS landing_calls,
         {_num('$.count.standardDrives', 'INTEGER')} AS standard_drives,
         {_num('$.count.parkDrives', 'INTEGER')} AS park_drives,
         {_num('$.count.motorStartUpwards', 'INTEGER')} AS motor_start_up,
         {_num('$.count.motorStartDownwards', 'INTEGER')} AS motor_start_down,
         {_num('$.totalDistanceDriven', 'BIGINT')} AS total_distance_mm,
         {_num('$.avg.carCallsLeavingMain', 'DOUBLE')} AS avg_car_calls_main,
         {_num('$.avg.carLoading', 'DOUBLE')} AS avg_car_loading,
         received_at, pos
  FROM ct_i),
counts AS (
  SELECT * EXCLUDE (received_at, pos, rk)
  FROM (SELECT *, row_number() OVER (PARTITION BY time, elevator_id
                                     ORDER BY received_at, pos) AS rk
        FROM ct_e WHERE time IS NOT NULL)
  WHERE rk = 1)"""

TIMES_CTE = _ITEMS.format(name="tm", feed="times") + f""",
tm_e AS (
  SELECT {_iso("json_extract_string(item, '$.timestamp')")} AS time, elevator_id,
         {_num('$.time.drive', 'BIGINT')} AS drive_ms,
         {_num('$.time.idle', 'BIGINT')} AS idle_ms,
         {_num('$.time.driveUp', 'BIGINT')} AS drive_up_ms,
         {_num('$.time.driveDown', 'BIGINT')} AS drive_down_ms,
         {_num('$.time.loading', 'BIGINT')} AS loading_ms,
         {_num('$.time.lightOff', 'BIGINT')} AS light_off_ms,
         {_num('$.time.esmSleep', 'BIGINT')} AS esm_sleep_ms,
         received_at, pos
  FROM tm_i),
times AS (
  SELECT * EXCLUDE (received_at, pos, rk)
  FROM (SELECT *, row_number() OVER (PARTITION BY time, elevator_id
                                     ORDER BY received_at, pos) AS rk
        FROM tm_e WHERE time IS NOT NULL)
  WHERE rk = 1)"""

AVAILABILITY_CTE = """
avail AS (
  SELECT c.received_at AT TIME ZONE 'UTC' AS time, l.id AS elevator_id,
         TRY_CAST(json_extract_string(c.body, '$.availability.percentage') AS DOUBLE)
           AS availability_pct,
         json_extract_string(c.body, '$.availability.availabilityLevel') AS availability_level,
         json_extract_string(c.body, '$.condition') AS condition,
         json_extract_string(c.body, '$.running.operatingCategory') AS operating_category,
         CASE json_extract_string(c.body, '$.connection.online')
              WHEN 'true' THEN true WHEN 'false' THEN false END AS online
  FROM controller_payloads c JOIN lifts l ON l.name = c.elevator_name
  WHERE c.feed = 'overview' AND json_type(c.body) = 'OBJECT')"""

CONTROLLER_EVENT_INGEST_SQL = f"WITH {ERRORS_CTE} SELECT * FROM errors"
DOOR_STATS_INGEST_SQL = f"WITH {DOORS_CTE} SELECT * FROM doors"
COUNT_STATS_INGEST_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"
TIME_STATS_INGEST_SQL = f"WITH {TIMES_CTE} SELECT * FROM times"
AVAILABILITY_INGEST_SQL = f"WITH {AVAILABILITY_CTE} SELECT * FROM avail"

WEATHER_DAILY_CTE = """
wd_i AS (
  SELECT received_at, unnest(json_extract(body, '$.P0917.days[*]')) AS d,
         generate_subscripts(json_extract(body, '$.P0917.days[*]'), 1) AS pos
  FROM weather_payloads),
wd_e AS (
  SELECT CASE WHEN regexp_matches(json_extract_string(d, '$.dayDate'),
                                  '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(json_extract_string(d, '$.dayDate'), '%Y-%m-%d') END
           + INTERVAL 12 HOUR AS time,
         'P0917' AS station_id,
         TRY_CAST(json_extract_string(d, '$.temperatureMin') AS DOUBLE) / 10 AS temperature_min,
         TRY_CAST(json_extract_string(d, '$.temperatureMax') AS DOUBLE) / 10 AS temperature_max,
         CAST(round(CAST(TRY_CAST(json_extract_string(d, '$.temperatureMin') AS DOUBLE)
                         + TRY_CAST(json_extract_string(d, '$.temperatureMax') AS DOUBLE)
                         AS DECIMAL(18, 3)) / 20, 1) AS DOUBLE) AS temperature_avg,
         TRY_CAST(json_extract_string(d, '$.precipitation') AS DOUBLE) / 10 AS precipitation,
         TRY_CAST(json_extract_string(d, '$.windSpeed') AS DOUBLE) AS wind_speed,
         TRY_CAST(json_extract_string(d, '$.sunshine') AS INTEGER) AS sunshine_min,
         TRY_CAST(json_extract_string(d, '$.icon') AS INTEGER) AS icon,
         'dwd_daily' AS source, received_at, pos
  FROM wd_i),
weather_daily AS (
  SELECT * EXCLUDE (received_at, pos, rk)
  FROM (SELECT *, row_number() OVER (PARTITION BY time, station_id
                                     ORDER BY received_at DESC, pos DESC) AS rk
        FROM wd_e WHERE time IS NOT NULL)
  WHERE rk = 1)"""

WEATHER_HOURLY_CTE = """
wh_f AS (
  SELECT received_at,
         TRY_CAST(json_extract_string(body, '$.P0917.forecast1.start') AS BIGINT) AS start_ms,
         coalesce(TRY_CAST(json_extract_string(body, '$.P0917.forecast1.timeStep') AS BIGINT),
                  3600000) AS step_ms,
         json_extract(body, '$.P0917.forecast1.temperature[*]') AS temps,
         json_extract(body, '$.P0917.forecast1.precipitationTotal[*]') AS rains
  FROM weather_payloads),
wh_e AS (
  SELECT received_at, start_ms, step_ms, rains, unnest(temps) AS t,
         generate_subscripts(temps, 1) AS k
  FROM wh_f WHERE start_ms IS NOT NULL),
weather_hourly AS (
  SELECT time, station_id, temperature, precipitation FROM (
    SELECT make_timestamp((start_ms + (k - 1) * step_ms) * 1000) AS time, 'P0917' AS station_id,
           TRY_CAST(CAST(t AS VARCHAR) AS DOUBLE) / 10 AS temperature,
           TRY_CAST(CAST(rains[k] AS VARCHAR) AS DOUBLE) / 10 AS precipitation,
           row_number() OVER (PARTITION BY start_ms + (k - 1) * step_ms
                              ORDER BY received_at DESC, k DESC) AS rk
    FROM wh_e)
  WHERE rk = 1)"""

_CLIMATE_VALUE = """CASE WHEN TRY_CAST(cells[list_position(header, '{col}')] AS DECIMAL(18, 4))
                 IN (-999, -9999) THEN NULL
            ELSE TRY_CAST(cells[list_position(header, '{col}')] AS DECIMAL(18, 4)) END"""

DAILY_WEATHER_CTE = WEATHER_DAILY_CTE + """,
cl_m AS (
  SELECT archive, min(member) AS member FROM climate_lines
  WHERE starts_with(member, 'produkt_klima_tag') GROUP BY 1),
cl_c AS (
  SELECT c.archive, c.member, c.line_no,
         list_transform(string_split(CAST(c.content AS VARCHAR), ';'), lambda x: trim(x)) AS cells
  FROM climate_lines c JOIN cl_m USING (archive, member)),
cl_h AS (SELECT archive, member, cells AS header FROM cl_c WHERE line_no = 1),
cl_v AS (
  SELECT d.archive, h.header, d.cells FROM cl_c d JOIN cl_h h USING (archive, member)
  WHERE d.line_no > 1),
cl_r AS (
  SELECT archive,
         try_strptime(cells[list_position(header, 'MESS_DATUM')], '%Y%m%d')
           + INTERVAL 12 HOUR AS time,
         CAST(""" + _CLIMATE_VALUE.format(col="TNK") + """ AS DOUBLE) AS temperature_min,
         CAST(""" + _CLIMATE_VALUE.format(col="TXK") + """ AS DOUBLE) AS temperature_max,
         CAST(""" + _CLIMATE_VALUE.format(col="TMK") + """ AS DOUBLE) AS temperature_avg,
         CAST(""" + _CLIMATE_VALUE.format(col="RSK") + """ AS DOUBLE) AS precipitation,
         CAST(round(""" + _CLIMATE_VALUE.format(col="FM") + """ * 3.6, 1) AS DOUBLE)
           AS wind_speed,
         CAST(round_even(""" + _CLIMATE_VALUE.format(col="SDK") + """ * 60, 0) AS INTEGER)
           AS sunshine_min,
         CASE WHEN contains(archive, '_akt') THEN 1 ELSE 0 END AS archive_rank
  FROM cl_v),
cl_best AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY archive_rank DESC, archive DESC)
      AS rk FROM cl_r WHERE time IS NOT NULL)
  WHERE rk = 1),
daily_weather AS (
  SELECT coalesce(w.time, a.time) AS time, 'P0917' AS station_id,
         CASE WHEN a.time IS NOT NULL THEN a.temperature_min ELSE w.temperature_min END
           AS temperature_min,
         CASE WHEN a.time IS NOT NULL THEN a.temperature_max ELSE w.temperature_max END
           AS temperature_max,
         CASE WHEN a.time IS NOT NULL THEN a.temperature_avg ELSE w.temperature_avg END
           AS temperature_avg,
         CASE WHEN a.time IS NOT NULL THEN a.precipitation ELSE w.precipitation END
           AS precipitation,
         CASE WHEN a.time IS NOT NULL THEN a.wind_speed ELSE w.wind_speed END AS wind_speed,
         CASE WHEN a.time IS NOT NULL THEN a.sunshine_min ELSE w.sunshine_min END
           AS sunshine_min,
         CASE WHEN w.time IS NOT NULL THEN w.icon END AS icon,
         CASE WHEN w.time IS NOT NULL THEN w.source ELSE 'dwd_opendata' END AS source
  FROM weather_daily w FULL OUTER JOIN cl_best a ON a.time = w.time)"""

WEATHER_DAILY_INGEST_SQL = f"WITH {WEATHER_DAILY_CTE} SELECT * FROM weather_daily"
WEATHER_HOURLY_INGEST_SQL = f"WITH {WEATHER_HOURLY_CTE} SELECT * FROM weather_hourly"
CLIMATE_ARCHIVE_IMPORT_SQL = f"WITH {DAILY_WEATHER_CTE} SELECT * FROM daily_weather"

WEATHER_FORECAST_SKILL_SQL = f"WITH {DAILY_WEATHER_CTE}" + """
SELECT CAST(f.time AS DATE) - CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) AS lead_days, count(*) AS forecasts,
       avg(abs(f.temperature_avg - o.temperature_avg)) AS temperature_mae,
       avg(f.temperature_avg - o.temperature_avg) AS temperature_bias,
       avg(abs(f.precipitation - o.precipitation)) AS precipitation_mae
FROM wd_e f JOIN cl_best o ON o.time = f.time GROUP BY 1
"""
