"""Dashboard jobs: error, door, maintenance and weather panels and KPI tiles.

Every job reads the landed controller payloads, runs the matching ingest
operator and evaluates the panel over the dashboard range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.functions import band, join_dimension
from liftpulse.operators import panels
from liftpulse.plans import ingest
from liftpulse.plans.defaults import NOW, RANGE_END, RANGE_START


def _lifts(spark, root):
    return read_table(spark, root, "lifts")


# --- errors -----------------------------------------------------------------------------

def error_count(spark: SparkSession, root: str, now=NOW, start=RANGE_START,
                end=RANGE_END) -> DataFrame:
    """ERROR events in the last 24 hours and in the dashboard range."""
    return panels.error_count(ingest.controller_event_ingest(spark, root, min(start, now - dt.timedelta(days=1))), now, start, end)


def top_error_category(spark: SparkSession, root: str, start=RANGE_START,
                       end=RANGE_END) -> DataFrame:
    """The most frequent category among ERROR events in range."""
    return panels.top_error_category(ingest.controller_event_ingest(spark, root, start), start, end)


def safety_circuit_count(spark: SparkSession, root: str, start=RANGE_START,
                         end=RANGE_END) -> DataFrame:
    """Controller events of category SAFETY_CIRCUIT in range."""
    return panels.safety_circuit_count(ingest.controller_event_ingest(spark, root, start), start, end)


def errors_per_hour(spark: SparkSession, root: str, start=RANGE_START,
                    end=RANGE_END) -> DataFrame:
    """Hourly counts of door, drive, safety-circuit and other events."""
    return panels.errors_per_hour(ingest.controller_event_ingest(spark, root, start), start, end)


def errors_by_category(spark: SparkSession, root: str, start=RANGE_START,
                       end=RANGE_END) -> DataFrame:
    """Controller events per category (NULL is its own group)."""
    return panels.errors_by_category(ingest.controller_event_ingest(spark, root, start), start, end)


def error_log(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END,
              n: int = 200) -> DataFrame:
    """The newest controller events of the range with local log time."""
    return panels.error_log(ingest.controller_event_ingest(spark, root, start), _lifts(spark, root),
                            start, end, n)


def errors_by_time_of_day(spark: SparkSession, root: str, start=RANGE_START,
                          end=RANGE_END) -> DataFrame:
    """Counts of the four error classes per local clock hour."""
    return panels.errors_by_time_of_day(ingest.controller_event_ingest(spark, root, start), start, end)


def errors_by_floor(spark: SparkSession, root: str, start=RANGE_START,
                    end=RANGE_END) -> DataFrame:
    """Counts of door, drive and other events per floor label."""
    return panels.errors_by_floor(ingest.controller_event_ingest(spark, root, start), start, end)


def daily_errors_vs_weather(spark: SparkSession, root: str, start=RANGE_START,
                            end=RANGE_END) -> DataFrame:
    """ERROR events per UTC day next to the day's temperature and rain."""
    daily = panels.daily_errors(ingest.controller_event_ingest(spark, root, start), start, end)
    out = panels.against_weather(daily, ingest.daily_weather(spark, root), start, end)
    return out.select("day", "error_count", "temperature_avg", "precipitation")


# --- weather ----------------------------------------------------------------------------

def weather_series(spark: SparkSession, root: str, start=RANGE_START,
                   end=RANGE_END) -> DataFrame:
    """Daily mean temperature and rain over the dashboard range."""
    return panels.weather_series(ingest.daily_weather(spark, root), start, end)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First day, last day and row count of the daily weather table."""
    return ingest.daily_weather(spark, root).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("row_count"))


# --- doors ----------------------------------------------------------------------------------

def door_totals_today(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Door reversals and photocell activations since local midnight."""
    return panels.door_totals_today(ingest.door_stats_ingest(spark, root, now - dt.timedelta(days=2)), now)


def door_avg_times(spark: SparkSession, root: str, start=RANGE_START,
                   end=RANGE_END) -> DataFrame:
    """Fleet mean door opening and closing times."""
    return panels.door_avg_times(ingest.door_stats_ingest(spark, root, start), start, end)


def door_time_series(spark: SparkSession, root: str, start=RANGE_START,
                     end=RANGE_END) -> DataFrame:
    """Mean door opening and closing time per lift and period."""
    return panels.door_time_series(ingest.door_stats_ingest(spark, root, start), _lifts(spark, root),
                                   start, end)


def door_activity_per_hour(spark: SparkSession, root: str, start=RANGE_START,
                           end=RANGE_END) -> DataFrame:
    """Summed reversals and cycles per lift and UTC hour."""
    return panels.door_activity_per_hour(ingest.door_stats_ingest(spark, root, start),
                                         _lifts(spark, root), start, end)


def reversals_by_floor(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END,
                       names=None) -> DataFrame:
    """Door reversals per floor label and lift (long form of the pivot panel)."""
    return panels.reversals_by_floor(ingest.door_stats_ingest(spark, root, start), _lifts(spark, root),
                                     start, end, names)


def daily_doors_vs_weather(spark: SparkSession, root: str, start=RANGE_START,
                           end=RANGE_END) -> DataFrame:
    """Daily reversals and mean opening time next to temperature and rain."""
    daily = panels.daily_doors(ingest.door_stats_ingest(spark, root, start), start, end)
    out = panels.against_weather(daily, ingest.daily_weather(spark, root), start, end)
    return out.select("day", "reversals", "avg_opening_ms", "temperature_avg", "precipitation")


def reversals_by_temp_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean door reversals per period in five temperature bands (local date join)."""
    return panels.reversals_by_temp_band(ingest.door_stats_ingest(spark, root),
                                         ingest.daily_weather(spark, root))


# --- availability and maintenance ----------------------------------------------------

def avg_availability(spark: SparkSession, root: str, start=RANGE_START,
                     end=RANGE_END) -> DataFrame:
    """Mean availability per lift over the range."""
    return panels.avg_availability(ingest.availability_ingest(spark, root, start), _lifts(spark, root),
                                   start, end)


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest availability snapshot per lift with status and local time."""
    return panels.current_status(ingest.availability_ingest(spark, root), _lifts(spark, root))


def availability_series(spark: SparkSession, root: str, start=RANGE_START,
                        end=RANGE_END) -> DataFrame:
    """Availability per snapshot time and lift."""
    return panels.series(ingest.availability_ingest(spark, root, start), _lifts(spark, root),
                         start, end, "availability_pct")


def motor_start_series(spark: SparkSession, root: str, start=RANGE_START,
                       end=RANGE_END) -> DataFrame:
    """Motor starts up and down per counter period and lift."""
    return panels.series(ingest.count_stats_ingest(spark, root, start), _lifts(spark, root),
                         start, end, "motor_start_up", "motor_start_down")


def call_series(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Car and landing calls per counter period and lift."""
    return panels.series(ingest.count_stats_ingest(spark, root, start), _lifts(spark, root),
                         start, end, "car_calls", "landing_calls")


def time_split_series(spark: SparkSession, root: str, start=RANGE_START,
                      end=RANGE_END) -> DataFrame:
    """Drive, idle and loading ms per duration period and lift."""
    return panels.series(ingest.time_stats_ingest(spark, root, start), _lifts(spark, root),
                         start, end, "drive_ms", "idle_ms", "loading_ms")


def distance_series(spark: SparkSession, root: str, start=RANGE_START,
                    end=RANGE_END) -> DataFrame:
    """Metres driven per counter period and lift (per period, not cumulative)."""
    return panels.distance_series(ingest.count_stats_ingest(spark, root, start), _lifts(spark, root),
                                  start, end)


def distance_totals(spark: SparkSession, root: str, start=RANGE_START,
                    end=RANGE_END) -> DataFrame:
    """Legend totals of the distance panel per lift."""
    return panels.series_summary(distance_series(spark, root, start, end), ["elevator_name"],
                                 "distance_m", "_m")


def daily_motor_starts_vs_weather(spark: SparkSession, root: str, start=RANGE_START,
                                  end=RANGE_END) -> DataFrame:
    """Daily motor starts next to daily mean temperature."""
    daily = panels.daily_motor_starts(ingest.count_stats_ingest(spark, root, start), start, end)
    out = panels.against_weather(daily, ingest.daily_weather(spark, root), start, end,
                                 ("temperature_avg",))
    return out.select("day", "motor_starts", "temperature_avg")


def daily_idle_vs_weather(spark: SparkSession, root: str, start=RANGE_START,
                          end=RANGE_END) -> DataFrame:
    """Daily mean idle ms next to daily rain."""
    daily = panels.daily_idle(ingest.time_stats_ingest(spark, root, start), start, end)
    out = panels.against_weather(daily, ingest.daily_weather(spark, root), start, end,
                                 ("precipitation",))
    return out.select("day", "avg_idle_ms", "precipitation")


# --- KPI tiles ------------------------------------------------------------------------------

# Threshold steps (s1, s2) of the headline tiles: green below s1, yellow
# below s2, red from s2 on.
KPI_STEPS = {
    "errors_24h": (5, 20),
    "errors_range": (20, 80),
    "safety_events": (1, 5),
    "reversals_today": (10, 30),
    "photocell_today": (50, 200),
    "avg_opening_ms": (3000, 5000),
    "avg_closing_ms": (3000, 5000),
}
# Availability tiles: red below 90, yellow below 98, green otherwise.
AVAILABILITY_STEPS = (90, 98)


def dashboard_kpi_bands(spark: SparkSession, root: str, now=NOW, start=RANGE_START,
                        end=RANGE_END) -> DataFrame:
    """Each headline value with its colour band from the threshold steps."""
    since = min(start, now - dt.timedelta(days=2))
    errors = ingest.controller_event_ingest(spark, root, since)
    doors = ingest.door_stats_ingest(spark, root, since)
    renamed = {"reversals": "reversals_today", "photocell_activations": "photocell_today"}
    parts = [errors.agg(*panels.error_counts(now, start, end), panels.safety_circuits(start, end)),
             doors.agg(*panels.door_totals(now), *panels.door_means(start, end))]
    long = None
    for part in parts:
        pairs = ", ".join(f"'{renamed.get(c, c)}', CAST({c} AS DOUBLE)" for c in part.columns)
        rows = part.selectExpr(f"stack({len(part.columns)}, {pairs}) as (kpi, value)")
        long = rows if long is None else long.unionByName(rows)
    steps = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in KPI_STEPS.items()],
                                  "kpi string, s1 double, s2 double")
    v = F.col("value")
    banded = join_dimension(long, steps, "kpi").select(
        "kpi", "value",
        F.when(v.isNull(), None).when(v < F.col("s1"), "green")
        .when(v < F.col("s2"), "yellow").otherwise("red").alias("band"))
    avail = avg_availability(spark, root, start, end).select(
        F.concat(F.lit("availability:"), "elevator_name").alias("kpi"),
        F.col("avg_availability").alias("value"))
    avail = avail.select("kpi", "value",
                         band(F.col("value"), AVAILABILITY_STEPS, ("red", "yellow", "green"))
                         .alias("band"))
    return banded.unionByName(avail)


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

_RANGE = "BETWEEN TIMESTAMP '2026-04-23 12:00:00' AND TIMESTAMP '2026-04-30 12:00:00'"
_BERLIN = "((time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin')"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


ERROR_COUNT_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT count(*) FILTER (WHERE event_type = 'ERROR' AND time BETWEEN
         TIMESTAMP '2026-04-29 12:00:00' AND TIMESTAMP '2026-04-30 12:00:00') AS errors_24h,
       count(*) FILTER (WHERE event_type = 'ERROR' AND time {_RANGE}) AS errors_range
FROM errors""")

TOP_ERROR_CATEGORY_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT category, count(*) AS error_count FROM errors
WHERE event_type = 'ERROR' AND time {_RANGE}
GROUP BY category ORDER BY error_count DESC, category ASC NULLS LAST LIMIT 1""")

SAFETY_CIRCUIT_COUNT_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT count(*) FILTER (WHERE category = 'SAFETY_CIRCUIT' AND time {_RANGE}) AS safety_events
FROM errors""")

ERRORS_PER_HOUR_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT date_trunc('hour', time) AS hour,
       CASE WHEN category IN ('DOOR', 'DRIVE', 'SAFETY_CIRCUIT') THEN category
            ELSE 'SONSTIGE' END AS error_class,
       count(*) AS error_count
FROM errors WHERE category IS NOT NULL AND time {_RANGE}
GROUP BY 1, 2""")

ERRORS_BY_CATEGORY_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT category, count(*) AS error_count FROM errors WHERE time {_RANGE} GROUP BY 1""")

ERROR_LOG_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT e.time, strftime({_BERLIN.replace('time', 'e.time')}, '%d.%m. %H:%M:%S') AS local_time,
       l.name AS elevator_name, e.event_type, e.category, e.floor, e.e4_id
FROM errors e JOIN lifts l ON l.id = e.elevator_id
WHERE e.time {_RANGE}
ORDER BY e.time DESC, l.name ASC, e.api_event_id ASC NULLS LAST, e.e4_id ASC NULLS LAST
LIMIT 200""")

ERRORS_BY_TIME_OF_DAY_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT lpad(CAST(hour({_BERLIN}) AS VARCHAR), 2, '0') || ':00' AS hour_label,
       count(*) FILTER (WHERE category = 'DOOR') AS door,
       count(*) FILTER (WHERE category = 'DRIVE') AS drive,
       count(*) FILTER (WHERE category = 'SAFETY_CIRCUIT') AS safety_circuit,
       count(*) FILTER (WHERE category IS NOT NULL
                        AND category NOT IN ('DOOR', 'DRIVE', 'SAFETY_CIRCUIT')) AS other
FROM errors WHERE time {_RANGE} GROUP BY 1""")

ERRORS_BY_FLOOR_SQL = _with(ingest.ERRORS_CTE, f"""
SELECT coalesce(CAST(floor AS VARCHAR), '?') AS floor_label,
       count(*) FILTER (WHERE category = 'DOOR') AS door,
       count(*) FILTER (WHERE category = 'DRIVE') AS drive,
       count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN ('DOOR', 'DRIVE'))
         AS other
FROM errors WHERE time {_RANGE} GROUP BY 1""")

DOOR_TOTALS_TODAY_SQL = _with(ingest.DOORS_CTE, """
SELECT coalesce(sum(reversing_count), 0) AS reversals,
       coalesce(sum(photocell_activations), 0) AS photocell_activations
FROM doors
WHERE time BETWEEN TIMESTAMP '2026-04-29 22:00:00' AND TIMESTAMP '2026-04-30 12:00:00'""")

DOOR_AVG_TIMES_SQL = _with(ingest.DOORS_CTE, f"""
SELECT round(avg(avg_opening_ms), 0) AS avg_opening_ms,
       round(avg(avg_closing_ms), 0) AS avg_closing_ms
FROM doors WHERE time {_RANGE}""")

DOOR_TIME_SERIES_SQL = _with(ingest.DOORS_CTE, f"""
SELECT d.time, l.name AS elevator_name, avg(d.avg_opening_ms) AS avg_opening_ms,
       avg(d.avg_closing_ms) AS avg_closing_ms
FROM doors d JOIN lifts l ON l.id = d.elevator_id
WHERE d.time {_RANGE} GROUP BY 1, 2""")

DOOR_ACTIVITY_PER_HOUR_SQL = _with(ingest.DOORS_CTE, f"""
SELECT date_trunc('hour', d.time) AS hour, l.name AS elevator_name,
       sum(d.reversing_count) AS reversals, sum(d.cycles_count) AS cycles
FROM doors d JOIN lifts l ON l.id = d.elevator_id
WHERE d.time {_RANGE} GROUP BY 1, 2""")

REVERSALS_BY_FLOOR_SQL = _with(ingest.DOORS_CTE, f"""
SELECT coalesce(CAST(d.floor AS VARCHAR), '?') AS floor_label, l.name AS elevator_name,
       sum(d.reversing_count) AS reversals
FROM doors d JOIN lifts l ON l.id = d.elevator_id
WHERE d.time {_RANGE} GROUP BY 1, 2""")

AVG_AVAILABILITY_SQL = _with(ingest.AVAILABILITY_CTE, f"""
SELECT l.name AS elevator_name, round(avg(a.availability_pct), 1) AS avg_availability
FROM avail a JOIN lifts l ON l.id = a.elevator_id
WHERE a.time {_RANGE} GROUP BY 1""")

AVAILABILITY_SERIES_SQL = _with(ingest.AVAILABILITY_CTE, f"""
SELECT a.time, l.name AS elevator_name, a.availability_pct
FROM avail a JOIN lifts l ON l.id = a.elevator_id WHERE a.time {_RANGE}""")


def _series(cte: str, table: str, cols: str) -> str:
    return _with(cte, f"""
SELECT s.time, l.name AS elevator_name, {cols}
FROM {table} s JOIN lifts l ON l.id = s.elevator_id WHERE s.time {_RANGE}""")


MOTOR_START_SERIES_SQL = _series(ingest.COUNTS_CTE, "counts",
                                 "s.motor_start_up, s.motor_start_down")
CALL_SERIES_SQL = _series(ingest.COUNTS_CTE, "counts", "s.car_calls, s.landing_calls")
DISTANCE_SERIES_SQL = _series(ingest.COUNTS_CTE, "counts",
                              "s.total_distance_mm / 1000.0 AS distance_m")
TIME_SPLIT_SERIES_SQL = _series(ingest.TIMES_CTE, "times", "s.drive_ms, s.idle_ms, s.loading_ms")

DISTANCE_TOTALS_SQL = _with(ingest.COUNTS_CTE, f"""
SELECT l.name AS elevator_name, sum(s.total_distance_mm / 1000.0) AS total_m,
       avg(s.total_distance_mm / 1000.0) AS mean_m, min(s.total_distance_mm / 1000.0) AS min_m
FROM counts s JOIN lifts l ON l.id = s.elevator_id WHERE s.time {_RANGE} GROUP BY 1""")

_WEATHER = ingest.DAILY_WEATHER_CTE + f""",
ws AS (SELECT CAST(time AS DATE) AS day, temperature_avg, precipitation FROM daily_weather
       WHERE time {_RANGE})"""

WEATHER_SERIES_SQL = _with(ingest.DAILY_WEATHER_CTE, f"""
SELECT time, temperature_avg, precipitation FROM daily_weather WHERE time {_RANGE}""")

WEATHER_COVERAGE_SQL = _with(ingest.DAILY_WEATHER_CTE, """
SELECT min(time) AS first_time, max(time) AS last_time, count(*) AS row_count
FROM daily_weather""")

DAILY_ERRORS_VS_WEATHER_SQL = _with(ingest.ERRORS_CTE + "," + _WEATHER, f"""
SELECT day, e.error_count, ws.temperature_avg, ws.precipitation
FROM (SELECT CAST(time AS DATE) AS day, count(*) AS error_count FROM errors
      WHERE event_type = 'ERROR' AND time {_RANGE} GROUP BY 1) e
FULL OUTER JOIN ws USING (day)""")

DAILY_DOORS_VS_WEATHER_SQL = _with(ingest.DOORS_CTE + "," + _WEATHER, f"""
SELECT day, d.reversals, d.avg_opening_ms, ws.temperature_avg, ws.precipitation
FROM (SELECT CAST(time AS DATE) AS day, sum(reversing_count) AS reversals,
             avg(avg_opening_ms) AS avg_opening_ms
      FROM doors WHERE time {_RANGE} GROUP BY 1) d
FULL OUTER JOIN ws USING (day)""")

DAILY_MOTOR_STARTS_VS_WEATHER_SQL = _with(ingest.COUNTS_CTE + "," + _WEATHER, f"""
SELECT day, c.motor_starts, ws.temperature_avg
FROM (SELECT CAST(time AS DATE) AS day, sum(motor_start_up + motor_start_down) AS motor_starts
      FROM counts WHERE time {_RANGE} GROUP BY 1) c
FULL OUTER JOIN ws USING (day)""")

DAILY_IDLE_VS_WEATHER_SQL = _with(ingest.TIMES_CTE + "," + _WEATHER, f"""
SELECT day, t.avg_idle_ms, ws.precipitation
FROM (SELECT CAST(time AS DATE) AS day, avg(idle_ms) AS avg_idle_ms
      FROM times WHERE time {_RANGE} GROUP BY 1) t
FULL OUTER JOIN ws USING (day)""")

REVERSALS_BY_TEMP_BAND_SQL = _with(ingest.DOORS_CTE + "," + ingest.DAILY_WEATHER_CTE + """,
j AS (
  SELECT d.reversing_count, w.temperature_avg AS t
  FROM doors d LEFT JOIN daily_weather w
    ON CAST(w.time AS DATE) = CAST((d.time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' AS DATE))
SELECT CASE WHEN t < 0 THEN '< 0°C' WHEN t < 10 THEN '0–10°C' WHEN t < 20 THEN '10–20°C'
            WHEN t < 30 THEN '20–30°C' ELSE '> 30°C' END AS temp_band,
       CASE WHEN count(reversing_count) > 0
            THEN ((200 * sum(reversing_count) + count(reversing_count))
                  // (2 * count(reversing_count))) / 100.0 END AS avg_reversals,
       count(*) AS row_count
FROM j GROUP BY 1""", "")

CURRENT_STATUS_SQL = _with(ingest.AVAILABILITY_CTE, """
SELECT l.name AS elevator_name, round(a.availability_pct, 1) AS availability_pct,
       a.operating_category, CASE WHEN a.online THEN 'Online' ELSE 'Offline' END AS status,
       strftime((a.time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin', '%d.%m. %H:%M')
         AS local_time,
       a.time
FROM avail a JOIN lifts l ON l.id = a.elevator_id
WHERE (a.elevator_id, a.time) IN (SELECT elevator_id, max(time) FROM avail GROUP BY 1)""")

DASHBOARD_KPI_BANDS_SQL = _with(
    ingest.ERRORS_CTE + "," + ingest.DOORS_CTE + "," + ingest.AVAILABILITY_CTE + ",", f"""
tiles AS (
  SELECT 'errors_24h' AS kpi, CAST(count(*) FILTER (WHERE event_type = 'ERROR' AND time BETWEEN
           TIMESTAMP '2026-04-29 12:00:00' AND TIMESTAMP '2026-04-30 12:00:00') AS DOUBLE) AS value,
         5.0 AS s1, 20.0 AS s2 FROM errors
  UNION ALL SELECT 'errors_range', CAST(count(*) FILTER (WHERE event_type = 'ERROR'
           AND time {_RANGE}) AS DOUBLE), 20.0, 80.0 FROM errors
  UNION ALL SELECT 'safety_events', CAST(count(*) FILTER (WHERE category = 'SAFETY_CIRCUIT'
           AND time {_RANGE}) AS DOUBLE), 1.0, 5.0 FROM errors
  UNION ALL SELECT 'reversals_today', CAST(coalesce(sum(reversing_count), 0) AS DOUBLE), 10.0,
           30.0 FROM doors
           WHERE time BETWEEN TIMESTAMP '2026-04-29 22:00:00' AND TIMESTAMP '2026-04-30 12:00:00'
  UNION ALL SELECT 'photocell_today', CAST(coalesce(sum(photocell_activations), 0) AS DOUBLE),
           50.0, 200.0 FROM doors
           WHERE time BETWEEN TIMESTAMP '2026-04-29 22:00:00' AND TIMESTAMP '2026-04-30 12:00:00'
  UNION ALL SELECT 'avg_opening_ms', round(avg(avg_opening_ms), 0), 3000.0, 5000.0 FROM doors
           WHERE time {_RANGE}
  UNION ALL SELECT 'avg_closing_ms', round(avg(avg_closing_ms), 0), 3000.0, 5000.0 FROM doors
           WHERE time {_RANGE}),
avail_tiles AS (
  SELECT 'availability:' || l.name AS kpi, round(avg(a.availability_pct), 1) AS value
  FROM avail a JOIN lifts l ON l.id = a.elevator_id WHERE a.time {_RANGE} GROUP BY l.name)
SELECT kpi, value, CASE WHEN value IS NULL THEN NULL WHEN value < s1 THEN 'green'
                        WHEN value < s2 THEN 'yellow' ELSE 'red' END AS band
FROM tiles
UNION ALL
SELECT kpi, value, CASE WHEN value IS NULL THEN NULL WHEN value < 90 THEN 'red'
                        WHEN value < 98 THEN 'yellow' ELSE 'green' END
FROM avail_tiles""")
