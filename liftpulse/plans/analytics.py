"""Weather joins, trip anomalies and alert-rule jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.operators import alerts, anomalies, usage, weather_joins
from liftpulse.plans import ingest
from liftpulse.plans.defaults import NOW, RANGE_END, RANGE_START

DAY = dt.timedelta(days=1)


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return usage.daily_trips(read_table(spark, root, "lift_events"),
                             read_table(spark, root, "lifts"))


# --- weather joins -------------------------------------------------------------------

def trips_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per lift with that day's weather attached."""
    return weather_joins.trips_weather_daily(_daily(spark, root), ingest.daily_weather(spark, root))


def weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per lift, correlation of daily trips with temperature and rain."""
    return weather_joins.weather_correlation(_daily(spark, root), ingest.daily_weather(spark, root))


def trips_by_temp_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily trips per lift in seven temperature bands."""
    return weather_joins.trips_by_temp_band(_daily(spark, root), ingest.daily_weather(spark, root))


def trips_by_rain_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily trips per lift in five rain bands."""
    return weather_joins.trips_by_rain_band(_daily(spark, root), ingest.daily_weather(spark, root))


# --- anomalies ------------------------------------------------------------------------

def trip_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Lift-days whose trips deviate from the same-weekday history."""
    return anomalies.trip_anomalies(_daily(spark, root))


def trip_anomalies_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every lift-day scored, with zero z where the deviation is missing or zero."""
    return anomalies.trip_anomalies_lenient(_daily(spark, root))


def anomaly_alert_run(spark: SparkSession, root: str, now=NOW, days_back: int = 1) -> DataFrame:
    """The daily alert job: recent non-normal anomalies as alert-log rows."""
    return anomalies.anomaly_alerts(trip_anomalies(spark, root), now, days_back)


def recent_alerts(spark: SparkSession, root: str, now=NOW, days_back: int = 30,
                  n: int = 20) -> DataFrame:
    """The ``n`` newest anomaly alerts of the last ``days_back`` days, the strongest of a day first."""
    log = anomaly_alert_run(spark, root, now, days_back)
    return (log.orderBy(F.col("triggered_at").desc(), F.col("check_day").desc(),
                        F.abs("z_score").desc(), "elevator").limit(n)
            .select("elevator", "check_day", "severity", "z_score", "message"))


def fleet_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """One row per lift and UTC day: trips, ERROR events, door reversals, availability.

    The four sources are reduced per (lift, day) into one union of partial
    rows and combined by a single aggregation, so the day table costs one
    shuffle instead of a chain of outer joins.
    """
    from liftpulse.functions import join_dimension
    from liftpulse.operators.usage import lift_names
    day = F.to_date("time").alias("day")
    zero = F.lit(0).cast("long")
    none_d = F.lit(None).cast("double")
    none_l = F.lit(None).cast("long")
    parts = [
        read_table(spark, root, "lift_events").select(
            "elevator_id", day, F.lit(1).cast("long").alias("trips"), zero.alias("errors"),
            none_l.alias("reversals"), none_d.alias("pct")),
        ingest.controller_event_ingest(spark, root).select(
            "elevator_id", day, zero.alias("trips"),
            F.when(F.col("event_type") == "ERROR", 1).otherwise(0).cast("long").alias("errors"),
            none_l.alias("reversals"), none_d.alias("pct")),
        ingest.door_stats_ingest(spark, root).select(
            "elevator_id", day, zero.alias("trips"), zero.alias("errors"),
            F.col("reversing_count").cast("long").alias("reversals"), none_d.alias("pct")),
        ingest.availability_ingest(spark, root).select(
            "elevator_id", day, zero.alias("trips"), zero.alias("errors"),
            none_l.alias("reversals"), F.col("availability_pct").alias("pct")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_day = rows.groupBy("elevator_id", "day").agg(
        F.sum("trips").alias("trips"), F.sum("errors").alias("errors"),
        F.coalesce(F.sum("reversals"), zero).alias("reversals"),
        F.round(F.avg("pct"), 1).alias("avg_availability"))
    named = join_dimension(per_day, lift_names(read_table(spark, root, "lifts")), "elevator_id")
    return named.select("elevator_name", "day", "trips", "errors", "reversals",
                        "avg_availability")


# --- alert rules ---------------------------------------------------------------------------

def alert_no_data(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Fires when the fleet stored no floor event in the last six hours."""
    return alerts.alert_no_data(read_table(spark, root, "lift_events"), now)


def alert_trip_deviation(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Fires when today's trips deviate over 50% from the same-weekday mean."""
    return alerts.alert_trip_deviation(read_table(spark, root, "lift_events"), now)


def alert_error_rate(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Fires when more than five ERROR events arrived in the last hour."""
    return alerts.alert_error_rate(ingest.controller_event_ingest(spark, root, now - DAY), now)


def alert_availability(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Fires when mean availability over the last hour is below 95 percent."""
    return alerts.alert_availability(ingest.availability_ingest(spark, root, now - DAY), now)


def alert_evaluations(spark: SparkSession, root: str, start=RANGE_START,
                      end=RANGE_END) -> DataFrame:
    """Value and breach of the four rules at every 10-minute tick."""
    return alerts.replay_rules(spark, read_table(spark, root, "lift_events"),
                               ingest.controller_event_ingest(spark, root, start - DAY),
                               ingest.availability_ingest(spark, root, start - DAY), start, end)


def alert_states(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Normal, pending and firing states of the four rules on 10-minute ticks."""
    return alerts.alert_states(alert_evaluations(spark, root, start, end))


def alert_notifications(spark: SparkSession, root: str, start=RANGE_START,
                        end=RANGE_END) -> DataFrame:
    """State changes of each rule (the rows a notifier sends), first tick included."""
    return alerts.state_changes(alert_states(spark, root, start, end))


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

_SCORED_DAYS = """
WITH d AS (
  SELECT e.elevator_id, l.name AS elevator_name, CAST(e.time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS trips
  FROM lift_events e JOIN lifts l ON l.id = e.elevator_id GROUP BY 1, 2, 3),
s AS (
  SELECT *, count(*) OVER w AS n, sum(trips) OVER w AS s1,
         sum(trips * trips) OVER w AS q
  FROM d WINDOW w AS (PARTITION BY elevator_id, dayofweek(day))),
z AS (
  SELECT *, n * q - s1 * s1 AS spread,
         CASE WHEN n > 1 AND n * q - s1 * s1 > 0
              THEN (trips - s1 / n) / sqrt((n * q - s1 * s1) / (n * (n - 1))) ELSE 0 END AS zz,
         (n * trips - s1)::HUGEINT * (n * trips - s1) * (n - 1) AS lhs,
         n::HUGEINT * (n * q - s1 * s1) AS rhs
  FROM s)
SELECT day, elevator_name, trips,
       ((20 * s1 + n) // (2 * n)) / 10.0 AS expected_trips,
       round(zz, 2) AS z_score,
       CASE WHEN spread > 0 AND lhs > 4 * rhs THEN 'Ausreißer'
            WHEN spread > 0 AND 4 * lhs > 9 * rhs THEN 'Auffällig'
            ELSE 'Normal' END AS anomaly_status
FROM z
"""

TRIP_ANOMALIES_SQL = _SCORED_DAYS + " WHERE n >= 3 AND spread > 0"
TRIP_ANOMALIES_LENIENT_SQL = _SCORED_DAYS

ALERT_NO_DATA_SQL = """
SELECT count(*) AS value, count(*) < 1 AS breach
FROM lift_events
WHERE time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-04-30 06:00:00'
                                  AND TIMESTAMP '2026-04-30 12:00:00'
"""

ALERT_TRIP_DEVIATION_SQL = """
WITH t AS (
  SELECT count(*) AS today FROM lift_events
  WHERE time >= TIMESTAMPTZ '2026-04-29 22:00:00+00' AND time <= TIMESTAMPTZ '2026-04-30 12:00:00+00'),
b AS (
  SELECT greatest(coalesce(avg(n), 1.0), 1.0) AS base FROM (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM lift_events
    WHERE time >= TIMESTAMPTZ '2026-04-02 12:00:00+00' AND time <= TIMESTAMPTZ '2026-04-30 12:00:00+00'
      AND dayofweek(time AT TIME ZONE 'UTC') = dayofweek(DATE '2026-04-30')
    GROUP BY 1))
SELECT today, base, abs(today - base) / base * 100 AS value,
       abs(today - base) / base * 100 > 50 AS breach
FROM t, b
"""

ALERT_ERROR_RATE_SQL = "WITH " + ingest.ERRORS_CTE + """
SELECT count(*) AS value, count(*) > 5 AS breach FROM errors
WHERE event_type = 'ERROR'
  AND time BETWEEN TIMESTAMP '2026-04-30 11:00:00' AND TIMESTAMP '2026-04-30 12:00:00'"""

ALERT_AVAILABILITY_SQL = "WITH " + ingest.AVAILABILITY_CTE + """
SELECT coalesce(avg(availability_pct), 100.0) AS value,
       coalesce(avg(availability_pct), 100.0) < 95 AS breach
FROM avail
WHERE time BETWEEN TIMESTAMP '2026-04-30 11:00:00' AND TIMESTAMP '2026-04-30 12:00:00'"""

FLEET_DAILY_HEALTH_SQL = "WITH " + ingest.ERRORS_CTE + "," + ingest.DOORS_CTE + "," + \
    ingest.AVAILABILITY_CTE + """,
t AS (SELECT elevator_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS trips
      FROM lift_events GROUP BY 1, 2),
er AS (SELECT elevator_id, CAST(time AS DATE) AS day,
              count(*) FILTER (WHERE event_type = 'ERROR') AS errors FROM errors GROUP BY 1, 2),
dr AS (SELECT elevator_id, CAST(time AS DATE) AS day, sum(reversing_count) AS reversals
       FROM doors GROUP BY 1, 2),
av AS (SELECT elevator_id, CAST(time AS DATE) AS day,
              round(avg(availability_pct), 1) AS avg_availability FROM avail GROUP BY 1, 2),
k AS (SELECT elevator_id, day FROM t UNION SELECT elevator_id, day FROM er
      UNION SELECT elevator_id, day FROM dr UNION SELECT elevator_id, day FROM av)
SELECT l.name AS elevator_name, k.day, coalesce(t.trips, 0) AS trips,
       coalesce(er.errors, 0) AS errors, coalesce(dr.reversals, 0) AS reversals,
       av.avg_availability
FROM k JOIN lifts l ON l.id = k.elevator_id
LEFT JOIN t USING (elevator_id, day) LEFT JOIN er USING (elevator_id, day)
LEFT JOIN dr USING (elevator_id, day) LEFT JOIN av USING (elevator_id, day)"""

_TRIPS_WEATHER = "WITH " + ingest.DAILY_WEATHER_CTE + """,
trips AS (
  SELECT l.name AS elevator_name, CAST(e.time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS trip_count
  FROM lift_events e JOIN lifts l ON l.id = e.elevator_id GROUP BY 1, 2),
dw AS (SELECT CAST(time AS DATE) AS day, * EXCLUDE (time) FROM daily_weather)
"""

TRIPS_WEATHER_DAILY_SQL = _TRIPS_WEATHER + """
SELECT t.elevator_name, t.day, t.trip_count, dw.temperature_min, dw.temperature_max,
       dw.temperature_avg, dw.precipitation, dw.wind_speed, dw.sunshine_min
FROM trips t LEFT JOIN dw USING (day)"""


def _corr(x: str) -> str:
    return (f"round(CASE WHEN regr_sxx(y, {x}) * regr_syy(y, {x}) > 0 THEN regr_sxy(y, {x}) "
            f"/ sqrt(regr_sxx(y, {x}) * regr_syy(y, {x})) END, 3)")


WEATHER_CORRELATION_SQL = _TRIPS_WEATHER + f"""
SELECT t.elevator_name, count(*) AS sample_days,
       {_corr('dw.temperature_avg')} AS corr_temperature,
       {_corr('dw.precipitation')} AS corr_precipitation
FROM (SELECT *, CAST(trip_count AS DOUBLE) AS y FROM trips) t JOIN dw USING (day)
GROUP BY 1 HAVING count(*) >= 10"""

TRIPS_BY_TEMP_BAND_SQL = _TRIPS_WEATHER + """
SELECT t.elevator_name,
       CASE WHEN dw.temperature_avg < 0 THEN '1: unter 0 C'
            WHEN dw.temperature_avg < 5 THEN '2: 0 bis 5 C'
            WHEN dw.temperature_avg < 10 THEN '3: 5 bis 10 C'
            WHEN dw.temperature_avg < 15 THEN '4: 10 bis 15 C'
            WHEN dw.temperature_avg < 20 THEN '5: 15 bis 20 C'
            WHEN dw.temperature_avg < 25 THEN '6: 20 bis 25 C'
            ELSE '7: ueber 25 C' END AS temp_band,
       ((20 * sum(t.trip_count) + count(*)) // (2 * count(*))) / 10.0 AS avg_daily_trips,
       count(*) AS sample_days
FROM trips t JOIN dw USING (day) WHERE dw.temperature_avg IS NOT NULL
GROUP BY 1, 2"""

TRIPS_BY_RAIN_BAND_SQL = _TRIPS_WEATHER + """
SELECT t.elevator_name,
       CASE WHEN dw.precipitation = 0 THEN '1: Kein Regen (0mm)'
            WHEN dw.precipitation < 1 THEN '2: Sehr leicht (<1mm)'
            WHEN dw.precipitation < 5 THEN '3: Leicht (1-5mm)'
            WHEN dw.precipitation < 20 THEN '4: Massig (5-20mm)'
            ELSE '5: Stark (>20mm)' END AS rain_band,
       ((20 * sum(t.trip_count) + count(*)) // (2 * count(*))) / 10.0 AS avg_daily_trips,
       count(*) AS sample_days
FROM trips t JOIN dw USING (day) WHERE dw.precipitation IS NOT NULL
GROUP BY 1, 2"""

_ALERTS_SQL = "WITH scored AS (" + TRIP_ANOMALIES_SQL + """)
SELECT TIMESTAMP '2026-04-30 12:00:00' AS triggered_at, elevator_name AS elevator,
       day AS check_day, CASE WHEN abs(z_score) >= 2.0 THEN 'KRITISCH' ELSE 'WARNUNG' END
         AS severity,
       z_score, trips, expected_trips AS expected,
       'Anomalie erkannt | Aufzug: ' || elevator_name || ' | Tag: ' || strftime(day, '%Y-%m-%d')
       || ' | Fahrten: ' || trips || ' (erwartet: ' || printf('%.1f', expected_trips)
       || ') | Z-Score: ' || printf('%+.2f', z_score) || ' | Status: ' || anomaly_status
         AS message
FROM scored WHERE anomaly_status <> 'Normal'"""

ANOMALY_ALERT_RUN_SQL = _ALERTS_SQL + " AND day >= DATE '2026-04-29'"

RECENT_ALERTS_SQL = _ALERTS_SQL + """ AND day >= DATE '2026-03-31'
ORDER BY check_day DESC, abs(z_score) DESC, elevator LIMIT 20"""
