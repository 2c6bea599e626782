"""Weather forecast-service payloads to daily and hourly station rows.

A payload body maps a station id to ``days`` (daily summaries, values in
tenths) and ``forecast1`` (hourly arrays from a start instant).  Later polls
revise the same days and hours, so both tables are upserts: the latest poll
wins, then the later list entry, and NULLs overwrite too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftpulse.operators.tables import first_per_key

DAY_SCHEMA = T.StructType([
    T.StructField("dayDate", T.StringType()),
    T.StructField("temperatureMin", T.DoubleType()),
    T.StructField("temperatureMax", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("windSpeed", T.DoubleType()),
    T.StructField("sunshine", T.IntegerType()),
    T.StructField("icon", T.IntegerType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("timeStep", T.LongType()),
    T.StructField("temperature", T.ArrayType(T.DoubleType())),
    T.StructField("precipitationTotal", T.ArrayType(T.DoubleType())),
])

STATION_SCHEMA = T.StructType([
    T.StructField("days", T.ArrayType(DAY_SCHEMA)),
    T.StructField("forecast1", FORECAST_SCHEMA),
])

DAILY_COLUMNS = ["time", "station_id", "temperature_min", "temperature_max", "temperature_avg",
                 "precipitation", "wind_speed", "sunshine_min", "icon", "source"]
HOURLY_COLUMNS = ["time", "station_id", "temperature", "precipitation"]
DEFAULT_STEP_MS = 3_600_000
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _station(payloads: DataFrame, station_id: str) -> DataFrame:
    body = F.from_json("body", T.MapType(T.StringType(), STATION_SCHEMA))
    return payloads.select("received_at", body[station_id].alias("st"))


def parse_daily(payloads: DataFrame, station_id: str) -> DataFrame:
    """Every valid day entry of every poll, with poll time and list position."""
    days = _station(payloads, station_id).select(
        "received_at", F.posexplode(F.col("st")["days"]).alias("pos", "d"))
    d = F.col("d")
    day = F.when(d["dayDate"].rlike(DATE_TEXT),
                 F.try_to_timestamp(d["dayDate"], F.lit("yyyy-MM-dd")))
    tmin, tmax = d["temperatureMin"], d["temperatureMax"]
    return days.select(
        (day + F.expr("INTERVAL 12 HOURS")).alias("time"),
        F.lit(station_id).alias("station_id"),
        (tmin / 10).alias("temperature_min"),
        (tmax / 10).alias("temperature_max"),
        F.round((tmin + tmax) / 20, 1).alias("temperature_avg"),
        (d["precipitation"] / 10).alias("precipitation"),
        d["windSpeed"].alias("wind_speed"),
        d["sunshine"].alias("sunshine_min"),
        d["icon"].alias("icon"),
        F.lit("dwd_daily").alias("source"),
        "received_at", "pos",
        d["dayDate"].alias("day_text"))


def invalid_day_count(payloads: DataFrame, station_id: str) -> DataFrame:
    """Day entries dropped for an empty or impossible date (one row)."""
    return (parse_daily(payloads, station_id)
            .agg(F.count_if(F.col("time").isNull()).alias("invalid_days")))


def weather_daily(payloads: DataFrame, station_id: str) -> DataFrame:
    """Station-day rows at 12:00 UTC; the latest poll, then later entry, wins."""
    rows = parse_daily(payloads, station_id).where(F.col("time").isNotNull())
    latest = first_per_key(rows, ["time", "station_id"],
                           [F.col("received_at").desc(), F.col("pos").desc()])
    return latest.select(*DAILY_COLUMNS)


def parse_hourly(payloads: DataFrame, station_id: str) -> DataFrame:
    """Every hour of every poll's forecast arrays, with poll time and array position."""
    st = _station(payloads, station_id).where(F.col("st")["forecast1"]["start"].isNotNull())
    f = F.col("st")["forecast1"]
    rows = st.select(
        "received_at",
        f["start"].alias("start"),
        F.coalesce(f["timeStep"], F.lit(DEFAULT_STEP_MS)).alias("step"),
        f["precipitationTotal"].alias("rain"),
        F.posexplode(f["temperature"]).alias("i", "temp"))
    return rows.select(
        F.timestamp_millis(F.col("start") + F.col("i") * F.col("step")).alias("time"),
        F.lit(station_id).alias("station_id"),
        (F.col("temp") / 10).alias("temperature"),
        (F.get(F.col("rain"), F.col("i")) / 10).alias("precipitation"),
        "received_at", F.col("i").alias("pos"))


def weather_hourly(payloads: DataFrame, station_id: str) -> DataFrame:
    """Station-hour rows from the hourly arrays; the latest poll wins."""
    latest = first_per_key(parse_hourly(payloads, station_id), ["time", "station_id"],
                           [F.col("received_at").desc(), F.col("pos").desc()])
    return latest.select(*HOURLY_COLUMNS)
