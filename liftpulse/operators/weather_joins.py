"""Daily trips joined to the station's daily weather.

The weather table has one row per station-day and a fixed size per station,
so it is broadcast behind the size check of :func:`join_dimension`; the join
key is the UTC date, which assumes one station for the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftpulse.functions import join_dimension, ratio_round

WEATHER_COLUMNS = ["temperature_min", "temperature_max", "temperature_avg", "precipitation",
                   "wind_speed", "sunshine_min"]

# Temperature bands with exclusive upper bounds (degrees C).
TEMP_BANDS = ((0, "1: unter 0 C"), (5, "2: 0 bis 5 C"), (10, "3: 5 bis 10 C"),
              (15, "4: 10 bis 15 C"), (20, "5: 15 bis 20 C"), (25, "6: 20 bis 25 C"))
TEMP_TOP_BAND = "7: ueber 25 C"
# Rain bands (mm): exactly 0, then exclusive upper bounds.
RAIN_ZERO_BAND = "1: Kein Regen (0mm)"
RAIN_BANDS = ((1, "2: Sehr leicht (<1mm)"), (5, "3: Leicht (1-5mm)"),
              (20, "4: Massig (5-20mm)"))
RAIN_TOP_BAND = "5: Stark (>20mm)"


def weather_by_day(weather: DataFrame) -> DataFrame:
    return weather.select(F.to_date("time").alias("day"), *WEATHER_COLUMNS)


def trips_weather_daily(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Each lift-day with that day's weather (NULLs where the day has none)."""
    return (join_dimension(daily, weather_by_day(weather), "day", "left")
            .select("elevator_name", "day", "trip_count", *WEATHER_COLUMNS))


def _pearson(y: str, x: str) -> F.Column:
    """Pearson r over rows where both are non-NULL; NULL when undefined."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def weather_correlation(daily: DataFrame, weather: DataFrame, min_days: int = 10) -> DataFrame:
    """Per lift, correlation of daily trips with temperature and with rain."""
    joined = join_dimension(daily, weather_by_day(weather), "day")
    joined = joined.withColumn("trips", F.col("trip_count").cast("double"))
    agg = joined.groupBy("elevator_name").agg(
        F.count(F.lit(1)).alias("sample_days"),
        _pearson("trips", "temperature_avg").alias("ct"),
        _pearson("trips", "precipitation").alias("cp"))
    return agg.where(F.col("sample_days") >= min_days).select(
        "elevator_name", "sample_days",
        F.round(F.col("ct"), 3).alias("corr_temperature"),
        F.round(F.col("cp"), 3).alias("corr_precipitation"))


def temp_band(t: F.Column) -> F.Column:
    out = F.lit(TEMP_TOP_BAND)
    for bound, label in reversed(TEMP_BANDS):
        out = F.when(t < bound, F.lit(label)).otherwise(out)
    return out


def rain_band(p: F.Column) -> F.Column:
    out = F.lit(RAIN_TOP_BAND)
    for bound, label in reversed(RAIN_BANDS):
        out = F.when(p < bound, F.lit(label)).otherwise(out)
    return F.when(p == 0, F.lit(RAIN_ZERO_BAND)).otherwise(out)


def _trips_by_band(daily: DataFrame, weather: DataFrame, measure: str, band_fn,
                   band_name: str) -> DataFrame:
    joined = join_dimension(daily, weather_by_day(weather).select("day", measure), "day")
    joined = joined.where(F.col(measure).isNotNull())
    agg = joined.groupBy("elevator_name", band_fn(F.col(measure)).alias(band_name)).agg(
        F.sum("trip_count").alias("s"), F.count(F.lit(1)).alias("sample_days"))
    return agg.select("elevator_name", band_name,
                      ratio_round(F.col("s"), F.col("sample_days"), 1).alias("avg_daily_trips"),
                      "sample_days")


def trips_by_temp_band(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily trips per lift in seven temperature bands."""
    return _trips_by_band(daily, weather, "temperature_avg", temp_band, "temp_band")


def trips_by_rain_band(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily trips per lift in five rain bands."""
    return _trips_by_band(daily, weather, "precipitation", rain_band, "rain_band")


def forecast_skill(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Errors of daily weather forecasts against what was observed, by days ahead.

    ``forecasts (time, received_at, temperature_avg, precipitation)`` holds
    every revision; ``observed`` has one row for each day and the same measures.
    """
    seen = observed.select("time", F.col("temperature_avg").alias("seen_t"), F.col("precipitation").alias("seen_p"))
    warmer, wetter = F.col("temperature_avg") - F.col("seen_t"), F.col("precipitation") - F.col("seen_p")
    return (join_dimension(forecasts, seen, "time")
            .groupBy(F.date_diff("time", "received_at").alias("lead_days"))
            .agg(F.count("*").alias("forecasts"), F.avg(F.abs(warmer)).alias("temperature_mae"),
                 F.avg(warmer).alias("temperature_bias"), F.avg(F.abs(wetter)).alias("precipitation_mae")))
