"""Nightly trip-forecast jobs: weather features, lift-day features, models, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.functions import join_dimension, ts
from liftpulse.operators import forecast as fc
from liftpulse.operators import usage
from liftpulse.operators.tables import first_per_key, upsert
from liftpulse.plans import ingest
from liftpulse.plans.defaults import NOW
from liftpulse.session import checkpoint_root, materialize

HISTORY_DAYS = 365


def _today(now) -> dt.date:
    return now.astimezone(dt.timezone.utc).date()


def daily_weather_features(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Daily weather of the forecast window, the hourly forecast winning shared days."""
    today = _today(now)
    return fc.daily_weather_features(ingest.daily_weather(spark, root),
                                     ingest.weather_hourly_ingest(spark, root),
                                     today - dt.timedelta(days=HISTORY_DAYS),
                                     today + dt.timedelta(days=fc.HORIZON - 1))


def weather_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and rain per day of year over all daily weather."""
    return fc.weather_climatology(ingest.daily_weather(spark, root))


def future_weather_fill(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Forecast-window weather with missing horizon days taken from the climatology."""
    return fc.fill_future_weather(daily_weather_features(spark, root, now),
                                  weather_climatology(spark, root), _today(now))


def forecast_calendar_features(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Per lift-day trip counts of the last 365 days with calendar features."""
    events = read_table(spark, root, "lift_events")
    since = ts(now - dt.timedelta(days=HISTORY_DAYS))
    daily = usage.daily_trips(events, read_table(spark, root, "lifts"), since=since)
    return fc.calendar_features(daily)


def forecast_lag_features(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Lag and trailing-row features per lift-day."""
    return fc.lag_features(forecast_calendar_features(spark, root, now))


def _weather_inputs(spark, root, now):
    """The window's daily weather features, materialised once, and whether any exist.

    The features are one row per day of a fixed window (about 380 rows), but
    they come from the whole weather and archive history; a reliable
    checkpoint keeps every later use from re-reading that history.
    """
    checkpoint_root(spark)
    feats = materialize(daily_weather_features(spark, root, now))
    present = feats.limit(1).count() > 0
    return feats, present


def forecast_weather_imputation(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Weather per lift-day with gaps imputed (running mean, then defaults)."""
    feats, present = _weather_inputs(spark, root, now)
    return fc.impute_weather(forecast_calendar_features(spark, root, now), feats, present)


def forecast_training_set(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Model-ready lift-days: lifts with 21+ days, rows with every feature."""
    cal = forecast_calendar_features(spark, root, now)
    feats, present = _weather_inputs(spark, root, now)
    return fc.training_set(cal, fc.lag_features(cal), fc.impute_weather(cal, feats, present),
                           use_weather=present)


def quantile_model_fit(spark: SparkSession, root: str, now=NOW,
                       quantiles: tuple[float, ...] = fc.QUANTILES) -> DataFrame:
    """One pinball-loss boosted-tree model per lift and quantile (0.1, 0.5, 0.9)."""
    return fc.fit_models(forecast_training_set(spark, root, now), quantiles=quantiles)


def _timeline(cal: DataFrame, future_weather: DataFrame, lifts: DataFrame) -> DataFrame:
    """Observed ``ds, y`` plus the 14 future days with their weather, per lift."""
    hist = cal.select("elevator_name", "ds", F.col("y").cast("double").alias("y"),
                      F.lit(None).cast("double").alias("temperature_avg"),
                      F.lit(None).cast("double").alias("precipitation"))
    last = (cal.join(lifts.select("elevator_name"), "elevator_name", "left_semi")
            .groupBy("elevator_name").agg(F.max("ds").alias("last")))
    days = last.select("elevator_name", F.explode(F.sequence(
        F.date_add("last", 1), F.date_add("last", fc.HORIZON))).alias("ds"))
    fut = join_dimension(days, future_weather.select("ds", "temperature_avg", "precipitation"),
                         "ds", "left")
    fut = fut.select("elevator_name", "ds", F.lit(None).cast("double").alias("y"),
                     "temperature_avg", "precipitation")
    return hist.unionByName(fut)


def _fitted(spark: SparkSession, root: str, now) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(fitted models, training rows, lift-days, daily weather), from one reading of the history."""
    checkpoint_root(spark)
    cal = materialize(forecast_calendar_features(spark, root, now))
    feats, present = _weather_inputs(spark, root, now)
    train = materialize(fc.training_set(cal, fc.lag_features(cal),
                                        fc.impute_weather(cal, feats, present),
                                        use_weather=present))
    # The fitted models feed both the forecast and the status output; a
    # reliable checkpoint in the shared folder keeps them from being refitted.
    return materialize(fc.fit_models(train)), train, cal, feats


def _forecasts(spark: SparkSession, root: str, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(14 daily forecasts per lift, fitted models, training rows)."""
    models, train, cal, feats = _fitted(spark, root, now)
    climate = materialize(weather_climatology(spark, root))
    line = _timeline(cal, fc.fill_future_weather(feats, climate, _today(now)),
                     models.select("elevator_name"))
    return fc.forecast(models, line), models, train


def recursive_forecast(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """14 daily forecasts per lift, each median feeding later lags."""
    return _forecasts(spark, root, now)[0]


def forecast_holdout_evaluation(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Per lift: MAE, RMSE, MAPE and band coverage on the last seven training rows."""
    # Fitting, forecasting and scoring each use the training rows.
    return fc.evaluate_holdout(materialize(forecast_training_set(spark, root, now)))


def forecast_feature_importance(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Top three features of each lift's median model by split count."""
    return fc.feature_importance(quantile_model_fit(spark, root, now, quantiles=(0.5,)))


FORECAST_COLUMNS = ["time", "elevator_name", "model", "forecast_date", "yhat", "yhat_lower",
                    "yhat_upper"]


def stamp(forecasts: DataFrame, issue: dt.date, model: str = fc.MODEL_NAME) -> DataFrame:
    """Forecast-table rows: midnight UTC of the day, model name and issue date."""
    return forecasts.select(
        F.to_utc_timestamp(F.col("ds").cast("timestamp"), "UTC").alias("time"),
        "elevator_name", F.lit(model).alias("model"), F.lit(issue).alias("forecast_date"),
        "yhat", "yhat_lower", "yhat_upper")


def forecast_run(spark: SparkSession, root: str, now=NOW):
    """(forecast rows, per-lift status, holdout metrics) of one nightly run."""
    forecasts, models, train = _forecasts(spark, root, now)
    return stamp(forecasts, _today(now)), _fit_status(models), fc.evaluate_holdout(train)


def _fit_status(models: DataFrame) -> DataFrame:
    bad = F.col("status") != "ok"
    return models.groupBy("elevator_name").agg(
        F.when(F.count_if(bad) == 0, F.lit("ok"))
        .otherwise(F.first(F.when(bad, F.col("status")), ignorenulls=True)).alias("status"),
        F.max("n_train").alias("n_train"))


def forecast_status(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Side output of the nightly run: 'ok' or the failure of each lift's fit."""
    return _fit_status(_fitted(spark, root, now)[0])


def forecast_fleet(spark: SparkSession, root: str, now=NOW, stored: DataFrame | None = None
                   ) -> DataFrame:
    """The forecast table after upserting tonight's 14-day forecasts per lift."""
    rows, _, _ = forecast_run(spark, root, now)
    if stored is None:
        return rows
    keys = ["time", "elevator_name", "model", "forecast_date"]
    return upsert(stored.select(*FORECAST_COLUMNS), rows.withColumn("_o", F.lit(1)), keys,
                  [F.col("_o")], ["yhat", "yhat_lower", "yhat_upper"])


def forecast_summary(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Per lift: median range, mean half band, start date, days written, holdout metrics."""
    rows, _, metrics = forecast_run(spark, root, now)
    per = rows.groupBy("elevator_name").agg(
        F.min("yhat").alias("min_yhat"), F.max("yhat").alias("max_yhat"),
        F.avg((F.col("yhat_upper") - F.col("yhat_lower")) / 2).alias("mean_half_band"),
        F.to_date(F.min("time")).alias("forecast_start"),
        F.count(F.lit(1)).alias("days_written"))
    return per.join(metrics, "elevator_name", "left")


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Newest issued forecast per lift and day from the stored history, clamped at zero."""
    return fc_latest(read_table(spark, root, "forecasts"))


def fc_latest(table: DataFrame) -> DataFrame:
    """The newest issue of every lift and day; missing and negative values count as 0."""
    newest = first_per_key(table, ["time", "elevator_name"],
                           [F.col("forecast_date").desc(), F.col("model")])
    zero = F.lit(0.0)
    return newest.select("time", "elevator_name", "model", "forecast_date",
                         F.greatest(zero, F.coalesce("yhat", zero)).alias("forecast_trips"),
                         F.greatest(zero, F.coalesce("yhat_lower", zero)).alias("ci_lower"),
                         F.greatest(zero, F.coalesce("yhat_upper", zero)).alias("ci_upper"))


def first_forecasts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` lift-days of the stored forecast history, each with its newest forecast."""
    return fc_latest(read_table(spark, root, "forecasts")).orderBy("time", "elevator_name").limit(n)


def forecast_accuracy(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """How far stored forecasts of past days were from the trips that followed, per lift and model."""
    trips = (usage.daily_trips(read_table(spark, root, "lift_events"), read_table(spark, root, "lifts"))
             .groupBy("elevator_name", "day").agg(F.sum("trip_count").alias("actual")))
    return fc.forecast_accuracy(read_table(spark, root, "forecasts"), trips, _today(now))


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------
# The forecast window and history use now = 2026-04-30 12:00 UTC.

_FEATURES_CTE = ingest.DAILY_WEATHER_CTE + "," + ingest.WEATHER_HOURLY_CTE + """,
wf_o AS (SELECT CAST(time AS DATE) AS ds, avg(temperature_avg) AS t, sum(precipitation) AS p
         FROM daily_weather GROUP BY 1),
wf_h AS (SELECT CAST(time AS DATE) AS ds, avg(temperature) AS t, sum(precipitation) AS p
         FROM weather_hourly GROUP BY 1),
features AS (
  SELECT coalesce(h.ds, o.ds) AS ds,
         CASE WHEN h.ds IS NOT NULL THEN h.t ELSE o.t END AS temperature_avg,
         CASE WHEN h.ds IS NOT NULL THEN h.p ELSE o.p END AS precipitation
  FROM wf_o o FULL OUTER JOIN wf_h h ON h.ds = o.ds
  WHERE coalesce(h.ds, o.ds) BETWEEN DATE '2025-04-30' AND DATE '2026-05-13'),
cal AS (
  SELECT l.name AS elevator_name, CAST(e.time AT TIME ZONE 'UTC' AS DATE) AS ds, count(*) AS y
  FROM lift_events e JOIN lifts l ON l.id = e.elevator_id
  WHERE e.time >= TIMESTAMPTZ '2025-04-30 12:00:00+00'
  GROUP BY 1, 2),
calf AS (
  SELECT elevator_name, ds, y, isodow(ds) - 1 AS day_of_week,
         CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend, month(ds) AS month,
         weekofyear(ds) AS week_of_year, dayofyear(ds) AS day_of_year
  FROM cal),
lags AS (
  SELECT elevator_name, ds, y,
         CAST(lag(y, 7) OVER w AS DOUBLE) AS lag_7, CAST(lag(y, 14) OVER w AS DOUBLE) AS lag_14,
         CASE WHEN count(y) OVER p >= 3 THEN avg(y) OVER p END AS rolling_7_mean,
         CASE WHEN count(y) OVER p >= 3 THEN stddev_samp(y) OVER p ELSE 1.0 END
           AS rolling_7_std
  FROM cal
  WINDOW w AS (PARTITION BY elevator_name ORDER BY ds),
         p AS (PARTITION BY elevator_name ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
imputed AS (
  SELECT c.elevator_name, c.ds,
         coalesce(f.temperature_avg,
                  avg(f.temperature_avg) OVER (PARTITION BY c.elevator_name ORDER BY c.ds
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  10.0) AS temperature_avg,
         coalesce(f.precipitation, 0.0) AS precipitation
  FROM cal c LEFT JOIN features f USING (ds))"""

WEATHER_CLIMATOLOGY_SQL = "WITH " + ingest.DAILY_WEATHER_CTE + """
SELECT dayofyear(time) AS day_of_year, avg(temperature_avg) AS temperature_avg,
       avg(precipitation) AS precipitation
FROM daily_weather GROUP BY 1"""

DAILY_WEATHER_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"

FORECAST_CALENDAR_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM calf"

FORECAST_LAG_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM lags"

FORECAST_WEATHER_IMPUTATION_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM imputed"

FORECAST_TRAINING_SET_SQL = f"""WITH {_FEATURES_CTE},
joined AS (
  SELECT c.*, g.lag_7, g.lag_14, g.rolling_7_mean, g.rolling_7_std, i.temperature_avg,
         i.precipitation, count(*) OVER (PARTITION BY c.elevator_name) AS n
  FROM calf c JOIN lags g USING (elevator_name, ds) JOIN imputed i USING (elevator_name, ds))
SELECT * EXCLUDE (n) FROM joined
WHERE n >= 21 AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND rolling_7_mean IS NOT NULL
  AND rolling_7_std IS NOT NULL AND temperature_avg IS NOT NULL AND precipitation IS NOT NULL"""

FUTURE_WEATHER_FILL_SQL = f"""WITH {_FEATURES_CTE},
clim AS (SELECT dayofyear(time) AS day_of_year, avg(temperature_avg) AS temperature_avg,
                avg(precipitation) AS precipitation FROM daily_weather GROUP BY 1),
horizon AS (SELECT CAST(d AS DATE) AS ds
            FROM range(DATE '2026-04-30', DATE '2026-05-14', INTERVAL 1 DAY) t(d)),
missing AS (SELECT ds FROM horizon WHERE ds NOT IN (SELECT ds FROM features)
            AND EXISTS (SELECT 1 FROM features) AND EXISTS (SELECT 1 FROM clim))
SELECT ds, temperature_avg, precipitation, false AS filled FROM features
UNION ALL
SELECT m.ds, c.temperature_avg, c.precipitation, true AS filled
FROM missing m JOIN clim c
  ON c.day_of_year = CASE WHEN dayofyear(m.ds) IN (SELECT day_of_year FROM clim)
                          THEN dayofyear(m.ds) ELSE (SELECT min(day_of_year) FROM clim) END"""

LATEST_FORECAST_SQL = """
WITH newest AS (
  SELECT * FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY time, elevator_name ORDER BY forecast_date DESC, model) = 1)
SELECT time AT TIME ZONE 'UTC' AS time, elevator_name, model, forecast_date,
       greatest(0, coalesce(yhat, 0)) AS forecast_trips,
       greatest(0, coalesce(yhat_lower, 0)) AS ci_lower,
       greatest(0, coalesce(yhat_upper, 0)) AS ci_upper
FROM newest"""

FIRST_FORECASTS_SQL = LATEST_FORECAST_SQL + " ORDER BY time, elevator_name LIMIT 10"

FORECAST_ACCURACY_SQL = """
WITH trips AS (
  SELECT l.name AS elevator_name, CAST(e.time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS actual
  FROM lift_events e JOIN lifts l ON l.id = e.elevator_id GROUP BY 1, 2),
scored AS (
  SELECT f.elevator_name, f.model, t.actual, greatest(f.yhat, 0) AS yhat,
         CASE WHEN f.yhat_lower IS NOT NULL AND f.yhat_upper IS NOT NULL
              THEN t.actual BETWEEN greatest(f.yhat_lower, 0) AND greatest(f.yhat_upper, 0) END AS inside
  FROM forecasts f JOIN trips t
    ON t.elevator_name = f.elevator_name AND t.day = CAST(f.time AT TIME ZONE 'UTC' AS DATE)
  WHERE t.day < DATE '2026-04-30' AND f.yhat IS NOT NULL)
SELECT elevator_name, model, count(*) AS scored, avg(abs(actual - yhat)) AS mae,
       sqrt(avg((actual - yhat) ** 2)) AS rmse,
       avg(abs(actual - yhat) / greatest(actual, 1) * 100) AS mape,
       avg(CAST(inside AS INTEGER)) * 100 AS coverage
FROM scored GROUP BY 1, 2"""
