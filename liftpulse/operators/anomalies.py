"""Trip anomalies: z-scores of a lift-day against its same-weekday history.

For each lift and UTC weekday, all of that lift's days on that weekday form
the baseline, the day itself included.  With count ``n``, sum ``S`` and sum of
squares ``Q``, the status threshold ``abs(z) > t`` is decided exactly in
integers as ``(n*x - S)^2 * (n-1) > t^2 * n * (n*Q - S^2)`` (in wide decimals,
so hot lifts cannot overflow).  The baseline is a window over the daily
counts, which hold one row per lift-day, not per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftpulse.functions import ratio_round, ts
from liftpulse.operators.tables import first_per_key

OUTLIER = "Ausreißer"
NOTABLE = "Auffällig"
NORMAL = "Normal"
# (threshold numerator, denominator): abs(z) > 2 and abs(z) > 1.5.
OUTLIER_T = (2, 1)
NOTABLE_T = (3, 2)


def _exceeds(n, x, s, q, t) -> F.Column:
    num, den = t
    d = "decimal(38,0)"
    dev = (n.cast(d) * x.cast(d) - s.cast(d))
    lhs = dev * dev * (n.cast(d) - 1) * F.lit(den * den).cast(d)
    rhs = F.lit(num * num).cast(d) * n.cast(d) * (n.cast(d) * q.cast(d) - s.cast(d) * s.cast(d))
    return lhs > rhs


def score_days(daily: DataFrame, lenient: bool = False, min_days: int = 3) -> DataFrame:
    """Score every lift-day of ``daily`` (``elevator_name, day, trip_count``)."""
    w = Window.partitionBy("elevator_id", "dow")
    x = F.col("trip_count")
    base = daily.withColumn("dow", F.dayofweek("day")).select(
        "*", F.count(F.lit(1)).over(w).alias("n"), F.sum(x).over(w).alias("S"),
        F.sum(x * x).over(w).alias("Q"))
    n, s, q = F.col("n"), F.col("S"), F.col("Q")
    spread = n * q - s * s
    mean = s / n
    sd = F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0)) / (n * (n - 1))))
    has_sd = sd.isNotNull() & (spread > 0)
    z = F.when(has_sd, (x - mean) / sd).otherwise(F.lit(0.0))
    status = (F.when(has_sd & _exceeds(n, x, s, q, OUTLIER_T), F.lit(OUTLIER))
              .when(has_sd & _exceeds(n, x, s, q, NOTABLE_T), F.lit(NOTABLE))
              .otherwise(F.lit(NORMAL)))
    out = base
    if not lenient:
        out = out.where((n >= min_days) & (spread > 0))
    return out.select(
        "day", "elevator_name", F.col("trip_count").alias("trips"),
        ratio_round(s, n, 1).alias("expected_trips"),
        F.round(z, 2).alias("z_score"),
        status.alias("anomaly_status"))


def trip_anomalies(daily: DataFrame, min_days: int = 3) -> DataFrame:
    return score_days(daily, lenient=False, min_days=min_days)


def trip_anomalies_lenient(daily: DataFrame) -> DataFrame:
    return score_days(daily, lenient=True)


KRITISCH = "KRITISCH"
WARNUNG = "WARNUNG"


def anomaly_alerts(anomalies: DataFrame, now, days_back: int = 1) -> DataFrame:
    """Alert-log rows for non-normal days from ``date(now - days_back)`` on.

    Severity uses the rounded z-score: ``KRITISCH`` from 2.00, else ``WARNUNG``.
    """
    since = (now - dt.timedelta(days=days_back)).date()
    rows = anomalies.where((F.col("day") >= F.lit(since))
                           & (F.col("anomaly_status") != NORMAL))
    z = F.col("z_score")
    msg = F.concat_ws(" | ",
                      F.lit("Anomalie erkannt"),
                      F.concat(F.lit("Aufzug: "), F.col("elevator_name")),
                      F.concat(F.lit("Tag: "), F.date_format("day", "yyyy-MM-dd")),
                      F.format_string("Fahrten: %d (erwartet: %.1f)", F.col("trips"),
                                      F.col("expected_trips")),
                      F.format_string("Z-Score: %+.2f", z),
                      F.concat(F.lit("Status: "), F.col("anomaly_status")))
    return rows.select(
        ts(now).alias("triggered_at"),
        F.col("elevator_name").alias("elevator"),
        F.col("day").alias("check_day"),
        F.when(F.abs(z) >= 2.0, F.lit(KRITISCH)).otherwise(F.lit(WARNUNG)).alias("severity"),
        z.alias("z_score"),
        F.col("trips").alias("trips"),
        F.col("expected_trips").alias("expected"),
        msg.alias("message"))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Side output of an alert run: alerts per lift and severity."""
    return alerts.groupBy("elevator", "severity").agg(F.count(F.lit(1)).alias("alerts"))


def append_alerts(alert_log: DataFrame, alerts: DataFrame) -> DataFrame:
    """The alert log after appending ``alerts`` keyed by (lift, day); reruns add nothing."""
    fresh = first_per_key(alerts, ["elevator", "check_day"], [F.col("triggered_at")])
    added = fresh.join(alert_log.select("elevator", "check_day"), ["elevator", "check_day"],
                       "left_anti")
    return alert_log.unionByName(added)
