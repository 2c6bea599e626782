"""Forecast features against small built rows, and model laws on the small folder."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from liftpulse.plans import forecast as pf

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def run(spark, sf_small):
    rows, status, metrics = pf.forecast_run(spark, sf_small)
    train = pf.forecast_training_set(spark, sf_small)
    return (rows.toPandas(), status.toPandas(), metrics.toPandas(), train.toPandas())


def test_fleet_rows_are_complete_and_bounded(run):
    rows, status, _, train = run
    lifts = set(train["elevator_name"])
    assert set(rows["elevator_name"]) == lifts and set(status["status"]) == {"ok"}
    for name, grp in rows.groupby("elevator_name"):
        assert len(grp) == 14
        cap = 2 * train.loc[train.elevator_name == name, "y"].max()
        for col in ("yhat", "yhat_lower", "yhat_upper"):
            assert (grp[col] >= 0).all() and (grp[col] <= cap).all()
            assert all(math.isfinite(v) for v in grp[col])
    assert (rows["forecast_date"] == dt.date(2026, 4, 30)).all()


def test_forecast_starts_after_last_observation(spark, sf_small, run):
    rows = run[0]
    cal = pf.forecast_calendar_features(spark, sf_small).groupBy("elevator_name").agg(
        F.max("ds").alias("last")).toPandas().set_index("elevator_name")["last"]
    for name, grp in rows.groupby("elevator_name"):
        first = grp["time"].min().date()
        assert first == cal[name] + dt.timedelta(days=1)


def test_holdout_laws(run):
    _, _, metrics, train = run
    assert len(metrics) > 0
    allowed = {0.0, 14.3, 28.6, 42.9, 57.1, 71.4, 85.7, 100.0}
    assert ((metrics["mae"] >= 0) & (metrics["mae"] <= metrics["rmse"])).all()
    assert set(metrics["coverage"]) <= allowed
    naive = []
    for name in metrics["elevator_name"]:
        grp = train[train.elevator_name == name].sort_values("ds")
        fit, test = grp.iloc[:-7], grp.iloc[-7:]
        naive.append((test["y"] - fit["y"].median()).abs().mean())
    assert metrics["mae"].mean() <= sum(naive) / len(naive)


def test_forecast_is_deterministic(spark, sf_small, run):
    again = pf.forecast_fleet(spark, sf_small).toPandas()
    key = ["elevator_name", "time"]
    a = run[0].sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert (a[["yhat", "yhat_lower", "yhat_upper"]].round(9)
            == b[["yhat", "yhat_lower", "yhat_upper"]].round(9)).all(axis=None)


def test_summary_agrees_with_the_run(spark, sf_small, run):
    rows, _, metrics, _ = run
    summary = pf.forecast_summary(spark, sf_small).toPandas().set_index("elevator_name")
    assert set(summary.index) == set(rows["elevator_name"]) and (summary["days_written"] == 14).all()
    for name, grp in rows.groupby("elevator_name"):
        assert summary.loc[name, "min_yhat"] == pytest.approx(grp["yhat"].min())
        assert summary.loc[name, "max_yhat"] == pytest.approx(grp["yhat"].max())
    for row in metrics.itertuples():
        assert summary.loc[row.elevator_name, "mae"] == row.mae
