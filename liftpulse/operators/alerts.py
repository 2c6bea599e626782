"""Fleet alert rules and their replay on evaluation ticks.

Four rules, each one value per evaluation instant ``now``:

* ``no_data`` - floor events in ``[now - 6 h, now]``; breach below 1;
* ``trip_deviation`` - today's events (since local midnight) against the mean
  per-UTC-date count of the same weekday over ``[now - 28 d, now]``; breach
  above 50 %;
* ``error_rate`` - ERROR events in ``[now - 1 h, now]``; breach above 5;
* ``availability`` - mean availability in ``[now - 1 h, now]`` (100 without
  data); breach below 95.

The single-instant forms filter and aggregate once.  The replay reduces the
inputs once to counts on a 10-minute grid - ``C(g)`` rows in ``[g, g+10m)``
and ``E(g)`` rows exactly at ``g`` - and evaluates every tick from those
small grid tables with bounded windows, so the work does not multiply with
the number of ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftpulse.functions import BERLIN, local_midnight_utc, ts

RULES = {  # rule -> (hold, severity)
    "no_data": (dt.timedelta(minutes=5), "warning"),
    "trip_deviation": (dt.timedelta(minutes=15), "info"),
    "error_rate": (dt.timedelta(minutes=5), "critical"),
    "availability": (dt.timedelta(minutes=5), "critical"),
}
STEP = dt.timedelta(minutes=10)
STEP_S = int(STEP.total_seconds())


def _between(df: DataFrame, lo, hi, col: str = "time") -> DataFrame:
    return df.where((F.col(col) >= ts(lo)) & (F.col(col) <= ts(hi)))


# --- single evaluation ----------------------------------------------------------------

def alert_no_data(events: DataFrame, now, window=dt.timedelta(hours=6)) -> DataFrame:
    v = _between(events, now - window, now).agg(F.count(F.lit(1)).alias("value"))
    return v.select("value", (F.col("value") < 1).alias("breach"))


def alert_error_rate(errors: DataFrame, now, window=dt.timedelta(hours=1),
                     limit: int = 5) -> DataFrame:
    rows = _between(errors.where(F.col("event_type") == "ERROR"), now - window, now)
    v = rows.agg(F.count(F.lit(1)).alias("value"))
    return v.select("value", (F.col("value") > limit).alias("breach"))


def alert_availability(avail: DataFrame, now, window=dt.timedelta(hours=1),
                       limit: float = 95.0) -> DataFrame:
    rows = _between(avail, now - window, now)
    v = rows.agg(F.coalesce(F.avg("availability_pct"), F.lit(100.0)).alias("value"))
    return v.select("value", (F.col("value") < limit).alias("breach"))


def alert_trip_deviation(events: DataFrame, now, days: int = 28, tz: str = BERLIN,
                         limit: float = 50.0) -> DataFrame:
    """Today's fleet events against the same-weekday daily mean of the look-back.

    One pass: events of the look-back are counted per UTC date, with the
    today-part counted alongside, then the dates are reduced to one row.
    """
    now_c = ts(now)
    midnight = local_midnight_utc(now_c, tz)
    lo = now - dt.timedelta(days=days)
    start_today = min(lo, now - dt.timedelta(days=1))
    rows = _between(events, start_today, now)
    per_date = rows.groupBy(F.to_date("time").alias("d")).agg(
        F.count_if(F.col("time") >= ts(lo)).alias("n"),
        F.count_if(F.col("time") >= midnight).alias("today"))
    same = (F.dayofweek("d") == F.dayofweek(F.to_date(now_c))) & (F.col("n") > 0)
    agg = per_date.agg(F.coalesce(F.sum("today"), F.lit(0)).alias("today"),
                       F.avg(F.when(same, F.col("n"))).alias("mean"))
    base = F.greatest(F.coalesce(F.col("mean"), F.lit(1.0)), F.lit(1.0))
    out = agg.select(F.col("today").cast("long").alias("today"), base.alias("base"))
    value = F.abs(F.col("today") - F.col("base")) / F.col("base") * 100
    return out.select("today", "base", value.alias("value"), (value > limit).alias("breach"))


# --- replay on ticks ----------------------------------------------------------------------

def _grid(spark: SparkSession, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Every 10-minute grid point in ``[lo, hi]``."""
    return spark.range(1).select(F.explode(F.sequence(
        ts(lo), ts(hi), F.expr(f"INTERVAL {STEP_S} SECONDS"))).alias("g"))


def _snap(col: str = "time") -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(col)) / STEP_S) * STEP_S)


def grid_counts(rows: DataFrame, value: str | None = None) -> DataFrame:
    """Per grid point: rows in ``[g, g+10m)``, rows exactly at ``g`` (and value sums)."""
    g = _snap()
    exact = F.col("time") == g
    aggs = [F.count(F.lit(1)).alias("c"), F.count_if(exact).alias("e")]
    if value:
        v = F.col(value)
        aggs += [F.sum(v).alias("vs"), F.count(v).alias("vn"),
                 F.sum(F.when(exact, v)).alias("evs"), F.count(F.when(exact, v)).alias("evn")]
    return rows.groupBy(g.alias("g")).agg(*aggs)


def _filled(grid: DataFrame, counts: DataFrame) -> DataFrame:
    out = grid.join(counts, "g", "left")
    return out.fillna(0, [c for c in counts.columns if c != "g"])


def _trailing(grid_df: DataFrame, col: str, steps: int) -> F.Column:
    """Sum of ``col`` over the ``steps`` grid points before each point."""
    w = Window.orderBy("g").rowsBetween(-steps, -1)
    return F.coalesce(F.sum(col).over(w), F.lit(0))


def grid_inputs(events: DataFrame, errors: DataFrame, avail: DataFrame, lo, hi
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs reduced to 10-minute grid counts over ``[lo, hi]``.

    Counts of disjoint row sets add up, so grid counts of micro-batches can be
    summed per grid point (see :func:`sum_grid`).
    """
    ev = grid_counts(_between(events, lo, hi))
    er = grid_counts(_between(errors.where(F.col("event_type") == "ERROR"), lo, hi))
    av = grid_counts(_between(avail, lo, hi), "availability_pct")
    return ev, er, av


def sum_grid(counts: DataFrame) -> DataFrame:
    """Add up grid counts per grid point (e.g. over micro-batches)."""
    return counts.groupBy("g").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "g"])


def replay_rules(spark: SparkSession, events: DataFrame, errors: DataFrame, avail: DataFrame,
                 start, end, tz: str = BERLIN, days: int = 28) -> DataFrame:
    """``rule, tick, value, breach`` for every 10-minute tick in ``[start, end]``."""
    lo = start - dt.timedelta(days=days + 1)
    ev, er, av = grid_inputs(events, errors, avail, lo, end)
    return evaluate_grid(spark, ev, er, av, start, end, tz, days)


def evaluate_grid(spark: SparkSession, ev_counts: DataFrame, er_counts: DataFrame,
                  av_counts: DataFrame, start, end, tz: str = BERLIN, days: int = 28
                  ) -> DataFrame:
    """Evaluate the four rules on every tick from grid counts.

    Grid points without rows count as zero, so a silent feed is still
    evaluated (and breaches ``no_data``).
    """
    lo = start - dt.timedelta(days=days + 1)
    grid = _grid(spark, lo, end)
    ev = _filled(grid, ev_counts.select("g", "c", "e"))
    er = _filled(grid, er_counts.select("g", "c", "e"))
    av = _filled(grid, av_counts.select("g", "c", "e", "vs", "vn", "evs", "evn"))
    six_h = int(dt.timedelta(hours=6).total_seconds()) // STEP_S
    one_h = int(dt.timedelta(hours=1).total_seconds()) // STEP_S

    # The grid is bounded by the tick range (not by the data), so its ordered
    # windows stay small whatever the fleet size.
    ev = ev.select("g", "c", "e",
                   (_trailing(ev, "c", six_h) + F.col("e")).alias("no_data"),
                   F.to_date("g").alias("d"),
                   F.to_date(F.from_utc_timestamp("g", tz)).alias("ld"))
    day_w = Window.partitionBy("d").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    local_w = Window.partitionBy("ld").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.select("*",
                   F.coalesce(F.sum("c").over(day_w), F.lit(0)).alias("r_day"),
                   F.coalesce(F.sum("c").over(local_w), F.lit(0)).alias("r_local"),
                   F.sum("c").over(Window.partitionBy("d")).alias("day_total"))
    day_tot = ev.select(F.col("d").alias("dd"), F.col("day_total").alias("dt")).distinct()
    back = ev.select(F.col("g").alias("g28"), F.col("r_day").alias("r28"))

    ticks = ev.where(F.col("g") >= ts(start))
    t = ticks.select(
        "g", "no_data", "d",
        (F.col("r_local") + F.col("e")).alias("today"),
        (F.col("r_day") + F.col("e")).alias("c0"),
        (F.col("g") - F.expr(f"INTERVAL {days} DAYS")).alias("g28"))
    t = t.join(back, "g28", "left")
    for k in (7, 14, 21, 28):
        t = t.join(day_tot.select(F.col("dd").alias(f"d{k}"), F.col("dt").alias(f"t{k}")),
                   F.date_sub(F.col("d"), k) == F.col(f"d{k}"), "left")
    c28 = F.coalesce(F.col("t28"), F.lit(0)) - F.coalesce(F.col("r28"), F.lit(0))
    parts = [F.col("c0"), F.coalesce(F.col("t7"), F.lit(0)), F.coalesce(F.col("t14"), F.lit(0)),
             F.coalesce(F.col("t21"), F.lit(0)), c28]
    total = sum(parts[1:], parts[0])
    present = sum([F.when(p > 0, 1).otherwise(0) for p in parts[1:]],
                  F.when(parts[0] > 0, 1).otherwise(0))
    base = F.greatest(F.when(present > 0, total / present).otherwise(F.lit(1.0)), F.lit(1.0))
    dev = (F.abs(F.col("today") - base) / base * 100)
    t = t.select("g", "no_data", dev.alias("trip_deviation"))

    er = er.select("g", (_trailing(er, "c", one_h) + F.col("e")).alias("error_rate"))
    vs = _trailing(av, "vs", one_h) + F.col("evs")
    vn = _trailing(av, "vn", one_h) + F.col("evn")
    av = av.select("g", F.when(vn > 0, vs / vn).otherwise(F.lit(100.0)).alias("availability"))

    joined = t.join(er, "g").join(av, "g")
    long = joined.selectExpr(
        "g as tick",
        "stack(4, 'no_data', cast(no_data as double), no_data < 1, "
        "'trip_deviation', trip_deviation, trip_deviation > 50, "
        "'error_rate', cast(error_rate as double), error_rate > 5, "
        "'availability', availability, availability < 95) as (rule, value, breach)")
    return long.select("rule", "tick", "value", "breach")


def alert_states(evaluations: DataFrame, holds: dict[str, dt.timedelta] | None = None) -> DataFrame:
    """``normal``/``pending``/``firing`` per rule and tick from breach flags.

    A breach has lasted since the first tick of its unbroken run of breaching
    ticks; it fires once that span reaches the rule's hold time.
    """
    holds = holds or {r: h for r, (h, _) in RULES.items()}
    hold_s = F.create_map(*[x for r, h in holds.items()
                            for x in (F.lit(r), F.lit(int(h.total_seconds())))])
    w = Window.partitionBy("rule").orderBy("tick")
    run = F.sum(F.when(F.col("breach"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    runs = evaluations.withColumn("run", run)
    breaching_start = F.min(F.when(F.col("breach"), F.col("tick"))).over(
        Window.partitionBy("rule", "run"))
    lasted = F.unix_seconds(F.col("tick")) - F.unix_seconds(breaching_start)
    state = (F.when(~F.col("breach"), F.lit("normal"))
             .when(lasted >= hold_s[F.col("rule")], F.lit("firing"))
             .otherwise(F.lit("pending")))
    return runs.select("rule", "tick", state.alias("state"))


def state_changes(states: DataFrame) -> DataFrame:
    """Rows where a rule's state differs from its previous tick (the first tick counts)."""
    w = Window.partitionBy("rule").orderBy("tick")
    prev = F.lag("state").over(w)
    return (states.withColumn("previous_state", prev)
            .where(F.col("previous_state").isNull() | (F.col("previous_state") != F.col("state")))
            .select("rule", "tick", "previous_state", "state"))
