"""Dashboard panels over the controller tables: errors, doors and maintenance.

All panels take the dashboard scope as ``start``/``end`` (both inclusive) and
return flat tables.  Counting panels use one conditional aggregation instead of
one scan per plotted series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftpulse.functions import (
    BERLIN,
    join_dimension,
    local_date,
    local_format,
    local_hour,
    local_midnight_utc,
    ts,
)
from liftpulse.operators.tables import chunk_name
from liftpulse.operators.usage import lift_names

ERROR_CLASSES = ("DOOR", "DRIVE", "SAFETY_CIRCUIT")
OTHER_CLASS = "SONSTIGE"


def in_range(df: DataFrame, start, end, col: str = "time") -> DataFrame:
    return df.where((F.col(col) >= ts(start)) & (F.col(col) <= ts(end)))


def scope(table: DataFrame, start, end, lifts: DataFrame | None = None, doors: Sequence[str] | None = None) -> DataFrame:
    """A stored table's rows in the range, of the chosen lifts and doors.

    The range also names the time chunks to read, so the scan skips all
    others.  ``lifts (elevator_id)`` filters rows before they are shuffled.
    ``None`` chooses everything.
    """
    rows = in_range(table.where(F.col("chunk").between(chunk_name(ts(start)), chunk_name(ts(end)))), start, end)
    if doors is not None:
        rows = rows.where(F.col("door").isin(list(doors)))
    if lifts is not None:
        rows = join_dimension(rows, lifts.select("elevator_id").distinct(), "elevator_id", "left_semi")
    return rows


def with_names(df: DataFrame, lifts: DataFrame) -> DataFrame:
    return join_dimension(df, lift_names(lifts), "elevator_id")


def _is_error():
    return F.col("event_type") == "ERROR"


# --- errors ------------------------------------------------------------------------

def _within(start, end) -> Column:
    return F.col("time").between(ts(start), ts(end))


def error_counts(now, start, end) -> list[Column]:
    """ERROR rows in the last 24 h and in the range."""
    return [F.count_if(_is_error() & _within(now - dt.timedelta(hours=24), now)).alias("errors_24h"),
            F.count_if(_is_error() & _within(start, end)).alias("errors_range")]


def error_count(errors: DataFrame, now, start, end) -> DataFrame:
    """ERROR rows in the last 24 h and in the range (one row, 0 when none)."""
    return errors.agg(*error_counts(now, start, end))


def top_error_category(errors: DataFrame, start, end) -> DataFrame:
    """The category with most ERROR rows; ties to the smallest, NULL last."""
    counts = (in_range(errors.where(_is_error()), start, end)
              .groupBy("category").agg(F.count(F.lit(1)).alias("error_count")))
    return (counts.orderBy(F.col("error_count").desc(), F.col("category").asc_nulls_last())
            .limit(1))


def safety_circuits(start, end) -> Column:
    return F.count_if((F.col("category") == "SAFETY_CIRCUIT") & _within(start, end)).alias("safety_events")


def safety_circuit_count(errors: DataFrame, start, end) -> DataFrame:
    return errors.agg(safety_circuits(start, end))


def error_class(category=None) -> F.Column:
    c = F.col("category") if category is None else category
    return (F.when(c.isin(*ERROR_CLASSES), c)
            .when(c.isNotNull(), F.lit(OTHER_CLASS)))


def errors_per_hour(errors: DataFrame, start, end) -> DataFrame:
    rows = in_range(errors, start, end).where(F.col("category").isNotNull())
    return (rows.groupBy(F.date_trunc("hour", "time").alias("hour"),
                         error_class().alias("error_class"))
            .agg(F.count(F.lit(1)).alias("error_count")))


def errors_by_category(errors: DataFrame, start, end) -> DataFrame:
    return (in_range(errors, start, end).groupBy("category")
            .agg(F.count(F.lit(1)).alias("error_count")))


def error_log(errors: DataFrame, lifts: DataFrame, start, end, n: int = 200,
              tz: str = BERLIN) -> DataFrame:
    """The ``n`` newest events in range, local time formatted for the log panel."""
    rows = with_names(in_range(errors, start, end), lifts)
    top = rows.orderBy(F.col("time").desc(), F.col("elevator_name").asc(),
                       F.col("api_event_id").asc_nulls_last(),
                       F.col("e4_id").asc_nulls_last()).limit(n)
    return top.select("time", local_format(F.col("time"), "dd.MM. HH:mm:ss", tz).alias("local_time"),
                      "elevator_name", "event_type", "category", "floor", "e4_id")


def _class_counts(c):
    return [F.count_if(c == "DOOR").alias("door"), F.count_if(c == "DRIVE").alias("drive")]


def errors_by_time_of_day(errors: DataFrame, start, end, tz: str = BERLIN) -> DataFrame:
    c = F.col("category")
    label = F.concat(F.lpad(local_hour(F.col("time"), tz).cast("string"), 2, "0"), F.lit(":00"))
    return (in_range(errors, start, end).groupBy(label.alias("hour_label"))
            .agg(*_class_counts(c),
                 F.count_if(c == "SAFETY_CIRCUIT").alias("safety_circuit"),
                 F.count_if(c.isNotNull() & ~c.isin(*ERROR_CLASSES)).alias("other")))


def floor_label(floor=None) -> F.Column:
    f = F.col("floor") if floor is None else floor
    return F.coalesce(f.cast("string"), F.lit("?"))


def errors_by_floor(errors: DataFrame, start, end) -> DataFrame:
    c = F.col("category")
    return (in_range(errors, start, end).groupBy(floor_label().alias("floor_label"))
            .agg(*_class_counts(c),
                 F.count_if(c.isNotNull() & ~c.isin("DOOR", "DRIVE")).alias("other")))


def daily_errors(errors: DataFrame, start, end) -> DataFrame:
    return (in_range(errors.where(_is_error()), start, end)
            .groupBy(F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("error_count")))


# --- weather overlay ---------------------------------------------------------------------

def weather_series(weather: DataFrame, start, end) -> DataFrame:
    return in_range(weather, start, end).select("time", "temperature_avg", "precipitation")


def against_weather(daily: DataFrame, weather: DataFrame, start, end,
                    weather_cols=("temperature_avg", "precipitation")) -> DataFrame:
    """Full outer join of a per-day panel with the weather overlay on the UTC date."""
    w = (weather_series(weather, start, end)
         .select(F.to_date("time").alias("day"), *weather_cols))
    return daily.join(w, "day", "full_outer")


# --- doors ---------------------------------------------------------------------------------

def door_totals(now, tz: str = BERLIN) -> list[Column]:
    """Reversals and photocell activations since local midnight, 0 when none."""
    today = F.col("time").between(local_midnight_utc(ts(now), tz), ts(now))
    return [F.coalesce(F.sum(F.when(today, F.col(c))), F.lit(0)).cast("long").alias(name)
            for c, name in (("reversing_count", "reversals"), ("photocell_activations", "photocell_activations"))]


def door_totals_today(doors: DataFrame, now, tz: str = BERLIN) -> DataFrame:
    return doors.agg(*door_totals(now, tz))


def door_means(start, end) -> list[Column]:
    return [F.round(F.avg(F.when(_within(start, end), F.col(c))), 0).alias(c) for c in ("avg_opening_ms", "avg_closing_ms")]


def door_avg_times(doors: DataFrame, start, end) -> DataFrame:
    return doors.agg(*door_means(start, end))


def door_time_series(doors: DataFrame, lifts: DataFrame, start, end) -> DataFrame:
    per = (in_range(doors, start, end).groupBy("time", "elevator_id")
           .agg(F.avg("avg_opening_ms").alias("avg_opening_ms"),
                F.avg("avg_closing_ms").alias("avg_closing_ms")))
    return with_names(per, lifts).select("time", "elevator_name", "avg_opening_ms",
                                         "avg_closing_ms")


def door_activity_per_hour(doors: DataFrame, lifts: DataFrame, start, end) -> DataFrame:
    per = (in_range(doors, start, end)
           .groupBy(F.date_trunc("hour", "time").alias("hour"), "elevator_id")
           .agg(F.sum("reversing_count").alias("reversals"),
                F.sum("cycles_count").alias("cycles")))
    return with_names(per, lifts).select("hour", "elevator_name", "reversals", "cycles")


def reversals_by_floor(doors: DataFrame, lifts: DataFrame, start, end,
                       names=None) -> DataFrame:
    """Long form of the floor-by-lift pivot: reversals per floor label and lift."""
    per = (in_range(doors, start, end)
           .groupBy(floor_label().alias("floor_label"), "elevator_id")
           .agg(F.sum("reversing_count").alias("reversals")))
    out = with_names(per, lifts)
    if names is not None:
        out = out.where(F.col("elevator_name").isin(*names))
    return out.select("floor_label", "elevator_name", "reversals")


def reversals_pivot(long: DataFrame, names) -> DataFrame:
    """One column per listed lift; NULL where a lift has no rows on a floor."""
    return long.groupBy("floor_label").pivot("elevator_name", list(names)).agg(F.sum("reversals"))


def daily_doors(doors: DataFrame, start, end) -> DataFrame:
    return (in_range(doors, start, end).groupBy(F.to_date("time").alias("day"))
            .agg(F.sum("reversing_count").alias("reversals"),
                 F.avg("avg_opening_ms").alias("avg_opening_ms")))


TEMP_BANDS_LOCAL = ("< 0°C", "0–10°C", "10–20°C", "20–30°C", "> 30°C")


def reversals_by_temp_band(doors: DataFrame, weather: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Mean reversals per door row in five temperature bands, by local date."""
    w = weather.select(F.to_date("time").alias("local_day"), "temperature_avg")
    rows = doors.select(local_date(F.col("time"), tz).alias("local_day"), "reversing_count")
    joined = join_dimension(rows, w, "local_day", "left")
    t = F.col("temperature_avg")
    b = TEMP_BANDS_LOCAL
    band = (F.when(t < 0, b[0]).when(t < 10, b[1]).when(t < 20, b[2]).when(t < 30, b[3])
            .otherwise(b[4]))
    agg = joined.groupBy(band.alias("temp_band")).agg(
        F.sum("reversing_count").alias("s"), F.count("reversing_count").alias("n"),
        F.count(F.lit(1)).alias("row_count"))
    from liftpulse.functions import ratio_round
    return agg.select("temp_band", ratio_round(F.col("s"), F.col("n"), 2).alias("avg_reversals"),
                      "row_count")


# --- availability and maintenance ------------------------------------------------------

def avg_availability(avail: DataFrame, lifts: DataFrame, start, end) -> DataFrame:
    per = (in_range(avail, start, end).groupBy("elevator_id")
           .agg(F.round(F.avg("availability_pct"), 1).alias("avg_availability")))
    return with_names(per, lifts).select("elevator_name", "avg_availability")


def current_status(avail: DataFrame, lifts: DataFrame, tz: str = BERLIN) -> DataFrame:
    latest = (avail.groupBy("elevator_id")
              .agg(F.max_by(F.struct("time", "availability_pct", "operating_category", "online"),
                            "time").alias("s")))
    s = F.col("s")
    out = latest.select(
        "elevator_id",
        F.round(s["availability_pct"], 1).alias("availability_pct"),
        s["operating_category"].alias("operating_category"),
        F.when(s["online"], F.lit("Online")).otherwise(F.lit("Offline")).alias("status"),
        local_format(s["time"], "dd.MM. HH:mm", tz).alias("local_time"),
        s["time"].alias("time"))
    return with_names(out, lifts).select("elevator_name", "availability_pct",
                                         "operating_category", "status", "local_time", "time")


def series(df: DataFrame, lifts: DataFrame, start, end, *cols) -> DataFrame:
    """Per-row values of one panel series with the lift name."""
    return with_names(in_range(df, start, end), lifts).select("time", "elevator_name", *cols)


def distance_series(counts: DataFrame, lifts: DataFrame, start, end) -> DataFrame:
    rows = in_range(counts, start, end).select(
        "time", "elevator_id", (F.col("total_distance_mm") / 1000).alias("distance_m"))
    return with_names(rows, lifts).select("time", "elevator_name", "distance_m")


def series_summary(df: DataFrame, keys, value: str, prefix: str = "") -> DataFrame:
    """Legend totals of a plotted series: sum, mean and minimum per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(f"total{prefix}"),
                                 F.avg(value).alias(f"mean{prefix}"),
                                 F.min(value).alias(f"min{prefix}"))


def daily_motor_starts(counts: DataFrame, start, end) -> DataFrame:
    return (in_range(counts, start, end).groupBy(F.to_date("time").alias("day"))
            .agg(F.sum(F.col("motor_start_up") + F.col("motor_start_down")).alias("motor_starts")))


def daily_idle(times: DataFrame, start, end) -> DataFrame:
    return (in_range(times, start, end).groupBy(F.to_date("time").alias("day"))
            .agg(F.avg("idle_ms").alias("avg_idle_ms")))


# --- maintenance report ---------------------------------------------------------------

REPORT_SUMS = {"errors": "long", "reversals": "long", "cycles": "long", "motor_starts": "long",
               "distance_mm": "double", "drive_ms": "long"}


def maintenance_report(stored: dict[str, DataFrame], lifts: DataFrame, start, end,
                       doors: Sequence[str] | None = None) -> DataFrame:
    """One row of maintenance figures for each of ``lifts (elevator_id, elevator_name)``.

    ``stored`` holds the controller tables by name.  Their rows are summed in
    one aggregation; a lift without data has zeros and no availability.
    ``doors`` only limits reversals and cycles.
    """
    chosen = {name: scope(table, start, end, lifts) for name, table in stored.items() if name != "door_stats"}
    chosen["door_stats"] = scope(stored["door_stats"], start, end, lifts, doors)
    figures = [
        chosen["controller_events"].where(_is_error()).select("elevator_id", F.lit(1).alias("errors")),
        chosen["door_stats"].select("elevator_id", F.col("reversing_count").alias("reversals"), F.col("cycles_count").alias("cycles")),
        chosen["count_stats"].select("elevator_id", (F.col("motor_start_up") + F.col("motor_start_down")).alias("motor_starts"),
                                     F.col("total_distance_mm").alias("distance_mm")),
        chosen["time_stats"].select("elevator_id", "drive_ms"),
        chosen["availability"].select("elevator_id", "availability_pct")]
    rows = figures[0]
    for more in figures[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    sums = rows.groupBy("elevator_id").agg(*(F.sum(c).alias(c) for c in REPORT_SUMS),
                                           F.round(F.avg("availability_pct"), 1).alias("availability"))
    full = join_dimension(lifts, sums, "elevator_id", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast(kind) for c, kind in REPORT_SUMS.items()})
    return full.select("elevator_id", "elevator_name", "errors", "reversals", "cycles", "motor_starts",
                       (F.col("distance_mm") / 1000).alias("distance_m"), "drive_ms", "availability")
