"""Usage aggregations over the stored floor history.

Every stored floor event counts as one "trip" (the live poller writes a row on
every poll).  Days and hours are UTC.  Aggregates run by ``elevator_id`` first
and attach lift names afterwards, so the join sees one row per group instead
of one per event; partial (map-side) aggregation absorbs hot lifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftpulse.functions import join_dimension, ratio_round


def lift_names(lifts: DataFrame, with_location: bool = False) -> DataFrame:
    cols = [F.col("id").alias("elevator_id"), F.col("name").alias("elevator_name")]
    if with_location:
        cols.append(F.col("location"))
    return lifts.select(*cols)


def name_lifts(agg: DataFrame, lifts: DataFrame, with_location: bool = False) -> DataFrame:
    """Attach lift names to per-lift aggregates; unknown lifts drop out."""
    return join_dimension(agg, lift_names(lifts, with_location), "elevator_id")


def current_floor(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Latest floor and last-seen time per lift with history."""
    latest = (events.groupBy("elevator_id")
              .agg(F.max("time").alias("last_seen"),
                   F.max_by("floor", "time").alias("current_floor")))
    return (name_lifts(latest, lifts, with_location=True)
            .select("elevator_name", "location", "current_floor", "last_seen"))


def trips_per_hour(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Events per lift and UTC clock hour; empty hours are absent."""
    counts = (events.groupBy("elevator_id", F.date_trunc("hour", "time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    return name_lifts(counts, lifts).select("elevator_id", "elevator_name", "hour", "trip_count")


def floor_frequency(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Visits per lift and floor."""
    counts = events.groupBy("elevator_id", "floor").agg(F.count(F.lit(1)).alias("visits"))
    return name_lifts(counts, lifts).select("elevator_name", "floor", "visits")


def floor_by_hour_counts(events: DataFrame) -> DataFrame:
    """Events per (elevator_id, UTC hour of day, floor)."""
    return (events.groupBy("elevator_id", F.hour("time").alias("hour_of_day"), "floor")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def floor_by_hour(events: DataFrame, lifts: DataFrame) -> DataFrame:
    return (name_lifts(floor_by_hour_counts(events), lifts)
            .select("elevator_name", "hour_of_day", "floor", "occurrences"))


def predicted_floor(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Recommended waiting floor per lift and hour of day.

    The most frequent floor wins, ties going to the lowest floor; its share of
    the hour's events is rounded exactly to one decimal.  The winner is the
    ``max`` of one packed long, ``count * 2^16 + (32767 - floor)``, so a single
    hash aggregation over the (lift, hour, floor) counts picks it without a
    window sort.
    """
    counts = floor_by_hour_counts(events)
    packed = (F.col("occurrences") * F.lit(65536)
              + (F.lit(32767) - F.col("floor").cast("long")))
    best = (counts.groupBy("elevator_id", "hour_of_day")
            .agg(F.sum("occurrences").alias("hour_total"), F.max(packed).alias("top")))
    top_n = F.call_function("div", F.col("top"), F.lit(65536))
    out = best.select(
        "elevator_id", "hour_of_day",
        (F.lit(32767) - F.pmod(F.col("top"), F.lit(65536))).cast("smallint")
        .alias("recommended_floor"),
        top_n.alias("occurrences"),
        ratio_round(top_n * 100, F.col("hour_total"), 1).alias("confidence_pct"))
    return (name_lifts(out, lifts)
            .select("elevator_name", "hour_of_day", "recommended_floor", "occurrences",
                    "confidence_pct"))


def _per_active_day(events: DataFrame, lifts: DataFrame, period, period_name: str,
                    avg_name: str) -> DataFrame:
    per_day = (events.groupBy("elevator_id", period.alias(period_name),
                              F.to_date("time").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    agg = (per_day.groupBy("elevator_id", period_name)
           .agg(F.sum("n").alias("total_events"), F.count(F.lit(1)).alias("days")))
    out = agg.select("elevator_id", period_name, "total_events",
                     ratio_round(F.col("total_events"), F.col("days"), 2).alias(avg_name))
    return name_lifts(out, lifts).select("elevator_name", period_name, "total_events", avg_name)


def hourly_pattern(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Per lift and UTC hour of day: total events and mean per day active in that hour."""
    return _per_active_day(events, lifts, F.hour("time"), "hour_of_day", "avg_trips_per_hour")


def weekday_pattern(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Per lift and UTC weekday (0 = Sunday): total events and mean per active day."""
    return _per_active_day(events, lifts, F.dayofweek("time") - 1, "day_of_week",
                           "avg_trips_per_day")


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per (elevator_id, UTC date)."""
    return (events.groupBy("elevator_id", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def daily_trips(events: DataFrame, lifts: DataFrame, since=None) -> DataFrame:
    """Events per lift and UTC date; dates without events are absent."""
    if since is not None:
        events = events.where(F.col("time") >= since)
    return (name_lifts(daily_counts(events), lifts)
            .select("elevator_id", "elevator_name", "day", "trip_count"))


def events_by_source(events: DataFrame, lifts: DataFrame) -> DataFrame:
    counts = events.groupBy("elevator_id", "source").agg(F.count(F.lit(1)).alias("events"))
    return name_lifts(counts, lifts).select("elevator_name", "source", "events")


def api_events(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Floor events that came from live polling, with lift name and location."""
    polled = events.where(F.col("source") == "api")
    return (join_dimension(polled, lift_names(lifts, with_location=True), "elevator_id")
            .select("time", "elevator_id", "elevator_name", "location", "floor",
                    "quality_flag"))


def floor_transitions(events: DataFrame, lifts: DataFrame) -> DataFrame:
    """Moves of each lift from one floor to another, between events next to each other in time.

    Days are ordered by themselves and then linked by their first and last
    floors, so no task has to sort the whole history of a busy lift.
    """
    rows = events.select("elevator_id", F.to_date("time").alias("day"), "time", "floor")
    by_day = Window.partitionBy("elevator_id", "day").orderBy("time")
    within = rows.withColumn("from_floor", F.lag("floor").over(by_day))
    ends = rows.groupBy("elevator_id", "day").agg(F.min_by("floor", "time").alias("floor"),
                                                  F.max_by("floor", "time").alias("last"))
    overnight = ends.withColumn("from_floor", F.lag("last").over(
        Window.partitionBy("elevator_id").orderBy("day")))
    columns = ["elevator_id", "from_floor", F.col("floor").alias("to_floor")]
    moves = (within.select(*columns).unionByName(overnight.select(*columns))
             .where("from_floor <> to_floor")
             .groupBy("elevator_id", "from_floor", "to_floor").agg(F.count(F.lit(1)).alias("moves")))
    return name_lifts(moves, lifts).select("elevator_id", "elevator_name", "from_floor", "to_floor",
                                           "moves")


def missing_days(events: DataFrame) -> DataFrame:
    """Unbroken runs of UTC dates without events between two dates with events, per lift."""
    days = events.select("elevator_id", F.to_date("time").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("elevator_id").orderBy("day"))
    gaps = days.select("elevator_id", F.date_add(before, 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"))
    return gaps.where("gap_start <= gap_end").withColumn(
        "missing_days", (F.date_diff("gap_end", "gap_start") + 1).cast("long"))


def rows_in_gaps(gaps: DataFrame, rows: DataFrame) -> DataFrame:
    """``gaps`` with ``found``: how many of ``rows (elevator_id, time)`` fall into each.

    Both sides meet on the day, so no row is compared with more than one gap.
    """
    per_day = rows.groupBy("elevator_id", F.to_date("time").alias("day")).agg(F.count("*").alias("n"))
    each = gaps.select("*", F.explode(F.sequence("gap_start", "gap_end")).alias("day"))
    return (each.join(per_day, ["elevator_id", "day"], "left").groupBy(*gaps.columns)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("found")))
