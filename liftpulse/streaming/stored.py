"""Landed feeds as streams into stored tables, each micro-batch inserted exactly once.

A stored table is a folder of slices, one for each micro-batch, each laid out
by time chunk (``<table>/batch=<id>/chunk=<day>``).  A batch keeps only rows
whose key no earlier slice holds, so nothing has to be de-duplicated when the
table is read.  Only the keys of the chunks that a batch touches are looked up.
A batch that is run again after a crash looks past its own slice and writes it
anew: no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import path_exists, read_stream, read_table
from liftpulse.functions import join_dimension
from liftpulse.operators import quality, tables
from liftpulse.plans import maintenance
from liftpulse.plans.defaults import STATION_ID
from liftpulse.session import materialize, work_path
from liftpulse.sources import controller, floor_polls, weather

ORDER = ("received_at", "pos")
SEED_BATCH = -1


@dataclass(frozen=True)
class Feed:
    """How the payloads of one feed become rows of a stored table.

    Without ``keys`` every row is stored.  With ``newest`` the last write of a
    key wins instead of the first.  Rows with a NULL in a ``nullable`` key
    never conflict.
    """
    name: str
    parse: Callable[[DataFrame, DataFrame], DataFrame]
    keys: Sequence[str] = ()
    nullable: Sequence[str] = ()
    newest: bool = False


CONTROLLER_FEEDS = {
    "overview": Feed("availability", controller.flatten_availability),
    "events": Feed("controller_events", controller.parse_errors, controller.ERROR_KEYS, ["api_event_id"]),
    "doors": Feed("door_stats", controller.parse_doors, controller.DOOR_KEYS),
    "counts": Feed("count_stats", controller.parse_count_stats, controller.PERIOD_KEYS),
    "times": Feed("time_stats", controller.parse_time_stats, controller.PERIOD_KEYS),
}
WEATHER_FEEDS = (
    Feed("weather_daily", lambda p, _: weather.parse_daily(p, STATION_ID).where("time is not null").drop("day_text"),
         ["time", "station_id"], newest=True),
    Feed("weather_hourly", lambda p, _: weather.parse_hourly(p, STATION_ID), ["time", "station_id"], newest=True),
)
FLOOR_EVENTS = Feed("floor_events", lambda p, _: p, maintenance.EVENT_KEYS)


def _write_slice(rows: DataFrame, path: str, batch_id: int) -> None:
    (tables.with_chunk(rows).hint("rebalance", F.col("chunk")).sortWithinPartitions("chunk", "time")
     .write.mode("overwrite").partitionBy("chunk").parquet(f"{path}/batch={batch_id}"))


def insert_batch(rows: DataFrame, base: str, feed: Feed, batch_id: int, order: Sequence[str] = ORDER) -> None:
    """Store what a micro-batch adds to the table of ``feed`` below ``base``."""
    if feed.keys:
        by: list[Column] = [F.col(c).desc() if feed.newest else F.col(c) for c in order]
        rows = tables.dedup_first_wins(rows, feed.keys, by, feed.nullable)
    if feed.keys and not feed.newest:
        rows = materialize(rows)
        chunks = [r[0] for r in rows.select(tables.chunk_name(F.col("time"))).distinct().collect()]
        earlier = _slices(rows.sparkSession, base, feed.name, rows).where(
            (F.col("batch") < batch_id) & F.col("chunk").isin(chunks))
        rows = rows.join(earlier.select(*feed.keys), list(feed.keys), "left_anti")
    _write_slice(rows, f"{base}/{feed.name}", batch_id)


def _slices(spark: SparkSession, base: str, name: str, like: DataFrame) -> DataFrame:
    """All slices of a table with their ``batch`` and ``chunk``; ``like`` gives the columns."""
    columns = like.withColumns({"batch": F.lit(0), "chunk": F.lit("")})
    try:
        return spark.read.schema(columns.schema).parquet(f"{base}/{name}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns.schema)


def read_stored(spark: SparkSession, root: str, base: str, feed: Feed) -> DataFrame:
    """The stored table of a feed, with its ``chunk`` column to skip chunks by."""
    landed = {"floor_events": "lift_events", "weather_daily": "weather_payloads",
              "weather_hourly": "weather_payloads"}.get(feed.name, "controller_payloads")
    like = feed.parse(read_table(spark, root, landed).limit(0), read_table(spark, root, "lifts"))
    rows = _slices(spark, base, feed.name, like)
    if feed.newest:  # a few rows for each day: the newest write of a key is found on reading
        rows = tables.first_per_key(rows, feed.keys, [F.col(c).desc() for c in ORDER])
    return rows.drop("batch", *ORDER)


def _run(stream: DataFrame, base: str, name: str, write: Callable[[DataFrame, int], None]) -> None:
    """Process what has landed since the last run, and stop."""
    def adaptive(batch: DataFrame, batch_id: int) -> None:
        # streams switch this off for their state; these keep none, and slices are dealt out by size
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        write(batch, batch_id)

    (stream.writeStream.foreachBatch(adaptive).option("checkpointLocation", f"{base}/_checkpoints/{name}")
     .trigger(availableNow=True).start().awaitTermination())


def _count_landed(batch: DataFrame, names: Column, base: str, stream: str, batch_id: int) -> None:
    counts = batch.select(F.explode(names).alias("table_name")).groupBy("table_name").agg(F.count("*").alias("payloads"))
    counts.write.mode("overwrite").parquet(f"{base}/landed/stream={stream}/batch={batch_id}")


def ingest_floor_polls(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> None:
    """Stream live floor polls into ``floor_events``, which starts with the stored floor history.

    Elements that name an unknown lift go to ``dead_letters``, floors outside
    0 to 100 to ``quarantine``.
    """
    if not path_exists(spark, f"{base}/floor_events/batch={SEED_BATCH}/_SUCCESS"):
        _write_slice(read_table(spark, root, "lift_events"), f"{base}/floor_events", SEED_BATCH)
    sources = read_table(spark, root, "poll_sources")
    names = read_table(spark, root, "lifts").select(F.col("name").alias("elevator_name"), F.col("id").alias("elevator_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _count_landed(batch, F.array(F.lit("floor_events")), base, "floor_polls", batch_id)
        found = materialize(join_dimension(floor_polls.poll_elements(batch, sources), names, "elevator_name", "left"))
        rows = maintenance.poll_rows(found.where("elevator_id is not null"))
        stored = F.col("floor_value").between(0, 100)
        new = tables.first_per_key(rows.where(stored), FLOOR_EVENTS.keys, [F.col("received_at"), F.col("poll_source"), F.col("pos")])
        insert_batch(new.select(*maintenance.EVENT_COLUMNS), base, FLOOR_EVENTS, batch_id, ["time"])
        _write_slice(rows.where(~stored), f"{base}/quarantine", batch_id)
        dead = quality.dead_letters(found.where("elevator_id is null"))
        dead.write.mode("overwrite").parquet(f"{base}/dead_letters/batch={batch_id}")

    _run(read_stream(spark, root, "floor_polls", max_files), base, "floor_polls", write)


def ingest_controller(spark: SparkSession, root: str, base: str, max_files: int | None = None,
                      feeds: Sequence[str] = tuple(CONTROLLER_FEEDS)) -> None:
    """Stream the controller payloads of ``feeds`` into their tables."""
    lifts = read_table(spark, root, "lifts")
    named = F.create_map(*(F.lit(x) for kind, feed in CONTROLLER_FEEDS.items() for x in (kind, feed.name)))

    def write(batch: DataFrame, batch_id: int) -> None:
        _count_landed(batch, F.array(F.try_element_at(named, F.col("feed"))), base, "controller_payloads", batch_id)
        for feed in (CONTROLLER_FEEDS[kind] for kind in feeds):
            insert_batch(feed.parse(batch, lifts), base, feed, batch_id)

    _run(read_stream(spark, root, "controller_payloads", max_files), base, "controller_payloads", write)


def _controller_table(spark: SparkSession, root: str, kind: str, base: str | None) -> DataFrame:
    base = base or work_path(spark, f"stored_{kind}", unique=True)
    ingest_controller(spark, root, base, feeds=[kind])
    return read_stored(spark, root, base, CONTROLLER_FEEDS[kind]).drop("chunk")


def availability_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Overview payloads as a stream into availability snapshots; repeats are kept."""
    return _controller_table(spark, root, "overview", base)


def controller_event_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Event payloads as a stream into the error/event table, each event once."""
    return _controller_table(spark, root, "events", base)


def door_stats_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Door payloads as a stream into one row per period, lift and door."""
    return _controller_table(spark, root, "doors", base)


def count_stats_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Counter payloads as a stream into one row per period and lift."""
    return _controller_table(spark, root, "counts", base)


def time_stats_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Duration payloads as a stream into one row per period and lift."""
    return _controller_table(spark, root, "times", base)


def ingest_weather(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> None:
    """Stream the forecast service's responses into the daily and hourly weather tables."""
    lifts = read_table(spark, root, "lifts")

    def write(batch: DataFrame, batch_id: int) -> None:
        _count_landed(batch, F.array(*(F.lit(f.name) for f in WEATHER_FEEDS)), base, "weather_payloads", batch_id)
        for feed in WEATHER_FEEDS:
            insert_batch(feed.parse(batch, lifts), base, feed, batch_id)

    _run(read_stream(spark, root, "weather_payloads", max_files), base, "weather_payloads", write)


def live_ingest_run(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest everything that has landed and tell what each stored table holds.

    ``base`` is the folder of the stored tables and of the streams' progress; a
    later run with the same folder goes on where the last one stopped.  At most
    ``max_files`` landed files form a micro-batch.  Of two polls that report
    the same key, the one that landed first is stored.
    """
    base = base or work_path(spark, "stored_feeds", unique=True)
    for ingest in (ingest_floor_polls, ingest_controller, ingest_weather):
        ingest(spark, root, base, max_files)
    feeds = (FLOOR_EVENTS, *CONTROLLER_FEEDS.values(), *WEATHER_FEEDS)
    held = None
    for feed in feeds:
        one = read_stored(spark, root, base, feed).agg(
            F.lit(feed.name).alias("table_name"), F.count("*").alias("stored_rows"),
            F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        held = one if held is None else held.unionByName(one)
    landed = _slices(spark, base, "landed", spark.createDataFrame([], "table_name string, payloads long"))
    landed = landed.groupBy("table_name").agg(F.sum("payloads").alias("payloads"))
    return held.join(F.broadcast(landed), "table_name", "left").select(
        "table_name", F.coalesce("payloads", F.lit(0)).alias("payloads"), "stored_rows", "first_time", "last_time")
