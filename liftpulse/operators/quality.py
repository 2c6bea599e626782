"""Data quality and master-data maintenance.

Validation quarantines per row (one bad row never loses its file or poll);
master-data fixes are expressed as joins and conditional columns over the
stored tables and return the table after the fix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftpulse.functions import join_dimension

VALID, SUSPECT = 1, 2
SOURCES = ("csv", "api", "manual", "correction")
SENSOR_TYPES = ("csv_import", "rest_api", "mqtt", "modbus", "manual")
EVENT_REQUIRED = ("time", "elevator_id", "floor", "source", "attributes", "quality_flag")


def flag_quality(floor: F.Column, max_floor: F.Column) -> F.Column:
    """1 (valid) when the floor is at most the lift's highest floor, else 2 (suspect)."""
    return F.when(floor <= max_floor, F.lit(VALID)).otherwise(F.lit(SUSPECT)).cast("smallint")


def csv_sensor_of_lift(sensors: DataFrame) -> DataFrame:
    """The smallest ``csv_import`` sensor id per lift, active or not."""
    return (sensors.where(F.col("type") == "csv_import").groupBy("elevator_id")
            .agg(F.min("id").alias("csv_sensor_id")))


# --- constraints ------------------------------------------------------------------

def _checked(events: DataFrame, lifts: DataFrame, sensors: DataFrame) -> DataFrame:
    """``events`` with ``broken``, the names of the rules that each row breaks.

    A rule whose column is NULL passes, except ``required``.  Reference checks
    are left joins against the id columns of the dimension tables.
    """
    lift_ids = lifts.select(F.col("id").alias("elevator_id"), F.lit(True).alias("_lift_ok"))
    sensor_ids = sensors.select(F.col("id").alias("sensor_id"), F.lit(True).alias("_sensor_ok"))
    rows = join_dimension(events, lift_ids, "elevator_id", "left")
    rows = join_dimension(rows, sensor_ids, "sensor_id", "left")
    required = F.lit(False)
    for c in EVENT_REQUIRED:
        required = required | F.col(c).isNull()
    f, q, s = F.col("floor"), F.col("quality_flag"), F.col("source")
    checks = [
        ("required", required),
        ("floor_range", f.isNotNull() & ((f < 0) | (f > 100))),
        ("flag_range", q.isNotNull() & ((q < 0) | (q > 3))),
        ("source_value", s.isNotNull() & ~s.isin(*SOURCES)),
        ("lift_ref", F.col("elevator_id").isNotNull() & F.col("_lift_ok").isNull()),
        ("sensor_ref", F.col("sensor_id").isNotNull() & F.col("_sensor_ok").isNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return rows.select(*events.columns, broken.alias("broken"))


def constraint_violations(events: DataFrame, lifts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Stored rows with each rule they break: ``time, elevator_id, rule``."""
    return _checked(events, lifts, sensors).select("time", "elevator_id", F.explode("broken").alias("rule"))


def split_valid(events: DataFrame, lifts: DataFrame, sensors: DataFrame
                ) -> tuple[DataFrame, DataFrame]:
    """(valid rows, violations): valid rows break no rule."""
    checked = _checked(events, lifts, sensors)
    return (checked.where(F.size("broken") == 0).drop("broken"),
            checked.select("time", "elevator_id", F.explode("broken").alias("rule")))


# --- dead letters -------------------------------------------------------------------

def dead_letters(unknown: DataFrame, message_prefix: str = "Unbekannter Aufzug: ",
                 max_len: int = 500) -> DataFrame:
    """Dead-letter rows for accepted elements naming no known lift.

    Re-delivered polls repeat whole rows and every copy is kept, so the id
    hashes the element together with its copy number among identical copies.
    """
    payload = F.to_json(F.struct(F.col("elevator_name").alias("elevator_name"),
                                 F.col("floor").alias("floor")))
    element = ["source", "received_at", "pos", "elevator_name", "floor"]
    copies = Window.partitionBy(*element).orderBy("received_at")
    unknown = unknown.withColumn("_copy", F.row_number().over(copies))
    key = F.xxhash64(*element, "_copy")
    return unknown.select(
        key.alias("id"),
        F.col("received_at").alias("attempted_at"),
        payload.alias("payload"),
        F.substring(F.concat(F.lit(message_prefix), F.col("elevator_name")), 1, max_len)
        .alias("error_msg"),
        F.lit(0).alias("retry_count"),
        F.lit(None).cast("timestamp").alias("resolved_at"))


def dlq_backlog(dlq: DataFrame) -> DataFrame:
    return dlq.agg(F.count_if(F.col("resolved_at").isNull()).alias("open_entries"))


# --- corrections and backfills ----------------------------------------------------------

def latest_corrections(log: DataFrame) -> DataFrame:
    """The winning correction per (time, lift): latest ``corrected_at``, then id."""
    best = (log.groupBy(F.col("original_time").alias("time"), "elevator_id")
            .agg(F.max_by("new_floor", F.struct("corrected_at", "id")).alias("new_floor")))
    return best


def apply_corrections(events: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows with the latest correction applied (floor set, flag 1)."""
    fix = latest_corrections(log)
    joined = events.join(fix, ["time", "elevator_id"], "left")
    hit = F.col("new_floor").isNotNull()
    cols = []
    for c in events.columns:
        if c == "floor":
            cols.append(F.when(hit, F.col("new_floor")).otherwise(F.col("floor")).alias("floor"))
        elif c == "quality_flag":
            cols.append(F.when(hit, F.lit(VALID).cast("smallint")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def backfill_sensor_ids(events: DataFrame, sensors: DataFrame) -> DataFrame:
    """CSV rows without a sensor take their lift's smallest csv_import sensor."""
    rows = join_dimension(events, csv_sensor_of_lift(sensors), "elevator_id", "left")
    fill = (F.col("source") == "csv") & F.col("sensor_id").isNull()
    return rows.select(*[F.when(fill, F.col("csv_sensor_id")).otherwise(F.col(c)).alias(c)
                         if c == "sensor_id" else F.col(c) for c in events.columns])


def fresh_ids(number: F.Column, existing: DataFrame, id_col: str = "id") -> F.Column:
    """New ids above every stored id: the stored maximum plus ``number``.

    ``number`` is positive and unique among the new rows, and so are the ids.
    """
    top = existing.agg(F.max(id_col).alias("m")).first()["m"] or 0
    return F.lit(int(top)) + number


def register_sensors(lifts: DataFrame, sensors: DataFrame, now) -> DataFrame:
    """Add a ``CSV <name>`` csv_import sensor per lift unless one of that name exists."""
    from liftpulse.functions import ts
    wanted = lifts.select(F.col("id").alias("elevator_id"),
                          F.concat(F.lit("CSV "), F.col("name")).alias("name"),
                          F.col("name").alias("lift_name"))
    missing = wanted.join(sensors.select("elevator_id", "name"), ["elevator_id", "name"],
                          "left_anti")
    meta = F.to_json(F.struct(F.concat(F.col("lift_name"), F.lit(".csv")).alias("filename"),
                              F.lit("semicolon-separated").alias("format")))
    new_rows = missing.select(
        fresh_ids(F.col("elevator_id"), sensors).alias("id"),
        "elevator_id", F.lit("csv_import").alias("type"), "name",
        F.lit(None).cast("string").alias("endpoint"), meta.alias("meta"),
        F.lit(True).alias("active"), ts(now).alias("registered_at"))
    return sensors.unionByName(new_rows)


def backfill_asset_meta(lifts: DataFrame,
                        rules: Sequence[tuple[str, str]] = (
                            ("Campus", '{"building":"Campus","source":"template"}'),
                            ("Halle", '{"building":"Halle","source":"template"}'))) -> DataFrame:
    """Where ``meta`` is the empty JSON object, set the first matching template."""
    empty = F.to_json(F.from_json(F.col("meta"), "map<string,string>")) == F.lit("{}")
    chosen = F.lit(None).cast("string")
    for needle, template in reversed(rules):
        chosen = F.when(F.col("name").contains(needle), F.lit(template)).otherwise(chosen)
    new_meta = F.when(empty & chosen.isNotNull(), chosen).otherwise(F.col("meta"))
    return lifts.select(*[new_meta.alias("meta") if c == "meta" else F.col(c)
                          for c in lifts.columns])


def repair_assets(lifts: DataFrame, seed: DataFrame) -> DataFrame:
    """Remove names with ``?`` (broken encoding), then add seed lifts missing by name."""
    kept = lifts.where(~F.col("name").contains("?"))
    missing = seed.join(kept.select("name"), "name", "left_anti")
    fresh = missing.select(
        fresh_ids(F.row_number().over(Window.orderBy("name")).cast("long"), lifts).alias("id"),
        "name", "location", F.col("max_floor").cast("int"), "meta")
    return kept.unionByName(fresh.select(*kept.columns))


def sensors_of_kept_lifts(sensors: DataFrame, lifts: DataFrame) -> DataFrame:
    """Sensors whose lift survived a repair (sensors of deleted lifts go)."""
    return sensors.join(lifts.select(F.col("id").alias("elevator_id")), "elevator_id", "left_semi")
