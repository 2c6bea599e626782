"""Controller feeds: overview, events, doors, counters and durations.

Each landed payload row carries the feed name, the lift name, the poll time
(``received_at``) and a JSON body.  Bodies are parsed once with ``from_json``
against declared schemas, exploded with their list position, and resolved to
the lift id by exact name.  Polls re-read overlapping periods, so the keyed
feeds are de-duplicated by natural key with the earliest poll winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftpulse.functions import join_dimension
from liftpulse.operators.tables import dedup_first_wins

OVERVIEW_SCHEMA = T.StructType([
    T.StructField("availability", T.StructType([
        T.StructField("percentage", T.DoubleType()),
        T.StructField("availabilityLevel", T.StringType()),
    ])),
    T.StructField("condition", T.StringType()),
    T.StructField("running", T.StructType([T.StructField("operatingCategory", T.StringType())])),
    T.StructField("connection", T.StructType([T.StructField("online", T.BooleanType())])),
])

EVENT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("floor", T.ShortType()),
    T.StructField("posMM", T.IntegerType()),
    T.StructField("e4Id", T.StringType()),
    T.StructField("fstId", T.VariantType()),
    T.StructField("details", T.StringType()),
]))

_PERIOD = T.StructType([
    T.StructField("door", T.StringType()),
    T.StructField("avg", T.StructType([
        T.StructField("openingTime", T.IntegerType()),
        T.StructField("closingTime", T.IntegerType()),
    ])),
    T.StructField("count", T.StructType([
        T.StructField("reversing", T.IntegerType()),
        T.StructField("cycles", T.IntegerType()),
    ])),
    T.StructField("photocell", T.StructType([
        T.StructField("activations", T.IntegerType()),
        T.StructField("timeSpent", T.IntegerType()),
    ])),
])

DOOR_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("floor", T.ShortType()),
    T.StructField("doorsPeriods", T.MapType(T.StringType(), _PERIOD)),
]))

COUNT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("count", T.StructType([
        T.StructField("carCalls", T.IntegerType()),
        T.StructField("landingCalls", T.IntegerType()),
        T.StructField("standardDrives", T.IntegerType()),
        T.StructField("parkDrives", T.IntegerType()),
        T.StructField("motorStartUpwards", T.IntegerType()),
        T.StructField("motorStartDownwards", T.IntegerType()),
    ])),
    T.StructField("totalDistanceDriven", T.LongType()),
    T.StructField("avg", T.StructType([
        T.StructField("carCallsLeavingMain", T.DoubleType()),
        T.StructField("carLoading", T.DoubleType()),
    ])),
]))

TIME_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("time", T.StructType([
        T.StructField("drive", T.LongType()),
        T.StructField("idle", T.LongType()),
        T.StructField("driveUp", T.LongType()),
        T.StructField("driveDown", T.LongType()),
        T.StructField("loading", T.LongType()),
        T.StructField("lightOff", T.LongType()),
        T.StructField("esmSleep", T.LongType()),
    ])),
]))


def iso_time(text) -> F.Column:
    """An ISO-8601 text to a UTC timestamp; one without a date or unparseable gives NULL."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(t))


def known_feed(payloads: DataFrame, lifts: DataFrame, feed: str) -> DataFrame:
    """Payloads of one feed whose lift name matches a stored lift exactly."""
    rows = payloads.where(F.col("feed") == feed)
    names = lifts.select(F.col("name").alias("elevator_name"), F.col("id").alias("elevator_id"))
    return join_dimension(rows, names, "elevator_name")


def _exploded(rows: DataFrame, schema: T.DataType) -> DataFrame:
    """One row per list element, with its position in the body.

    A list with a stray element doesn't parse as a whole; its objects are then
    read one by one.
    """
    single = F.transform(F.from_json("body", "array<variant>"), lambda v: F.when(
        F.schema_of_variant(v).startswith("OBJECT"), F.from_json(v.cast("string"), schema.elementType)))
    parsed = rows.select("elevator_id", "received_at",
                         F.coalesce(F.from_json("body", schema), single).alias("items"))
    return parsed.select("elevator_id", "received_at",
                         F.posexplode("items").alias("pos", "item")).where("item is not null")


# --- overview -> availability snapshots --------------------------------------

def flatten_availability(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    """One availability snapshot per overview payload whose body is an object."""
    rows = known_feed(payloads, lifts, "overview")
    rows = rows.where(F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT"))
    o = F.from_json("body", OVERVIEW_SCHEMA)
    return rows.select(
        F.col("received_at").alias("time"), "elevator_id",
        o["availability"]["percentage"].alias("availability_pct"),
        o["availability"]["availabilityLevel"].alias("availability_level"),
        o["condition"].alias("condition"),
        o["running"]["operatingCategory"].alias("operating_category"),
        o["connection"]["online"].alias("online"))


# --- events -> error/event table -----------------------------------------------

def _truthy(value) -> F.Column:
    """Python truthiness of a JSON value held as a variant.

    Strings are true when non-empty, numbers when non-zero, booleans as they
    are; null and absent values are false.
    """
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    text = value.cast("string")
    return (F.when(kind == "STRING", text != "")
            .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"),
                  ~text.isin("{}", "[]"))
            .when(number.isNotNull(), number != 0)
            .otherwise(F.lit(False)))


def parse_errors(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    """Controller events with a parseable date, before de-duplication."""
    items = _exploded(known_feed(payloads, lifts, "events"), EVENT_SCHEMA)
    e = F.col("item")
    out = items.select(
        iso_time(e["date"]).alias("time"), "elevator_id",
        e["id"].alias("api_event_id"),
        F.when(_truthy(e["fstId"]), F.lit("ERROR")).otherwise(F.lit("EVENT")).alias("event_type"),
        e["category"].alias("category"),
        e["floor"].alias("floor"),
        e["posMM"].alias("pos_mm"),
        e["e4Id"].alias("e4_id"),
        e["fstId"].cast("string").alias("fst_id"),
        F.coalesce(e["details"], F.lit("{}")).alias("details"),
        "received_at", "pos")
    return out.where(F.col("time").isNotNull())


ERROR_COLUMNS = ["time", "elevator_id", "api_event_id", "event_type", "category", "floor",
                 "pos_mm", "e4_id", "fst_id", "details"]
ERROR_KEYS = ["time", "elevator_id", "api_event_id"]


def flatten_errors(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    """The error/event table: first poll wins per (time, lift, api_event_id).

    Events without an id never conflict, so every copy of them stays.
    """
    rows = parse_errors(payloads, lifts)
    deduped = dedup_first_wins(rows, ERROR_KEYS, [F.col("received_at"), F.col("pos")],
                               nullable_keys=["api_event_id"])
    return deduped.select(*ERROR_COLUMNS)


# --- doors -----------------------------------------------------------------------

DOOR_COLUMNS = ["time", "elevator_id", "floor", "door", "avg_opening_ms", "avg_closing_ms",
                "reversing_count", "cycles_count", "photocell_activations", "photocell_time_ms"]
DOOR_KEYS = ["time", "elevator_id", "door"]


def parse_doors(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    items = _exploded(known_feed(payloads, lifts, "doors"), DOOR_SCHEMA)
    periods = items.select(
        "elevator_id", "received_at", "pos",
        iso_time(F.col("item")["timestamp"]).alias("time"),
        F.col("item")["floor"].alias("floor"),
        F.explode(F.col("item")["doorsPeriods"]).alias("door_key", "p"))
    p = F.col("p")
    return periods.where(F.col("time").isNotNull()).select(
        "time", "elevator_id", "floor",
        F.coalesce(p["door"], F.col("door_key")).alias("door"),
        p["avg"]["openingTime"].alias("avg_opening_ms"),
        p["avg"]["closingTime"].alias("avg_closing_ms"),
        p["count"]["reversing"].alias("reversing_count"),
        p["count"]["cycles"].alias("cycles_count"),
        p["photocell"]["activations"].alias("photocell_activations"),
        p["photocell"]["timeSpent"].alias("photocell_time_ms"),
        "received_at", "pos")


def flatten_doors(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    """Door statistics: one row per (time, lift, door), earliest poll then record wins."""
    rows = parse_doors(payloads, lifts)
    return (dedup_first_wins(rows, DOOR_KEYS, [F.col("received_at"), F.col("pos")])
            .select(*DOOR_COLUMNS))


# --- counters and durations ----------------------------------------------------------

COUNT_COLUMNS = ["time", "elevator_id", "car_calls", "landing_calls", "standard_drives",
                 "park_drives", "motor_start_up", "motor_start_down", "total_distance_mm",
                 "avg_car_calls_main", "avg_car_loading"]
TIME_COLUMNS = ["time", "elevator_id", "drive_ms", "idle_ms", "drive_up_ms", "drive_down_ms",
                "loading_ms", "light_off_ms", "esm_sleep_ms"]
PERIOD_KEYS = ["time", "elevator_id"]


def parse_count_stats(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    items = _exploded(known_feed(payloads, lifts, "counts"), COUNT_SCHEMA)
    r = F.col("item")
    c = r["count"]
    return items.select(
        iso_time(r["timestamp"]).alias("time"), "elevator_id",
        c["carCalls"].alias("car_calls"), c["landingCalls"].alias("landing_calls"),
        c["standardDrives"].alias("standard_drives"), c["parkDrives"].alias("park_drives"),
        c["motorStartUpwards"].alias("motor_start_up"),
        c["motorStartDownwards"].alias("motor_start_down"),
        r["totalDistanceDriven"].alias("total_distance_mm"),
        r["avg"]["carCallsLeavingMain"].alias("avg_car_calls_main"),
        r["avg"]["carLoading"].alias("avg_car_loading"),
        "received_at", "pos").where(F.col("time").isNotNull())


def flatten_count_stats(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    """Hourly counters: one row per (time, lift), earliest poll wins."""
    rows = parse_count_stats(payloads, lifts)
    return (dedup_first_wins(rows, PERIOD_KEYS, [F.col("received_at"), F.col("pos")])
            .select(*COUNT_COLUMNS))


def parse_time_stats(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    items = _exploded(known_feed(payloads, lifts, "times"), TIME_SCHEMA)
    r = F.col("item")
    t = r["time"]
    return items.select(
        iso_time(r["timestamp"]).alias("time"), "elevator_id",
        t["drive"].alias("drive_ms"), t["idle"].alias("idle_ms"),
        t["driveUp"].alias("drive_up_ms"), t["driveDown"].alias("drive_down_ms"),
        t["loading"].alias("loading_ms"), t["lightOff"].alias("light_off_ms"),
        t["esmSleep"].alias("esm_sleep_ms"),
        "received_at", "pos").where(F.col("time").isNotNull())


def flatten_time_stats(payloads: DataFrame, lifts: DataFrame) -> DataFrame:
    """Hourly durations in ms: one row per (time, lift), earliest poll wins."""
    rows = parse_time_stats(payloads, lifts)
    return (dedup_first_wins(rows, PERIOD_KEYS, [F.col("received_at"), F.col("pos")])
            .select(*TIME_COLUMNS))
