"""File import, live-poll mapping, data-quality and master-data jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_table
from liftpulse.functions import join_dimension, ts
from liftpulse.operators import quality, tables, usage
from liftpulse.plans.defaults import NOW
from liftpulse.sources import floor_files, floor_polls

EVENT_COLUMNS = ["time", "elevator_id", "floor", "source", "sensor_id", "attributes",
                 "quality_flag"]
EVENT_KEYS = ["time", "elevator_id"]


# --- floor CSV import ----------------------------------------------------------------

def _lift_dim(lifts: DataFrame) -> DataFrame:
    return lifts.select(F.col("name").alias("lift_name"), F.col("id").alias("elevator_id"),
                        "max_floor")


def csv_candidates(lines: DataFrame, lifts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Cleaned, de-duplicated lines of known lifts as new floor-event rows.

    Carries ``file_path`` and ``line_no`` for the first-write-wins order and
    ``quarantine`` for floors above the stored range.
    """
    cleaned = floor_files.clean_lines(floor_files.parse_lines(lines))
    known = join_dimension(cleaned, _lift_dim(lifts), "lift_name")
    known = join_dimension(known, quality.csv_sensor_of_lift(sensors), "elevator_id", "left")
    return known.select(
        "time", "elevator_id",
        F.col("floor_value").try_cast("smallint").alias("floor"),
        F.lit("csv").alias("source"),
        F.col("csv_sensor_id").alias("sensor_id"),
        F.lit("{}").alias("attributes"),
        quality.flag_quality(F.col("floor_value"), F.col("max_floor")).alias("quality_flag"),
        "file_path", "line_no", "quarantine")


def import_floor_csv(events: DataFrame, lines: DataFrame, lifts: DataFrame,
                     sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored table after the import, quarantined rows).

    New rows whose (time, lift) is already stored are not inserted; among new
    rows sharing a key the lowest file path, then line number, wins.
    """
    cand = csv_candidates(lines, lifts, sensors)
    quarantined = cand.where(F.col("quarantine"))
    batch = cand.where(~F.col("quarantine"))
    stored = tables.insert_into(events.select(*EVENT_COLUMNS), batch, EVENT_KEYS,
                                [F.col("file_path"), F.col("line_no")], time_col="time")
    return stored, quarantined


def floor_csv_import(spark: SparkSession, root: str) -> DataFrame:
    """The stored floor history after importing the landed CSV files."""
    stored, _ = import_floor_csv(read_table(spark, root, "lift_events"),
                                 read_table(spark, root, "floor_csv_lines"),
                                 read_table(spark, root, "lifts"),
                                 read_table(spark, root, "lift_sensors"))
    return stored


def import_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines discarded, duplicated, quarantined, offered, suspect."""
    lines = read_table(spark, root, "floor_csv_lines")
    lifts = read_table(spark, root, "lifts")
    parsed = floor_files.parse_lines(lines)
    files = (lines.groupBy("file_path").agg(F.count_if(F.col("line_no") != 1).alias("data_lines"))
             .withColumn("lift_name", floor_files.lift_name_of(F.col("file_path"))))
    bad = parsed.groupBy("file_path").agg(F.count_if(F.col("status") == "bad").alias("discarded"))
    per_line = files.join(bad, "file_path", "left").fillna(0, "discarded")
    cleaned = floor_files.clean_lines(parsed)
    cleaned = join_dimension(cleaned, _lift_dim(lifts).select("lift_name", "max_floor"),
                             "lift_name", "left")
    offered = ~F.col("quarantine")
    per_kept = cleaned.groupBy("file_path").agg(
        F.sum(F.col("copies") - 1).alias("duplicates"),
        F.count_if(F.col("quarantine")).alias("quarantined"),
        F.count_if(offered & (F.col("floor_value") > F.col("max_floor"))).alias("suspect_n"),
        F.min(F.when(offered, F.col("time"))).alias("first_time"),
        F.max(F.when(offered, F.col("time"))).alias("last_time"))
    known = lifts.select(F.col("name").alias("lift_name"), F.lit(True).alias("lift_known"))
    rep = join_dimension(per_line.join(per_kept, "file_path", "left"), known, "lift_name", "left")
    dup = F.coalesce(F.col("duplicates"), F.lit(0)).cast("long")
    quar = F.coalesce(F.col("quarantined"), F.lit(0)).cast("long")
    is_known = F.coalesce(F.col("lift_known"), F.lit(False))
    return rep.select(
        "file_path", is_known.alias("lift_known"), "data_lines", "discarded",
        dup.alias("duplicates"), quar.alias("quarantined"),
        (F.col("data_lines") - F.col("discarded") - dup - quar).alias("offered"),
        F.when(is_known, F.coalesce(F.col("suspect_n"), F.lit(0))).cast("long").alias("suspect"),
        "first_time", "last_time")


def _offered_lines(spark: SparkSession, root: str) -> DataFrame:
    return csv_candidates(*(read_table(spark, root, t) for t in ("floor_csv_lines", "lifts", "lift_sensors"))
                          ).where(~F.col("quarantine"))


def import_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that the import drops although they report another floor than the row kept."""
    tried = tables.insert_outcomes(read_table(spark, root, "lift_events"), _offered_lines(spark, root), EVENT_KEYS,
                                   [F.col("file_path"), F.col("line_no")], "floor")
    return tried.where(F.col("floor") != F.col("kept")).select(
        "file_path", "line_no", "time", "elevator_id", F.col("floor").alias("line_floor"),
        F.col("kept").alias("kept_floor"), "stored_before")


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days missing from each lift's floor history, with the landed lines that could fill them."""
    lifts = usage.lift_names(read_table(spark, root, "lifts"))
    gaps = join_dimension(usage.missing_days(read_table(spark, root, "lift_events")), lifts, "elevator_id")
    return usage.rows_in_gaps(gaps, _offered_lines(spark, root).select("elevator_id", "time")).select(
        "elevator_id", "elevator_name", "gap_start", "gap_end", "missing_days", F.col("found").alias("csv_lines"))


# --- live floor polls --------------------------------------------------------------------

def map_polls(polls: DataFrame, sources: DataFrame, lifts: DataFrame
              ) -> tuple[DataFrame, DataFrame]:
    """(accepted elements of known lifts with ``elevator_id``, elements of unknown lifts)."""
    elems = floor_polls.poll_elements(polls, sources)
    names = lifts.select(F.col("name").alias("elevator_name"), F.col("id").alias("elevator_id"))
    known = join_dimension(elems, names, "elevator_name")
    unknown = join_dimension(elems, names.select("elevator_name"), "elevator_name", "left_anti")
    return known, unknown


def poll_rows(known: DataFrame) -> DataFrame:
    """Accepted known elements as new floor-event rows (before key conflicts)."""
    return known.select(
        F.col("received_at").alias("time"), "elevator_id",
        F.col("floor").try_cast("smallint").alias("floor"),
        F.lit("api").alias("source"), F.lit(None).cast("long").alias("sensor_id"),
        F.lit("{}").alias("attributes"), F.lit(0).cast("smallint").alias("quality_flag"),
        F.col("floor").alias("floor_value"), "received_at", F.col("source").alias("poll_source"),
        "pos")


def ingest_polls(events: DataFrame, polls: DataFrame, sources: DataFrame,
                 lifts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stored table after the run, dead letters, quarantined rows)."""
    known, unknown = map_polls(polls, sources, lifts)
    rows = poll_rows(known)
    in_range = (F.col("floor_value") >= 0) & (F.col("floor_value") <= 100)
    stored = tables.insert_into(events.select(*EVENT_COLUMNS), rows.where(in_range), EVENT_KEYS,
                                [F.col("received_at"), F.col("poll_source"), F.col("pos")],
                                time_col="time")
    return stored, quality.dead_letters(unknown), rows.where(~in_range)


def unknown_lift_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter rows for poll elements naming a lift the fleet does not know."""
    _, unknown = map_polls(read_table(spark, root, "floor_polls"),
                           read_table(spark, root, "poll_sources"),
                           read_table(spark, root, "lifts"))
    return quality.dead_letters(unknown)


def dead_letter_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open entries of the dead-letter queue after live floor ingest."""
    return quality.dlq_backlog(unknown_lift_dead_letters(spark, root))


# --- quality and master data ----------------------------------------------------------------

def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Each stored floor event and schema rule it breaks."""
    return quality.constraint_violations(read_table(spark, root, "lift_events"),
                                         read_table(spark, root, "lifts"),
                                         read_table(spark, root, "lift_sensors"))


def floor_corrections_apply(spark: SparkSession, root: str) -> DataFrame:
    """The stored floor history with the latest manual correction per event applied."""
    return quality.apply_corrections(read_table(spark, root, "lift_events"),
                                     read_table(spark, root, "floor_corrections"))


SEED_LIFTS = [
    ("Hauptaufzug Atrium Nord", "Turm", 12, "{}"),
    ("Aufzug Werkstatt Ost", "Werk", 4, "{}"),
]


def lift_repair(spark: SparkSession, root: str, seed=None) -> DataFrame:
    """Lifts without broken-encoding names, plus seed lifts missing by name."""
    seed_df = spark.createDataFrame(seed or SEED_LIFTS,
                                    "name string, location string, max_floor int, meta string")
    return quality.repair_assets(read_table(spark, root, "lifts"), seed_df)


def lift_meta_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Lifts with empty metadata filled from name-pattern templates."""
    return quality.backfill_asset_meta(read_table(spark, root, "lifts"))


def csv_sensor_registration(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """The sensor table after registering one CSV-import sensor per lift."""
    return quality.register_sensors(read_table(spark, root, "lifts"),
                                    read_table(spark, root, "lift_sensors"), now)


def csv_sensor_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stored CSV events without a sensor attached to their lift's CSV sensor."""
    return quality.backfill_sensor_ids(read_table(spark, root, "lift_events"),
                                       read_table(spark, root, "lift_sensors"))


# --- lookups ------------------------------------------------------------------------------

def lifts_in_bbox(spark: SparkSession, root: str, lat=(50.0, 52.0), lon=(8.0, 10.0)) -> DataFrame:
    """Lifts whose metadata coordinates fall inside the box (bounds inclusive)."""
    lifts = read_table(spark, root, "lifts")
    m = F.from_json("meta", "map<string,string>")
    la = F.try_element_at(m, F.lit("lat")).try_cast("double")
    lo = F.try_element_at(m, F.lit("lon")).try_cast("double")
    rows = lifts.select("name", F.try_element_at(m, F.lit("building")).alias("building"),
                        la.alias("lat"), lo.alias("lon"))
    return rows.where(F.col("lat").between(*lat) & F.col("lon").between(*lon))


def suspect_csv_events(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest suspect floor events recorded by CSV-import sensors."""
    events = read_table(spark, root, "lift_events").where(F.col("quality_flag") == 2)
    csv_ids = (read_table(spark, root, "lift_sensors").where(F.col("type") == "csv_import")
               .select(F.col("id").alias("sensor_id")))
    rows = join_dimension(events, csv_ids, "sensor_id", "left_semi")
    return (rows.orderBy(F.col("time").desc(), F.col("elevator_id").asc()).limit(n)
            .select("time", "elevator_id", "floor", "sensor_id"))


def events_with_attributes(spark: SparkSession, root: str, now=NOW,
                           pairs: dict[str, str] | None = None,
                           window=dt.timedelta(hours=1)) -> DataFrame:
    """Events of the last hour whose JSON attributes hold the given pairs."""
    pairs = pairs or {"direction": "up"}
    events = read_table(spark, root, "lift_events").where(
        (F.col("time") > ts(now - window)) & (F.col("time") <= ts(now)))
    attrs = F.from_json("attributes", "map<string,variant>")
    cond = F.lit(True)
    projected = []
    for k, v in pairs.items():
        val = F.try_element_at(attrs, F.lit(k))
        text = F.when(F.schema_of_variant(val) == "STRING", val.cast("string"))
        cond = cond & (text == F.lit(v))
        projected.append(text.alias(k))
    return events.where(cond).select("time", "elevator_id", "floor", *projected)


# --- operations ------------------------------------------------------------------------------

LATENCY_BUCKETS = (("le_0_1", 0.1), ("le_0_5", 0.5), ("le_1", 1.0), ("le_2_5", 2.5),
                   ("le_5", 5.0), ("le_10", 10.0), ("le_30", 30.0))
POLL_ERRORS = ("circuit_open", "permanent_http", "retry_exhausted", "http_error", "unexpected")


def poll_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per source and job: polls, errors by type, last success, latency buckets."""
    log = read_table(spark, root, "poll_log")
    err, dur = F.col("error_type"), F.col("duration_s")
    aggs = [F.count_if(err.isNull() | (err != "circuit_open")).alias("polls")]
    aggs += [F.count_if(err == e).alias(e) for e in POLL_ERRORS]
    aggs += [F.max(F.when(err.isNull(), F.col("time"))).alias("last_success")]
    aggs += [F.count_if(dur.isNotNull() & (dur <= b)).alias(name) for name, b in LATENCY_BUCKETS]
    return log.groupBy("source", "job_type").agg(*aggs)


def chunk_retention(spark: SparkSession, root: str,
                    now=dt.datetime(2027, 1, 15, tzinfo=dt.timezone.utc), years: int = 1
                    ) -> DataFrame:
    """Stored floor events that survive retention of whole 7-day chunks."""
    def keep(t: dt.datetime) -> dt.datetime:
        return t.replace(year=t.year - years)
    return tables.apply_retention(read_table(spark, root, "lift_events"), now, keep)


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

CSV_SENSOR_BACKFILL_SQL = """
WITH s AS (SELECT elevator_id, min(id) AS sid FROM lift_sensors WHERE type = 'csv_import'
           GROUP BY 1)
SELECT e.time AT TIME ZONE 'UTC' AS time, e.elevator_id, e.floor, e.source,
       CASE WHEN e.source = 'csv' AND e.sensor_id IS NULL THEN s.sid ELSE e.sensor_id END
         AS sensor_id,
       e.attributes, e.quality_flag
FROM lift_events e LEFT JOIN s ON s.elevator_id = e.elevator_id
"""

FLOOR_CORRECTIONS_APPLY_SQL = """
WITH c AS (
  SELECT original_time, elevator_id, new_floor,
         row_number() OVER (PARTITION BY original_time, elevator_id
                            ORDER BY corrected_at DESC, id DESC) AS rk
  FROM floor_corrections)
SELECT e.time AT TIME ZONE 'UTC' AS time, e.elevator_id,
       coalesce(c.new_floor, e.floor) AS floor, e.source, e.sensor_id, e.attributes,
       CASE WHEN c.new_floor IS NOT NULL THEN 1 ELSE e.quality_flag END AS quality_flag
FROM lift_events e
LEFT JOIN c ON c.rk = 1 AND c.original_time = e.time AND c.elevator_id = e.elevator_id
"""

CONSTRAINT_CHECK_SQL = """
WITH r AS (
  SELECT e.time AT TIME ZONE 'UTC' AS time, e.elevator_id,
         [CASE WHEN e.time IS NULL OR e.elevator_id IS NULL OR e.floor IS NULL
                 OR e.source IS NULL OR e.attributes IS NULL OR e.quality_flag IS NULL
               THEN 'required' END,
          CASE WHEN e.floor < 0 OR e.floor > 100 THEN 'floor_range' END,
          CASE WHEN e.quality_flag < 0 OR e.quality_flag > 3 THEN 'flag_range' END,
          CASE WHEN e.source NOT IN ('csv', 'api', 'manual', 'correction')
               THEN 'source_value' END,
          CASE WHEN e.elevator_id IS NOT NULL AND l.id IS NULL THEN 'lift_ref' END,
          CASE WHEN e.sensor_id IS NOT NULL AND s.id IS NULL THEN 'sensor_ref' END] AS rules
  FROM lift_events e
  LEFT JOIN lifts l ON l.id = e.elevator_id
  LEFT JOIN lift_sensors s ON s.id = e.sensor_id)
SELECT time, elevator_id, rule FROM (SELECT time, elevator_id, unnest(rules) AS rule FROM r)
WHERE rule IS NOT NULL
"""

SUSPECT_CSV_EVENTS_SQL = """
SELECT e.time AT TIME ZONE 'UTC' AS time, e.elevator_id, e.floor, e.sensor_id
FROM lift_events e
WHERE e.quality_flag = 2
  AND e.sensor_id IN (SELECT id FROM lift_sensors WHERE type = 'csv_import')
ORDER BY e.time DESC, e.elevator_id ASC
LIMIT 100
"""

POLL_METRICS_SQL = """
SELECT source, job_type,
       count(*) FILTER (WHERE error_type IS NULL OR error_type <> 'circuit_open') AS polls,
       count(*) FILTER (WHERE error_type = 'circuit_open') AS circuit_open,
       count(*) FILTER (WHERE error_type = 'permanent_http') AS permanent_http,
       count(*) FILTER (WHERE error_type = 'retry_exhausted') AS retry_exhausted,
       count(*) FILTER (WHERE error_type = 'http_error') AS http_error,
       count(*) FILTER (WHERE error_type = 'unexpected') AS unexpected,
       max(time AT TIME ZONE 'UTC') FILTER (WHERE error_type IS NULL) AS last_success,
       count(*) FILTER (WHERE duration_s <= 0.1) AS le_0_1,
       count(*) FILTER (WHERE duration_s <= 0.5) AS le_0_5,
       count(*) FILTER (WHERE duration_s <= 1) AS le_1,
       count(*) FILTER (WHERE duration_s <= 2.5) AS le_2_5,
       count(*) FILTER (WHERE duration_s <= 5) AS le_5,
       count(*) FILTER (WHERE duration_s <= 10) AS le_10,
       count(*) FILTER (WHERE duration_s <= 30) AS le_30
FROM poll_log GROUP BY 1, 2
"""

CHUNK_RETENTION_SQL = """
SELECT time AT TIME ZONE 'UTC' AS time, elevator_id, floor, source, sensor_id, attributes,
       quality_flag
FROM lift_events
WHERE to_timestamp((floor(epoch(time) / 604800) + 1) * 604800)
      > TIMESTAMPTZ '2026-01-15 00:00:00+00'
"""

LIFTS_IN_BBOX_SQL = """
SELECT name, json_extract_string(meta, '$.building') AS building,
       TRY_CAST(json_extract_string(meta, '$.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract_string(meta, '$.lon') AS DOUBLE) AS lon
FROM lifts
WHERE TRY_CAST(json_extract_string(meta, '$.lat') AS DOUBLE) BETWEEN 50.0 AND 52.0
  AND TRY_CAST(json_extract_string(meta, '$.lon') AS DOUBLE) BETWEEN 8.0 AND 10.0
"""

EVENTS_WITH_ATTRIBUTES_SQL = """
SELECT time AT TIME ZONE 'UTC' AS time, elevator_id, floor,
       json_extract_string(attributes, '$.direction') AS direction
FROM lift_events
WHERE time AT TIME ZONE 'UTC' > TIMESTAMP '2026-04-30 11:00:00'
  AND time AT TIME ZONE 'UTC' <= TIMESTAMP '2026-04-30 12:00:00'
  AND json_type(attributes, '$.direction') = 'VARCHAR'
  AND json_extract_string(attributes, '$.direction') = 'up'
"""

LIFT_META_BACKFILL_SQL = """
SELECT id, name, location, max_floor,
       CASE WHEN json_type(meta) = 'OBJECT' AND json_array_length(json_keys(meta)) = 0
            THEN CASE WHEN contains(name, 'Campus') THEN '{"building":"Campus","source":"template"}'
                      WHEN contains(name, 'Halle') THEN '{"building":"Halle","source":"template"}'
                      ELSE meta END
            ELSE meta END AS meta
FROM lifts
"""

_CSV_LINES = """
parsed AS (
  SELECT file_path, line_no,
         regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS lift_name,
         CASE WHEN strpos(line, ';') > 0
              THEN try_strptime(trim(substr(line, 1, strpos(line, ';') - 1)),
                                '%Y-%m-%d %H:%M:%S') END AS time,
         CASE WHEN strpos(line, ';') > 0
                   AND regexp_matches(trim(substr(line, strpos(line, ';') + 1)), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(substr(line, strpos(line, ';') + 1)) AS DECIMAL(38, 0))
              END AS floor_value
  FROM floor_csv_lines WHERE line_no <> 1),
ok AS (SELECT * FROM parsed
       WHERE time IS NOT NULL AND floor_value IS NOT NULL AND floor_value >= 0),
kept AS (
  SELECT file_path, lift_name, time, floor_value, min(line_no) AS line_no, count(*) AS copies
  FROM ok GROUP BY 1, 2, 3, 4)"""

IMPORT_REPORT_SQL = "WITH " + _CSV_LINES + """,
per_line AS (
  SELECT file_path, lift_name, count(*) AS data_lines,
         count(*) FILTER (WHERE time IS NULL OR floor_value IS NULL OR floor_value < 0)
           AS discarded
  FROM parsed GROUP BY 1, 2),
per_kept AS (
  SELECT k.file_path, sum(k.copies - 1) AS duplicates,
         count(*) FILTER (WHERE k.floor_value > 100) AS quarantined,
         count(*) FILTER (WHERE k.floor_value <= 100 AND k.floor_value > l.max_floor) AS suspect_n,
         min(k.time) FILTER (WHERE k.floor_value <= 100) AS first_time,
         max(k.time) FILTER (WHERE k.floor_value <= 100) AS last_time
  FROM kept k LEFT JOIN lifts l ON l.name = k.lift_name GROUP BY 1)
SELECT p.file_path, l.name IS NOT NULL AS lift_known, p.data_lines, p.discarded,
       coalesce(k.duplicates, 0) AS duplicates, coalesce(k.quarantined, 0) AS quarantined,
       p.data_lines - p.discarded - coalesce(k.duplicates, 0) - coalesce(k.quarantined, 0)
         AS offered,
       CASE WHEN l.name IS NOT NULL THEN coalesce(k.suspect_n, 0) END AS suspect,
       k.first_time, k.last_time
FROM per_line p LEFT JOIN per_kept k USING (file_path) LEFT JOIN lifts l ON l.name = p.lift_name
"""

FLOOR_CSV_IMPORT_SQL = "WITH " + _CSV_LINES + """,
sens AS (SELECT elevator_id, min(id) AS sid FROM lift_sensors WHERE type = 'csv_import'
         GROUP BY 1),
cand AS (
  SELECT k.time, l.id AS elevator_id, CAST(k.floor_value AS SMALLINT) AS floor, 'csv' AS source,
         s.sid AS sensor_id, '{}' AS attributes,
         CASE WHEN k.floor_value <= l.max_floor THEN 1 ELSE 2 END AS quality_flag,
         row_number() OVER (PARTITION BY k.time, l.id ORDER BY k.file_path, k.line_no) AS rk
  FROM kept k JOIN lifts l ON l.name = k.lift_name LEFT JOIN sens s ON s.elevator_id = l.id
  WHERE k.floor_value <= 100),
stored AS (
  SELECT time AT TIME ZONE 'UTC' AS time, elevator_id, floor, source, sensor_id, attributes,
         quality_flag FROM lift_events)
SELECT * FROM stored
UNION ALL
SELECT c.time, c.elevator_id, c.floor, c.source, c.sensor_id, c.attributes, c.quality_flag
FROM cand c
WHERE c.rk = 1 AND NOT EXISTS (SELECT 1 FROM stored s
                               WHERE s.time = c.time AND s.elevator_id = c.elevator_id)
"""

POLL_ELEMENTS_CTE = """
src AS (SELECT source, coalesce(name_path, 'name') AS np,
               coalesce(floor_path, 'currentFloor') AS fp, fixed_name FROM poll_sources),
pb AS (
  SELECT source, received_at,
         CASE WHEN json_type(body) = 'OBJECT' THEN '[' || body || ']' ELSE body END AS items
  FROM floor_polls),
pe AS (
  SELECT source, received_at, unnest(json_extract(items, '$[*]')) AS item,
         generate_subscripts(json_extract(items, '$[*]'), 1) AS pos
  FROM pb),
pf AS (
  SELECT pe.source, pe.received_at, pe.pos,
         coalesce(s.fixed_name, json_extract_string(pe.item, '$.' || coalesce(s.np, 'name')))
           AS elevator_name,
         json_type(pe.item, '$.' || coalesce(s.fp, 'currentFloor')) AS ft,
         json_extract_string(pe.item, '$.' || coalesce(s.fp, 'currentFloor')) AS fv
  FROM pe LEFT JOIN src s USING (source)
  WHERE json_type(pe.item) = 'OBJECT'),
accepted AS (
  SELECT source, received_at AT TIME ZONE 'UTC' AS received_at, pos, elevator_name, floor
  FROM (SELECT *, CASE
          WHEN ft IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(fv AS BIGINT)
          WHEN ft = 'DOUBLE' THEN CAST(trunc(TRY_CAST(fv AS DOUBLE)) AS BIGINT)
          WHEN ft = 'BOOLEAN' THEN CASE WHEN fv = 'true' THEN 1 ELSE 0 END
          WHEN ft = 'VARCHAR' AND regexp_matches(fv, '^\\s*[+-]?[0-9]+\\s*$')
            THEN TRY_CAST(trim(fv) AS BIGINT) END AS floor
        FROM pf)
  WHERE elevator_name IS NOT NULL AND floor IS NOT NULL)"""

DEAD_LETTER_BACKLOG_SQL = "WITH " + POLL_ELEMENTS_CTE + """
SELECT count(*) AS open_entries FROM accepted
WHERE elevator_name NOT IN (SELECT name FROM lifts)"""

_OFFERED = "WITH " + _CSV_LINES + """,
offered AS (
  SELECT k.file_path, k.line_no, k.time, l.id AS elevator_id, CAST(k.floor_value AS SMALLINT) AS floor
  FROM kept k JOIN lifts l ON l.name = k.lift_name WHERE k.floor_value <= 100)"""

IMPORT_CONFLICTS_SQL = _OFFERED + """
SELECT o.file_path, o.line_no, o.time, o.elevator_id, o.floor AS line_floor,
       coalesce(e.floor, w.floor) AS kept_floor, e.floor IS NOT NULL AS stored_before
FROM offered o
JOIN (SELECT time, elevator_id, arg_min(floor, (file_path, line_no)) AS floor FROM offered GROUP BY 1, 2) w
  USING (time, elevator_id)
LEFT JOIN lift_events e ON e.time AT TIME ZONE 'UTC' = o.time AND e.elevator_id = o.elevator_id
WHERE o.floor <> coalesce(e.floor, w.floor)
"""

HISTORY_GAPS_SQL = _OFFERED + """,
days AS (SELECT DISTINCT elevator_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM lift_events),
gaps AS (
  SELECT elevator_id, day AS gap_end, lag(day) OVER (PARTITION BY elevator_id ORDER BY day) AS gap_start FROM days)
SELECT g.elevator_id, l.name AS elevator_name, g.gap_start + 1 AS gap_start, g.gap_end - 1 AS gap_end,
       g.gap_end - g.gap_start - 1 AS missing_days,
       (SELECT count(*) FROM offered o WHERE o.elevator_id = g.elevator_id
          AND CAST(o.time AS DATE) > g.gap_start AND CAST(o.time AS DATE) < g.gap_end) AS csv_lines
FROM gaps g JOIN lifts l ON l.id = g.elevator_id WHERE g.gap_end - g.gap_start > 1
"""
