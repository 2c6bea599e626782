"""Streaming jobs: live floor polls, controller feeds, last known floor, alerts."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftpulse.catalog import read_stream, read_table
from liftpulse.operators import alerts, quality, tables
from liftpulse.plans import maintenance
from liftpulse.plans.defaults import RANGE_END, RANGE_START
from liftpulse.session import materialize, work_path
from liftpulse.functions import join_dimension
from liftpulse.sources import controller, floor_polls


def _slice_writer(base: str, build):
    """A ``foreachBatch`` function writing ``build(batch)`` outputs as batch slices.

    ``build`` returns ``{name: DataFrame}``; each output goes to
    ``<base>/<name>/batch=<id>`` with overwrite, so a replayed batch id
    replaces its own slice instead of appending twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in build(batch).items():
            df.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
    return write


def run_to_end(stream: DataFrame, base: str, build, max_batches: int | None = None) -> None:
    """Process everything available now (resuming from the checkpoint) and stop."""
    writer = (stream.writeStream.foreachBatch(_slice_writer(base, build))
              .option("checkpointLocation", f"{base}/_checkpoint"))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_slices(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """All batch slices of one output (empty with ``schema`` when none exist)."""
    path = f"{base}/{name}"
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    names = schema.fieldNames() if hasattr(schema, "fieldNames") else [
        f.strip().split(" ")[0] for f in schema.split(",")]
    return df.select(*names)


# --- live floor polls ----------------------------------------------------------------------

ELEMENT_SCHEMA = ("source string, received_at timestamp, pos int, elevator_name string, "
                  "floor bigint, elevator_id bigint")


def floor_poll_stream(spark: SparkSession, root: str, base: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Parse each micro-batch of polls once into accepted elements.

    Each element keeps its lift id (NULL for a lift the fleet does not know);
    candidate rows, quarantine and dead letters are all derived from this one
    slice, so a body is parsed a single time.
    """
    sources = read_table(spark, root, "poll_sources")
    lifts = read_table(spark, root, "lifts")
    names = lifts.select(F.col("name").alias("elevator_name"), F.col("id").alias("elevator_id"))

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        elems = floor_polls.poll_elements(batch, sources)
        return {"elements": join_dimension(elems, names, "elevator_name", "left")}

    run_to_end(read_stream(spark, root, "floor_polls", max_files_per_trigger), base, build)


def poll_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Candidates, quarantined rows and dead letters of all processed polls."""
    elems = read_slices(spark, base, "elements", ELEMENT_SCHEMA)
    known = elems.where(F.col("elevator_id").isNotNull())
    rows = maintenance.poll_rows(known)
    ok = (F.col("floor_value") >= 0) & (F.col("floor_value") <= 100)
    return {"candidates": rows.where(ok).drop("floor_value"),
            "quarantine": rows.where(~ok),
            "dead_letters": quality.dead_letters(elems.where(F.col("elevator_id").isNull()))}


def floor_poll_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The stored floor history after streaming the live polls (restartable).

    Candidates of all batches meet the stored table in one first-write-wins
    insert (earliest poll, then lowest source), so the result does not depend
    on how the polls were cut into micro-batches.
    """
    base = base or work_path(spark, "floor_poll_ingest", unique=True)
    floor_poll_stream(spark, root, base)
    events = read_table(spark, root, "lift_events")
    cand = poll_outputs(spark, base)["candidates"]
    return tables.insert_into(events.select(*maintenance.EVENT_COLUMNS), cand,
                              maintenance.EVENT_KEYS,
                              [F.col("received_at"), F.col("poll_source"), F.col("pos")],
                              time_col="time")


# --- last known floor --------------------------------------------------------------------------

def last_known_floor(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Last floor per poll source and known lift, kept through outages.

    A streaming aggregation in update mode keeps, per (source, lift), the
    floor of the latest poll (the later element within a body); each batch's
    updated keys are written as a slice and the newest value per key wins on
    read.
    """
    base = base or work_path(spark, "last_known_floor", unique=True)
    sources = read_table(spark, root, "poll_sources")
    lifts = read_table(spark, root, "lifts")
    polls = read_stream(spark, root, "floor_polls")
    known, _ = maintenance.map_polls(polls, sources, lifts)
    valid = known.where((F.col("floor") >= 0) & (F.col("floor") <= 100))
    order = F.struct("received_at", "pos")
    state = (valid.groupBy("source", "elevator_name")
             .agg(F.max_by(F.col("floor"), order).alias("floor"),
                  F.max(order).alias("as_of")))
    (state.writeStream.outputMode("update")
     .foreachBatch(_slice_writer(base, lambda b: {"updates": b.select(
         "source", "elevator_name", F.col("floor").cast("smallint").alias("floor"),
         F.col("as_of.received_at").alias("as_of"), F.col("as_of.pos").alias("pos"))}))
     .option("checkpointLocation", f"{base}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    schema = "source string, elevator_name string, floor smallint, as_of timestamp, pos int"
    updates = read_slices(spark, base, "updates", schema)
    latest = tables.first_per_key(updates, ["source", "elevator_name"],
                                  [F.col("as_of").desc(), F.col("pos").desc()])
    return latest.select("source", "elevator_name", "floor", "as_of")


# --- controller feeds ------------------------------------------------------------------------------

FEEDS = {
    "overview": (controller.flatten_availability, None, None),
    "events": (controller.parse_errors, controller.ERROR_KEYS, controller.ERROR_COLUMNS),
    "doors": (controller.parse_doors, controller.DOOR_KEYS, controller.DOOR_COLUMNS),
    "counts": (controller.parse_count_stats, controller.PERIOD_KEYS, controller.COUNT_COLUMNS),
    "times": (controller.parse_time_stats, controller.PERIOD_KEYS, controller.TIME_COLUMNS),
}


def controller_stream(spark: SparkSession, root: str, feed: str, base: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One controller feed as a restartable stream, read back as its stored table.

    Keyed feeds keep every parsed candidate with its poll time; the stored
    table is the first write per key over all batches (NULL ids never
    conflict), which equals the batch ingest whatever the batch boundaries.
    """
    base = base or work_path(spark, f"controller_{feed}", unique=True)
    lifts = read_table(spark, root, "lifts")
    parse, keys, cols = FEEDS[feed]
    run_to_end(read_stream(spark, root, "controller_payloads", max_files_per_trigger), base,
               lambda b: {"rows": parse(b, lifts)})
    schema = parse(read_table(spark, root, "controller_payloads").limit(0), lifts).schema
    rows = read_slices(spark, base, "rows", schema)
    if keys is None:
        return rows
    nullable = ["api_event_id"] if feed == "events" else []
    return (tables.dedup_first_wins(rows, keys, [F.col("received_at"), F.col("pos")], nullable)
            .select(*cols))


# --- alerts ---------------------------------------------------------------------------------------

STATE_OUTPUT = ("rule string, tick timestamp, state string, previous_state string, "
                "breach_since timestamp, run long")
STATE_SCHEMA = "run long, run_start long, last_tick long, last_state string"


def _rule_state_machine(holds: dict[str, int]):
    """The per-rule state function of :func:`alert_state_stream`.

    State per rule: the evaluation run, the start of the current breaching
    run, the last tick seen and the last state.  Each yields its state and the
    previous one, so notifications are the rows where they differ.  A later
    evaluation run starts the rule afresh, since late input may have changed
    any tick.
    Silence on the telemetry feeds needs no timer here: every tick is
    evaluated from the grid, so a silent feed arrives as a breaching tick.
    """
    import pandas as pd

    def step(key, batches, state):
        rule = key[0]
        run, run_start, last_tick, last_state = (state.get if state.exists else (None, None, None, None))
        out = []
        for r in pd.concat(list(batches)).sort_values(["run", "tick"]).itertuples(index=False):
            t = int(pd.Timestamp(r.tick).value // 1000)
            if run is None or r.run > run:
                run, run_start, last_tick, last_state = int(r.run), None, None, None
            elif r.run < run or (last_tick is not None and t <= last_tick):
                continue
            if r.breach:
                run_start = t if run_start is None else run_start
                lasted = (t - run_start) // 1_000_000
                cur = "firing" if lasted >= holds[rule] else "pending"
            else:
                run_start, cur = None, "normal"
            out.append((rule, r.tick, cur, last_state,
                        None if run_start is None else pd.Timestamp(run_start * 1000), run))
            last_tick, last_state = t, cur
        state.update((run, run_start, last_tick, last_state))
        if out:
            yield pd.DataFrame(out, columns=["rule", "tick", "state", "previous_state",
                                             "breach_since", "run"])

    return step


def _state_stream(spark: SparkSession, evaluations_path: str,
                  holds: dict[str, dt.timedelta] | None, timeout: str) -> DataFrame:
    from liftpulse.session import ship_package
    holds = holds or {r: h for r, (h, _) in alerts.RULES.items()}
    hold_s = {r: int(h.total_seconds()) for r, h in holds.items()}
    ship_package(spark)
    evals = (spark.readStream.schema("rule string, tick timestamp, value double, breach boolean, run long")
             .option("maxFilesPerTrigger", 1).parquet(evaluations_path))
    return evals.groupBy("rule").applyInPandasWithState(
        _rule_state_machine(hold_s), STATE_OUTPUT,
        STATE_SCHEMA, "append", timeout)


def alert_state_stream(spark: SparkSession, evaluations_path: str, base: str,
                       holds: dict[str, dt.timedelta] | None = None) -> DataFrame:
    """Rule states from the evaluations available now, with state kept per rule.

    ``evaluations_path`` receives one file of ``rule, tick, value, breach, run``
    for each evaluation run; an ``applyInPandasWithState`` operator keyed by rule keeps
    each rule's breaching run across micro-batches (checkpointed, so a
    restart resumes it) and emits the state of every tick.
    """
    states = _state_stream(spark, evaluations_path, holds, "NoTimeout")
    run_to_end(states, base, lambda b: {"states": b})
    return _newest_run(read_slices(spark, base, "states", STATE_OUTPUT))


def _newest_run(states: DataFrame) -> DataFrame:
    """The state of each tick as its latest evaluation gave it."""
    value = F.struct("run", "state", "previous_state", "breach_since")
    return (states.groupBy("rule", "tick").agg(F.max_by(value, "run").alias("s"))
            .select("rule", "tick", "s.state", "s.previous_state", "s.breach_since"))


def alert_stream(spark: SparkSession, root: str, base: str | None = None, start=RANGE_START,
                 end=RANGE_END, days: int = 28) -> DataFrame:
    """The four alert rules evaluated on 10-minute ticks over the live feeds.

    The floor-event stream is reduced per micro-batch to 10-minute grid
    counts; controller events and availability come from their feed streams.
    Every tick of the range is evaluated from the summed grid, including
    ticks where a feed was silent, so ``no_data`` fires on silence.  The
    evaluations of each run are fed to the stateful rule stream
    (:func:`alert_state_stream`), whose output carries the state changes.
    """
    base = base or work_path(spark, "alert_stream", unique=True)
    lo = start - dt.timedelta(days=days + 1)

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        return {"grid": alerts.grid_counts(alerts._between(batch, lo, end))}

    run_to_end(read_stream(spark, root, "lift_events"), f"{base}/events", build)
    grid_schema = "g timestamp, c long, e long"
    ev = alerts.sum_grid(read_slices(spark, f"{base}/events", "grid", grid_schema))
    errors = controller_stream(spark, root, "events", f"{base}/errors")
    avail = controller_stream(spark, root, "overview", f"{base}/overview")
    _, er, av = alerts.grid_inputs(errors.limit(0), errors, avail, lo, end)
    evaluations = materialize(alerts.evaluate_grid(spark, ev, er, av, start, end, days=days))
    (evaluations.withColumn("run", F.lit(time.time_ns()))
     .coalesce(1).write.mode("append").parquet(f"{base}/evaluations"))
    states = alert_state_stream(spark, f"{base}/evaluations", f"{base}/states")
    return states.select("rule", "tick", "state")


def alert_stream_notifications(spark: SparkSession, root: str, base: str | None = None
                               ) -> DataFrame:
    """State changes of the streamed rules (the rows a notifier sends)."""
    base = base or work_path(spark, "alert_stream", unique=True)
    alert_stream(spark, root, base)
    states = _newest_run(read_slices(spark, f"{base}/states", "states", STATE_OUTPUT))
    return states.where(F.col("previous_state").isNull()
                        | (F.col("previous_state") != F.col("state")))


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

FLOOR_POLL_INGEST_SQL = "WITH " + maintenance.POLL_ELEMENTS_CTE + """,
cand AS (
  SELECT a.received_at AS time, l.id AS elevator_id, CAST(a.floor AS SMALLINT) AS floor,
         'api' AS source, CAST(NULL AS BIGINT) AS sensor_id, '{}' AS attributes,
         CAST(0 AS SMALLINT) AS quality_flag,
         row_number() OVER (PARTITION BY a.received_at, l.id
                            ORDER BY a.received_at, a.source, a.pos) AS rk
  FROM accepted a JOIN lifts l ON l.name = a.elevator_name
  WHERE a.floor BETWEEN 0 AND 100),
stored AS (
  SELECT time AT TIME ZONE 'UTC' AS time, elevator_id, floor, source, sensor_id, attributes,
         quality_flag FROM lift_events)
SELECT * FROM stored
UNION ALL
SELECT time, elevator_id, floor, source, sensor_id, attributes, quality_flag FROM cand c
WHERE rk = 1 AND NOT EXISTS (SELECT 1 FROM stored s
                             WHERE s.time = c.time AND s.elevator_id = c.elevator_id)"""

LAST_KNOWN_FLOOR_SQL = "WITH " + maintenance.POLL_ELEMENTS_CTE + """
SELECT source, elevator_name, CAST(floor AS SMALLINT) AS floor, received_at AS as_of
FROM (SELECT a.*, row_number() OVER (PARTITION BY a.source, a.elevator_name
                                     ORDER BY a.received_at DESC, a.pos DESC) AS rk
      FROM accepted a WHERE a.elevator_name IN (SELECT name FROM lifts)
        AND a.floor BETWEEN 0 AND 100)
WHERE rk = 1"""
