"""Keyed writes and table maintenance on plain Parquet tables.

The stored tables have natural keys with two conflict rules:

* insert-if-absent (first write wins) for floor events, controller events,
  door and statistics rows; rows with a NULL key part never conflict;
* upsert (last write wins, NULLs included) for weather and forecasts.

Both are expressed as DataFrames - a ranked de-duplication of the batch and an
anti join (or a replacement) against the target - so the same code serves a
batch import and each micro-batch of a stream.  Writers lay tables out by time
chunk so that retention and corrections touch whole partitions only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ascending = earliest wins).

    ``row_number() == 1`` lets Spark apply a partial group limit before the
    shuffle, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def dedup_first_wins(batch: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     nullable_keys: Sequence[str] = ()) -> DataFrame:
    """De-duplicate a batch by key, first write winning.

    Rows with a NULL in any of ``nullable_keys`` never conflict and are all
    kept, as a unique index would keep them: such a row gets a per-row token
    in its window key, so one scan and one ranked window serve both kinds.
    """
    if not nullable_keys:
        return first_per_key(batch, keys, order)
    has_null = F.lit(False)
    for k in nullable_keys:
        has_null = has_null | F.col(k).isNull()
    tagged = batch.withColumn("_solo", F.when(has_null, F.monotonically_increasing_id()))
    return first_per_key(tagged, [*keys, "_solo"], order).drop("_solo")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[Column], nullable_keys: Sequence[str] = (),
                     time_col: str | None = None) -> DataFrame:
    """The rows of ``batch`` that a first-write-wins insert adds to ``target``.

    The batch is de-duplicated first; then keys already stored are removed
    with an anti join (``=`` never matches NULL, so NULL-key rows pass).  With
    ``time_col`` the de-duplicated batch is checkpointed once and the stored
    keys are limited to its time span (one scalar read), so the scan of a long
    history is pruned to the chunks the batch can collide with.
    """
    fresh = dedup_first_wins(batch, keys, order, nullable_keys)
    stored_keys = target.select(*keys)
    if time_col is not None:
        from liftpulse.session import materialize
        fresh = materialize(fresh)
        micros = F.unix_micros(time_col)  # whole numbers: Python's local zone repeats an hour each autumn
        span = fresh.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
        if span["lo"] is None:
            return fresh
        stored_keys = stored_keys.where(F.col(time_col).between(
            F.timestamp_micros(F.lit(span["lo"])), F.timestamp_micros(F.lit(span["hi"]))))
    return fresh.join(stored_keys, list(keys), "left_anti")


def insert_outcomes(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    value: str, time_col: str = "time") -> DataFrame:
    """What a first-write-wins insert makes of each row of ``batch``.

    Adds ``kept`` (the ``value`` of the row that the table holds under this key
    afterwards), ``stored_before`` (the key was there already) and ``loaded``
    (this very row was inserted).  Only the time span of ``batch`` is looked up
    in ``target``.
    """
    ranked = Window.partitionBy(*keys).orderBy(*order)
    tried = batch.withColumns({"_rank": F.row_number().over(ranked), "_first": F.first(value).over(ranked)})
    micros = F.unix_micros(time_col)
    span = batch.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    held = target.select(*keys, F.col(value).alias("_held"), F.lit(True).alias("_before"))
    if span["lo"] is not None:
        held = held.where(F.col(time_col).between(*(F.timestamp_micros(F.lit(span[end])) for end in ("lo", "hi"))))
    before = F.coalesce("_before", F.lit(False))
    return tried.join(held, list(keys), "left").select(
        *batch.columns, F.when(before, F.col("_held")).otherwise(F.col("_first")).alias("kept"),
        before.alias("stored_before"), (~before & (F.col("_rank") == 1)).alias("loaded"))


def insert_into(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                order: Sequence[Column], nullable_keys: Sequence[str] = (),
                time_col: str | None = None) -> DataFrame:
    """The stored table after a first-write-wins insert of ``batch``."""
    added = insert_if_absent(target, batch, keys, order, nullable_keys, time_col)
    return target.unionByName(added.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column], update_cols: Sequence[str]) -> DataFrame:
    """The stored table after a last-write-wins upsert of ``batch``.

    The latest batch row per key (``order`` ascending, last wins) replaces
    ``update_cols`` of a matched target row, NULLs included; the target's
    other columns are kept.  Unmatched batch rows are inserted as they are.
    """
    latest = first_per_key(batch, keys, [o.desc() for o in order])
    latest = latest.select(*target.columns)
    t = target.alias("t")
    b = latest.alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys]
    joined = t.join(b, cond, "full_outer")
    matched_b = F.col(f"b.{keys[0]}").isNotNull()
    for k in keys[1:]:
        matched_b = matched_b & F.col(f"b.{k}").isNotNull()
    matched_t = F.col(f"t.{keys[0]}").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c))
        elif c in update_cols:
            cols.append(F.when(matched_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(matched_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*cols)


def chunk_start(time: Column, days: int = 7) -> Column:
    """Start of the ``days``-long chunk holding ``time``, counted from the epoch."""
    seconds = days * 86400
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def chunk_name(time: Column, days: int = 7) -> Column:
    """The ``chunk`` partition that holds ``time``; names sort like their times."""
    return F.date_format(chunk_start(time, days), "yyyy-MM-dd")


def with_chunk(df: DataFrame, time_col: str = "time", days: int = 7) -> DataFrame:
    return df.withColumn("chunk", chunk_name(F.col(time_col), days))


def write_timeseries(df: DataFrame, path: str, time_col: str = "time", days: int = 7,
                     mode: str = "append", sort_cols: Sequence[str] = ()) -> None:
    """Write ``df`` laid out by time chunk, rows sorted for min/max skipping.

    Adaptive execution deals the chunks out by size: a busy week is split over
    several tasks and files, quiet ones share a task.
    With ``mode='overwrite'`` only the chunks present in ``df`` are replaced
    (dynamic partition overwrite); other chunks stay untouched.
    """
    out = with_chunk(df, time_col, days)
    out = out.hint("rebalance", F.col("chunk")).sortWithinPartitions("chunk", *(list(sort_cols) or [time_col]))
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("chunk").parquet(path))


def apply_retention(df: DataFrame, now, keep, time_col: str = "time",
                    days: int = 7) -> DataFrame:
    """Rows that survive retention: whole chunks ending after ``now - keep`` stay.

    ``keep`` is a ``relativedelta``-like callable or a ``timedelta``; a chunk
    ending at or before the cutoff is dropped whole, one that ends after it
    stays whole, even with rows older than the cutoff.
    """
    from liftpulse.functions import ts, utc
    cutoff = keep(utc(now)) if callable(keep) else utc(now) - keep
    epoch, chunk = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=days)
    return df.where(F.col(time_col) >= ts(epoch + (cutoff - epoch) // chunk * chunk))


def expired_chunks(spark: SparkSession, chunks: DataFrame, now, keep, days: int = 7) -> DataFrame:
    """The ``chunk`` partition values of a written table that retention removes."""
    from liftpulse.functions import ts, utc
    cutoff = keep(utc(now)) if callable(keep) else utc(now) - keep
    start = F.to_utc_timestamp(F.to_timestamp("chunk", "yyyy-MM-dd"), "UTC")
    return chunks.where(start + F.expr(f"INTERVAL {days} DAYS") <= ts(cutoff))
