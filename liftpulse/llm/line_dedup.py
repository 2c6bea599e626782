"""Remove passages of whole lines that repeat earlier ones.

A window is the shortest run of lines, from some line on or up to some line,
with at least ``least_words`` words; together the windows inside a repeated
run cover all of its lines.  Winnowing keeps the smallest line hash of every window
as its fingerprint, so two passages that share a window share a fingerprint.
Only windows whose fingerprint occurs again are compared: they extend the match
line by line in both directions, and all but the first occurrence in order of
``doc_id`` and line are deleted.  Everything is grouped on hashes; no pairs of
documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, Window as W

from liftpulse.llm.store import saved, split_by_ids, texts_of, with_workers
from liftpulse.llm.words import U64, Words, mix, powers, word_slices

LINE_FEED = 10


def remove_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``(doc_id, text, n_lines, removed_lines)``, one row per row of ``docs``.

    Lines are compared by their words, so spacing and ASCII case don't count.
    A passage repeated within one text goes as well, from the end of its first
    occurrence on.  Passages of fewer than
    ``least_words`` words stay.  NULL texts become empty ones; of repeated rows
    with one ``doc_id`` each loses what that id repeats from before.
    """
    with_workers(docs.sparkSession)
    texts = texts_of(docs)
    windows = saved(texts.where("doc_id is not null").mapInArrow(
        lambda batches: _windows(batches, least_words),
        "doc_id long, first int, last int, mark long, anchor int, passage long"), "line-windows")
    marks = (windows.select("mark", "doc_id", "anchor").distinct().groupBy("mark")
             .agg(F.count("*").alias("n")).where("n > 1").select("mark"))
    again = windows.join(marks, "mark", "left_semi")
    starts = again.groupBy("passage").agg(F.min(F.struct("doc_id", "first", "last")).alias("origin"), F.count("*").alias("n"))
    later = (again.join(starts.where("n > 1"), "passage")
             .where((F.col("doc_id") != F.col("origin.doc_id")) | (F.col("first") > F.col("origin.last"))).select("doc_id", "first", "last").distinct())
    order = W.partitionBy("doc_id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(W.unboundedPreceding, -1))
    runs = (later.withColumn("new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order)).groupBy("doc_id", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc_id").agg(F.collect_list(F.sequence("first", "last")).alias("runs")))
    runs = saved(runs, "repeated-runs")
    lines = F.split("text", "\n", -1)
    gone = F.flatten("runs")
    doubtful, whole = split_by_ids(texts, runs)
    marked = doubtful.join(runs, "doc_id", "left").unionByName(whole, allowMissingColumns=True)
    left = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))
    return marked.select("doc_id", left.alias("text"), F.size(lines).alias("n_lines"),
                         F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))


def _windows(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, words in word_slices(batch.column("text")):
            ids = batch.column("doc_id").slice(first, last - first).to_numpy(zero_copy_only=False)
            yield _slice_windows(words, ids, least_words)


def _slice_windows(words: Words, ids: np.ndarray, least_words: int) -> pa.RecordBatch:
    feeds = np.flatnonzero(words.data == LINE_FEED)
    starts = np.unique(np.concatenate([words.byte_offsets[:-1], feeds + 1]))
    cuts = np.append(np.searchsorted(words.starts, starts), len(words.hashes))
    filled = np.flatnonzero(np.diff(cuts) > 0)
    begin, end = cuts[filled], cuts[filled + 1]
    owner = np.searchsorted(words.byte_offsets, words.starts[begin], side="right") - 1
    number = np.searchsorted(feeds, starts[filled]) - np.searchsorted(feeds, words.byte_offsets[owner])
    lines = _ranges(words.hashes, begin, end)
    # the first line at which a window that starts at each line is full
    close = np.searchsorted(end, begin + least_words, side="left")
    ok = np.flatnonzero(close < len(lines))
    ok = ok[owner[close[ok]] == owner[ok]]
    # the last line from which a window that ends at each line is full, unless that line's own window ends there too
    back = np.searchsorted(begin, end - least_words, side="right") - 1
    closing = np.flatnonzero((back >= 0) & (owner[back] == owner) & (close[back] != np.arange(len(back))))
    ok, close = np.append(ok, back[closing]), np.append(close[ok], closing)
    passage = _ranges(lines, ok, close + 1)
    bounds = np.stack([ok, close + 1], axis=1).ravel()
    mark = np.minimum.reduceat(np.append(lines, U64(2**64 - 1)), bounds)[::2] if len(ok) else lines[:0]
    # its place: the next line from the window's start with that hash
    both = np.lexsort((np.append(np.ones(len(lines)), np.zeros(len(ok))), np.append(np.arange(len(lines)), ok),
                       np.append(lines, mark)))
    is_line = both < len(lines)
    following = np.where(is_line, both, len(lines))[::-1]
    step = np.where(is_line[::-1], np.arange(len(both)), 0)
    nearest = following[np.maximum.accumulate(step)][::-1]
    at = np.empty(len(ok), dtype=np.int64)
    at[both[~is_line] - len(lines)] = nearest[~is_line]
    return pa.record_batch({
        "doc_id": pa.array(ids[owner[ok]].astype(np.int64)), "first": pa.array(number[ok].astype(np.int32)),
        "last": pa.array(number[close].astype(np.int32)), "mark": pa.array(mark.view(np.int64)),
        "anchor": pa.array(number[at].astype(np.int32)), "passage": pa.array(passage.view(np.int64))})


def _ranges(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of consecutive runs of ``hashes``."""
    up, down = powers(max(21, len(hashes).bit_length()))
    sums = np.append(U64(0), np.cumsum(mix(hashes) * up[:len(hashes)]))
    return mix((sums[end] - sums[begin]) * down[begin])
