"""Hard negatives from exact inner products, scored by subset-sum tables.

A vector's integer components are cut into bit planes; eight components of a
plane form one byte.  For every group of eight anchor components, a table
holds the sums of all 256 subsets.  A candidate's bytes look up those sums,
and its planes are added from the highest to the lowest, doubling each time:
the result is the whole inner product, without a multiplication.

Anchors meet candidates in blocks of bounded size.  The first pass scores
rows of an anchor's own label and finds its positives; their scores then
bound what counts as a hard negative in the second pass over other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, Window as W

from liftpulse.llm.store import saved, with_workers

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 2_048
SLICE_ROWS, SLICE_ANCHORS = 1_024, 256
LARGEST = 1 << 26
FOUND = "anchor_id long, positive_id long, vec_id long, positive_score long, score long"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percents: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` holds ``(vec_id, embedding, label)``; component x counts as
    ``floor(scale * x)``, held within +-2**26, and missing last components as
    0.  An anchor's positives are its best ``positives`` rows of equal label
    with another ``vec_id``.  For each, the best ``negatives`` rows of another
    label are returned whose score lies within ``percents`` of the positive's.
    Ties go to the smaller ``vec_id``.  Rows with a NULL id, label, vector or
    component, or a component that is not finite, take no part.  An anchor
    without positives, or a positive without such negatives, has no row.  A
    repeated row is one anchor, but as many candidates.
    """
    with_workers(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))
    rows = saved(vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
                 .select("vec_id", "label", whole.alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("asks")),
                 "integer-vectors")
    size = rows.agg(F.max(F.size("x")), F.max(F.array_max(F.transform("x", lambda v: F.abs(v)))),
                    F.count("*"), F.sum(F.col("asks").cast("long"))).first()
    width, planes = -(-(size[0] or 1) // 8), 1 + int(size[1] or 1).bit_length()
    packed = rows.mapInArrow(lambda batches: _packed(batches, width, planes),
                             "vec_id long, label long, planes binary")
    index = saved(packed, "bit-planes")
    anchors = rows.where("asks").select("vec_id", F.col("label").cast("long"), "x").distinct()

    def deal(found: DataFrame, asked: DataFrame, apart: list[str], rows_of_one: int, asked_of_one: int, keep) -> DataFrame:
        blocks, turns = 1 + rows_of_one // BLOCK_ROWS, 1 + asked_of_one // BLOCK_ANCHORS
        own, none = F.xxhash64("vec_id"), F.lit(None)

        def each(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

        held = found.select(*apart, F.pmod(own, F.lit(blocks)).alias("block"), each(turns).alias("turn"),
                            "vec_id", "label", "planes", none.cast("array<int>").alias("x"),
                            none.cast("array<struct<id:long,score:long>>").alias("positives"))
        asking = asked.select(*apart, each(blocks).alias("block"), F.pmod(own, F.lit(turns)).alias("turn"),
                              "vec_id", "label", none.cast("binary").alias("planes"), "x", "positives")
        return (held.unionByName(asking).groupBy(*apart, "block", "turn")
                .applyInArrow(lambda t: _scored(t, width, planes, keep), FOUND))

    def best(found: DataFrame, keys: list[str], n: int) -> DataFrame:
        order = W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    largest = rows.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("asks")).agg(
        F.max("n"), F.max("asks")).first()
    unasked = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    near = best(deal(index.withColumn("part", F.col("label")), unasked.withColumn("part", F.col("label")), ["part"],
                     largest[0] or 0, largest[1] or 0, lambda *of: _positives(*of, positives)), ["anchor_id"], positives)
    near = saved(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")), "positives")
    hard = deal(index, anchors.join(near, "vec_id"), [], size[2], size[3] or 0,
                lambda *of: _negatives(*of, negatives, percents))
    return best(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), 8 * width), dtype=np.int64)
    out[np.arange(8 * width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _packed(batches: Iterator[pa.RecordBatch], width: int, planes: int) -> Iterator[pa.RecordBatch]:
    """Bit planes of two's complements, the lowest first: ``width`` bytes for each."""
    for batch in batches:
        x = _matrix(batch.column("x"), width)
        bits = np.stack([np.packbits((x >> b & 1).astype(np.uint8), axis=1, bitorder="little")
                         for b in range(planes)], axis=1)
        yield pa.record_batch({"vec_id": batch.column("vec_id").cast(pa.int64()), "label": batch.column("label").cast(pa.int64()),
                               "planes": pa.array([row.tobytes() for row in bits], pa.binary())})


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components: the sum of every subset, one column for each anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=np.int64)
    for bit in range(8):  # the subsets with this component are those without it, plus it
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of candidates (``rows x planes x groups`` bytes) with the anchors of ``sums``."""
    total = np.zeros((len(planes), sums.shape[2]), dtype=sums.dtype)
    for b in range(planes.shape[1] - 1, -1, -1):
        total += total
        for group in range(planes.shape[2]):
            found = sums[group].take(planes[:, b, group], axis=0)
            if b == planes.shape[1] - 1:  # the sign
                total -= found
            else:
                total += found
    return total


def _scored(table: pa.Table, width: int, planes: int, keep) -> pa.Table:
    asks = pc.is_null(table.column("planes"))
    anchors, rows = table.filter(asks).combine_chunks(), table.filter(pc.invert(asks)).sort_by("vec_id")
    out: list[tuple[np.ndarray, ...]] = []
    if anchors.num_rows and rows.num_rows:
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        index = np.frombuffer(b"".join(rows.column("planes").to_pylist()), np.uint8).reshape(len(ids), planes, width)
        x = _matrix(anchors.column("x").combine_chunks(), width)
        reach = int(np.abs(x).sum(axis=1).max()) << planes
        for a in range(0, len(x), SLICE_ANCHORS):
            sums = subset_sums(x[a:a + SLICE_ANCHORS])
            if reach < 1 << 31:
                sums = sums.astype(np.int32)
            scores = np.concatenate([products(index[r:r + SLICE_ROWS], sums) for r in range(0, len(ids), SLICE_ROWS)])
            for i, anchor in enumerate(anchors.slice(a, SLICE_ANCHORS).select(["vec_id", "label", "positives"]).to_pylist()):
                out += keep(anchor, ids, labels, scores[:, i].astype(np.int64))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
    return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "positive_score", "score"), columns)))


def _first(at: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` rows of ``at`` with the highest scores; ``at`` ascends, so ties keep its order."""
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], len(at) - n)[len(at) - n]]
    return at[np.argsort(-scores[at], kind="stable")[:n]]


def _found(anchor: dict, positive: int, worth: int, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple:
    same = np.ones(len(at), np.int64)
    return anchor["vec_id"] * same, positive * same, ids[at], worth * same, scores[at]


def _positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, n: int) -> list[tuple]:
    at = _first(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), scores, n)
    return [_found(anchor, 0, 0, at, ids, scores)]


def _negatives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, n: int,
               percents: tuple[int, int]) -> list[tuple]:
    out = []
    low, high = percents
    others = np.flatnonzero(labels != anchor["label"])
    for positive in anchor["positives"]:
        worth = positive["score"]
        fits = (scores[others] * 100 >= low * worth) & (scores[others] * 100 <= high * worth)
        out.append(_found(anchor, positive["id"], worth, _first(others[fits], scores, n), ids, scores))
    return out
