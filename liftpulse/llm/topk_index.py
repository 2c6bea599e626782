"""Exact top-k inner products on a bit-sliced index.

A block of vectors is stored as bitmaps, one for each of the leading bits of
each attribute.  For a query, slices weighted with its quantised components
are added with carry-save bitmap arithmetic; the k-th best sum is read from
the most significant slice downward.  The bits left out bound the error, and
every row that could still reach the top k is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window as W

from liftpulse.llm.store import saved, with_workers

SLICES = 6
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 8_192
LIMIT = 1 << 62


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's best rows by integer inner product.

    ``vectors`` holds ``(vec_id, embedding)``; component x counts as
    ``floor(scale * x)``.  Candidates are all rows but those with the query's
    own ``vec_id``; ties go to the smaller ``vec_id``.  Vectors that are NULL
    or hold NULL or non-finite components take no part; shorter vectors count
    as if filled up with zeros.  Fewer candidates than ``k`` are all returned.
    """
    with_workers(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(
        F.least(F.greatest(x.cast("double") * scale, F.lit(-2.0**62)), F.lit(2.0**62))))))
    rows = saved(vectors.where("vec_id is not null and embedding is not null").where(finite)
                 .select("vec_id", whole.alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks")), "index-rows")
    count = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    blocks, asked = 1 + count[0] // BLOCK_ROWS, 1 + count[1] // BLOCK_QUERIES
    own = F.xxhash64("vec_id")
    held = rows.select(F.pmod(own, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(asked - 1)))
                       .alias("turn"), "vec_id", "x", F.lit(False).alias("asks"))
    asking = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       F.pmod(own, F.lit(asked)).cast("int").alias("turn"), "vec_id", "x", "asks")
    best = (held.unionByName(asking).groupBy("block", "turn")
            .applyInArrow(lambda t: _search(t, k), "query_id long, vec_id long, score long"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    lists = table.column("x").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _search(table: pa.Table, k: int) -> pa.Table:
    import pyarrow.compute as pc
    width = pc.max(pc.list_value_length(table.column("x"))).as_py() or 1
    asks = table.column("asks")
    queries, rows = table.filter(asks), table.filter(pc.invert(asks))
    found: list[np.ndarray] = []
    if queries.num_rows and rows.num_rows:
        index = BitSlicedIndex(rows.column("vec_id").to_numpy(), _matrix(rows, width))
        for query, x in zip(queries.column("vec_id").to_numpy(), _matrix(queries, width)):
            ids, scores = index.top(x, k, int(query))
            found.append(np.stack([np.full(len(ids), query), ids, scores]))
    flat = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    return pa.table({"query_id": flat[0], "vec_id": flat[1], "score": flat[2]})


class BitSlicedIndex:
    """The leading bits of each attribute of a block of integer vectors as bitmaps."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        self.low, self.high = x.min(axis=0), x.max(axis=0)
        self.drop = max(0, int((self.high.astype(object) - self.low).max()).bit_length() - SLICES)
        lead = ((x - self.low).astype(np.uint64) >> np.uint64(self.drop)).astype(np.uint8)
        pad = -len(ids) % 64
        bits = np.stack([np.pad((lead >> b) & 1, ((0, pad), (0, 0))).T for b in range(SLICES)], axis=1)
        self.slices = np.packbits(bits, axis=2).view(np.uint64)
        self.rows = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, pad))).view(np.uint64)
        self.largest = max(abs(int(self.low.min())), abs(int(self.high.max())))

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the best ``k`` rows whose id is not ``own``."""
        at = self._candidates(query, k + int((self.ids == own).sum()))
        at = at[self.ids[at] != own]
        if len(query) * self.largest * int(np.abs(query).max(initial=0)) < 1 << 53:
            scores = (self.x[at].astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
        else:
            wide = self.x[at].astype(object) @ query.astype(object)
            scores = np.array([max(-LIMIT, min(LIMIT, s)) for s in wide], dtype=np.int64)
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]

    def _candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        if k >= len(self.ids):
            return np.arange(len(self.ids))
        step = max(0, int(np.abs(query).max()).bit_length() - SLICES)
        lead = (query + (1 << step >> 1)) >> step
        planes: list[list[np.ndarray]] = [[] for _ in range(2 * SLICES + 2)]
        for bit in range(SLICES + 1):
            for sign in (1, -1):  # a negative weight adds the complement
                with_bit = np.flatnonzero((lead * sign > 0) & ((np.abs(lead) >> bit) & 1 == 1))
                for b in range(SLICES if len(with_bit) else 0):
                    planes[bit + b].append(self.slices[with_bit, b] if sign > 0 else ~self.slices[with_bit, b])
        sums = _added(planes)
        kth, left, sure = 0, self.rows, 0
        for i in range(len(sums) - 1, -1, -1):
            ones = left & sums[i]
            n = int(np.bitwise_count(ones).sum())
            if sure + n >= k:
                left, kth = ones, kth | 1 << i
            else:
                left, sure = left & ~sums[i], sure + n
        # how far a row's score can lie from its sum: dropped row bits, dropped query bits
        rest = [int(r) for r in query - (lead << step)]
        spread = sum(abs(int(v)) << step for v in lead) * ((1 << self.drop) - 1)
        spread += sum(abs(r) * (int(h) - int(lo)) for r, h, lo in zip(rest, self.high, self.low))
        least = kth - spread // (1 << step + self.drop) - 1
        return np.flatnonzero(np.unpackbits(_at_least(sums, least, self.rows).view(np.uint8)))


def _added(planes: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps of growing weight: three of a weight become one and a carry."""
    sums, carry = [], []
    level = 0
    while level < len(planes) or carry:
        own = [p for p in (planes[level] if level < len(planes) else []) if len(p)] + carry
        carry = []
        level += 1
        if not own:
            sums.append(None)
            continue
        stack = np.concatenate(own)
        while len(stack) > 1:
            if len(stack) == 2:
                carry.append((stack[0] & stack[1])[None])
                stack = (stack[0] ^ stack[1])[None]
                break
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:3 * third]
            half = a ^ b
            carry.append((a & b) | (half & c))
            stack = np.concatenate([half ^ c, stack[3 * third:]])
        sums.append(stack[0])
    size = next((s for s in sums if s is not None), np.zeros(0, np.uint64))
    return [np.zeros_like(size) if s is None else s for s in sums]


def _at_least(sums: list[np.ndarray], value: int, rows: np.ndarray) -> np.ndarray:
    """Rows whose sum is ``value`` or more."""
    if value <= 0 or not sums:
        return rows
    above, equal = np.zeros_like(rows), rows
    for i in range(len(sums) - 1, -1, -1):
        if value >> i & 1:
            equal = equal & sums[i]
        else:
            above, equal = above | (equal & sums[i]), equal & ~sums[i]
    return above | equal
