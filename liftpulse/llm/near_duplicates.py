"""Exact Jaccard join of documents over word n-grams.

1. Every text becomes its set of shingles; equal sets fold into one
   representative, so exact copies never meet each other again.
2. Each set is cut into more hash blocks than a linked partner can differ in.
   Linked sets therefore agree in at least one whole block (pigeonhole), and
   one shuffle on block hashes brings them together without listing pairs.
   Below ``FINE_BLOCKS`` percent a block holds few shingles, and passages that
   many texts quote would chain unlike texts together.  There a text first
   has to share enough of its shingles with others to have a partner at all.
3. Shingles are hashed into groups, and the group counts are indexed as points
   under bounding boxes.  The sum of coordinate minima bounds the overlap, of a
   point with a box and of two points.  Neighbourhoods fall apart into areas
   whose members are joined by pairs that pass this bound.
4. Only within these areas are the sets themselves compared, pair by pair,
   unless both are already joined through others.

No link is lost: the result equals that of comparing all pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from math import exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from liftpulse.llm.graphs import connected_components
from liftpulse.llm.store import saved, split_by_ids, texts_of, with_workers
from liftpulse.llm.words import U64, mix, shingles, word_slices

CELL_SHINGLES = 1 << 20
GROUPS = 256
CELL_POINTS = 1 << 13
LEAF = 32
BAND_RATIO = 1.4
FINE_BLOCKS = 90


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` over
    their sets of ``words``-word shingles; ``component_id`` is the smallest
    ``doc_id`` reachable through links.  A text shorter than a shingle counts
    as one shingle.  NULL and empty texts have no shingles and no links.
    Repeated rows keep a row each.  Rows without a ``doc_id`` are left out.
    An empty table gives an empty result.
    """
    with_workers(docs.sparkSession)
    texts = texts_of(docs).where("doc_id is not null")
    schemes = _schemes(percent)

    def printed(rows: DataFrame, schemes: list[tuple[int, int, int]], name: str) -> DataFrame:
        return saved(rows.mapInArrow(
            lambda batches: _fingerprints(batches, words, percent, schemes),
            "doc_id long, n_shingles long, sum_a long, sum_b long, counts binary, blocks array<long>"), name)

    quoting = percent < FINE_BLOCKS
    prints = printed(texts, [] if quoting else schemes, "shingle-prints")
    key = ["n_shingles", "sum_a", "sum_b"]
    filled = prints.where("n_shingles > 0")
    sets = saved(filled.groupBy(key).agg(F.min("doc_id").alias("rep")), "shingle-sets")
    # an id with several texts is only left out if another id holds them all
    copies = saved(filled.select("doc_id", *key).join(sets, key).groupBy("doc_id")
                   .agg(F.min("rep").alias("rep"), F.max("rep").alias("last"))
                   .where("rep = last and doc_id <> rep").select("doc_id"), "copies")
    if quoting:
        unlike = printed(_sharing(_without(texts, copies), _without(filled, copies), words, percent),
                         schemes, "shingle-blocks").where("n_shingles > 0")
    else:
        unlike = _without(filled, copies)
    near = _block_neighbours(unlike)
    points = unlike.select("doc_id", F.col("n_shingles").alias("n"), F.col("counts").alias("data"))
    bounded = _links(points.join(_areas(near), "doc_id"), F.lit(1), CELL_POINTS, percent, exact=False)
    members = saved(_areas(bounded), "areas")
    compared, _ = split_by_ids(texts, members.select("doc_id"))
    packed = saved(compared.join(members, "doc_id").mapInArrow(
        lambda batches: _packed_sets(batches, words), "doc_id long, area long, n long, data binary"), "area-sets")
    links = saved(_links(packed, F.col("n"), CELL_SHINGLES, percent, exact=True), "verified-links")
    groups = connected_components(links)
    named = (sets.join(groups, F.col("rep") == F.col("node"), "left")
             .select(*key, F.coalesce("component", "rep").alias("component_id")))
    return (prints.drop("blocks", "counts").join(named, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    doubtful, others = split_by_ids(rows, ids)
    return others.unionByName(doubtful.join(ids, "doc_id", "left_anti"))


def _sharing(texts: DataFrame, prints: DataFrame, words: int, percent: int) -> DataFrame:
    """``texts`` that share at least ``percent`` of their shingles with others.

    A linked text has that share in common with its partner alone, so no link
    is lost.  Shingles of one text only are counted after a partial
    aggregation, which folds common ones before the shuffle.  An id with
    several texts always stays.
    """
    own = (texts.mapInArrow(lambda batches: _shingle_rows(batches, words), "shingle long, doc_id long")
           .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
           .where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("own")))
    sizes = prints.groupBy("doc_id").agg(F.min("n_shingles").alias("n"),
                                         (F.min("sum_a") != F.max("sum_a")).alias("several"))
    sharing = saved(sizes.join(own, "doc_id", "left")
                    .where(F.col("several") | (F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent)))
                    .select("doc_id"), "sharing-texts")
    doubtful, _ = split_by_ids(texts, sharing)
    return doubtful.join(sharing, "doc_id", "left_semi")


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, found in word_slices(batch.column("text")):
            sets = [shingles(found.of(i), words) for i in range(len(found))]
            ids = batch.column("doc_id").slice(first, last - first).to_numpy(zero_copy_only=False)
            yield pa.record_batch({"shingle": pa.array(np.concatenate(sets).view(np.int64)),
                                   "doc_id": pa.array(np.repeat(ids, [len(s) for s in sets]))})


def _schemes(percent: int) -> list[tuple[int, int, int]]:
    """Size bands ``(first size, blocks, spare blocks)`` with limits growing by half.

    Linked sets of a band differ in fewer shingles than it has blocks minus
    spare ones; the spare blocks make up for blocks that hold no shingle.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    found, low = [], 1
    while low < 1 << 40:
        high = max(low + 1, low * 3 // 2)
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        blocks, least = differ + 1, low * percent / 100
        while differ and blocks < least * 20:
            empty = blocks * exp(-least / blocks)
            if blocks - empty - 2 * sqrt(empty) * (low > 50) >= differ + 1:
                break
            blocks += 1 + blocks // 50
        found.append((low, blocks if differ else 0, blocks - differ - 1))
        low = high
    return found


def _blocks(own: np.ndarray, percent: int, schemes: list[tuple[int, int, int]]) -> np.ndarray:
    """Block hashes of a sorted shingle set, for its band and those of larger partners."""
    if not len(own) or not schemes:
        return own[:0]
    lows = [s[0] for s in schemes]
    first = bisect_right(lows, len(own)) - 1
    last = bisect_right(lows, len(own) * 100 // percent) - 1
    out = []
    for band in range(first, last + 1):
        _, blocks, spare = schemes[band]
        turn = 0
        while blocks:
            salt = mix(np.array([band << 20 | turn], dtype=U64))
            dealt = own if turn == 0 else np.sort(mix(own ^ salt))
            cuts = (np.arange(blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(U64)
            edges = np.append(np.searchsorted(dealt, cuts), len(dealt))
            full = np.flatnonzero(edges[1:] > edges[:-1])
            sums = np.add.reduceat(mix(dealt + salt), edges[full])
            out.append(mix(sums ^ mix(salt + full.astype(U64))))
            if blocks - len(full) <= spare:
                break
            turn += 1  # partners with as many empty blocks are dealt anew as well
    return np.concatenate(out) if out else np.zeros(0, dtype=U64)


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, percent: int,
                  schemes: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, last, found in word_slices(batch.column("text")):
            sets = [shingles(found.of(i), words) for i in range(len(found))]
            sums = np.array([[mix(s).sum(dtype=U64), mix(s ^ U64(0xA5A5)).sum(dtype=U64)] for s in sets],
                            dtype=U64).view(np.int64)
            blocks = [_blocks(s, percent, schemes) for s in sets]
            ends = np.cumsum([0, *map(len, blocks)])
            yield pa.record_batch({
                "doc_id": ids.slice(first, last - first),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "sum_a": pa.array(sums[:, 0]), "sum_b": pa.array(sums[:, 1]),
                "counts": pa.array([_group_counts(s).tobytes() for s in sets], pa.binary()),
                "blocks": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                   pa.array(np.concatenate(blocks).view(np.int64))),
            })


def _block_neighbours(sets: DataFrame) -> DataFrame:
    """``(a, b)``: each representative beside the smallest one that shares a block.

    A group of near copies spreads over as many keys as its members have
    blocks, and rows stream past one another, so no key is held in memory.
    """
    dealt = (sets.select(F.explode("blocks").alias("block"), F.col("doc_id").alias("rep"))
             .repartition("block").sortWithinPartitions("block", "rep"))
    return dealt.mapInArrow(_stars, "a long, b long").distinct()


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, hub = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, reps = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        new = np.append(True, keys[1:] != keys[:-1])
        hubs = reps[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))].copy()
        if keys[0] == block:
            hubs[:len(keys) if new.sum() == 1 else np.flatnonzero(new)[1]] = hub
        block, hub = keys[-1], hubs[-1]
        pairs = np.unique(np.stack([reps, hubs], axis=1)[reps != hubs], axis=0)
        yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _areas(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnsRenamed({"node": "doc_id", "component": "area"})


def _links(members: DataFrame, weight: Column, capacity: int, percent: int, exact: bool) -> DataFrame:
    """``(a, b)``: pairs that join all members of an area that (may) be linked.

    ``members`` has ``(doc_id, area, n, data)``.  Linked sets have similar
    sizes, so an area falls into overlapping size bands, dealt to cells of
    bounded weight: small bands share a cell, a large one is cut into parts of
    which every two meet in a cell of their own.
    """
    def band(size: Column) -> Column:
        return F.floor(F.log(size) / log(BAND_RATIO)).cast("int")

    bands = F.explode(F.sequence(band(F.col("n")), band(F.col("n") * (100 / percent + 1e-9))))
    weighed = members.withColumn("weight", weight.cast("long"))
    totals = saved(weighed.select("area", "weight", bands.alias("band")).groupBy("area", "band")
                   .agg(F.sum("weight").alias("total")), "band-weights")
    held = totals.agg(F.sum("total")).first()[0] or 0
    large = saved(totals.where(F.col("total") > capacity)
                  .select("area", "band", F.ceil(F.col("total") / capacity).cast("int").alias("parts")), "large-bands")
    shared = F.pmod(F.xxhash64("area", "band"), F.lit(1 + held // capacity)).cast("string")
    dealt = (members.withColumn("band", bands).join(large, ["area", "band"], "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .withColumn("cell", F.when(F.col("parts").isNull(), shared).otherwise(F.concat_ws(
                 "-", "area", "band", F.least("part", "other"), F.greatest("part", "other")))))
    return (dealt.select("cell", "doc_id", "area", "band", "part", "n", "data").groupBy("cell")
            .applyInArrow(lambda table: _compare_cell(table, percent, exact), "a long, b long"))


def _group_counts(own: np.ndarray) -> np.ndarray:
    return np.bincount((own >> U64(56)).astype(np.int64), minlength=GROUPS).astype(np.uint16 if len(own) < 1 << 16 else np.uint32)


def _packed_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, found in word_slices(batch.column("text")):
            sets = [shingles(found.of(i), words) for i in range(len(found))]
            rows = batch.slice(first, last - first)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "area": rows.column("area"),
                                   "n": pa.array([len(s) for s in sets], pa.int64()),
                                   "data": pa.array([s.tobytes() for s in sets], pa.binary())})


def _compare_cell(table: pa.Table, percent: int, exact: bool) -> pa.Table:
    ids, areas, bands, parts, sizes = (table.column(c).to_numpy() for c in ("doc_id", "area", "band", "part", "n"))
    data = [x.as_buffer() for x in table.column("data")]
    if exact:
        sets = [np.frombuffer(x, dtype=U64) for x in data]
        counts = [_group_counts(s) for s in sets]
    else:
        sets, counts = None, [np.frombuffer(x, dtype=f"u{x.size // GROUPS}") for x in data]
    order = np.lexsort((ids, sizes, bands, areas))
    new = (np.diff(areas[order]) != 0) | (np.diff(bands[order]) != 0)
    found: list[tuple[int, int]] = []
    for own in np.split(order, np.flatnonzero(new) + 1):
        if len(own) > 1:
            found += _linked(ids[own], parts[own], sizes[own], np.stack([counts[i] for i in own]),
                             sets and [sets[i] for i in own], percent)
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _linked(ids: np.ndarray, parts: np.ndarray, sizes: np.ndarray, counts: np.ndarray,
            sets: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Pairs that span the components among points sorted by size; of two parts, pairs across them.

    Without ``sets`` every pair that passes the bound counts as linked.
    """
    across = len(np.unique(parts)) > 1
    boxes = np.maximum.reduceat(counts, np.arange(0, len(ids), LEAF))
    joined, found = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        need = (percent * (sizes[i] + sizes[i:end]) + 99 + percent) // (100 + percent)
        leaves = np.arange((i + 1) // LEAF, (end - 1) // LEAF + 1)
        leaves = leaves[np.minimum(counts[i], boxes[leaves]).sum(axis=1) >= need[0]]
        near = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        near = near[(near > i) & (near < end)]
        near = near[(joined[near] != joined[i]) & ((parts[near] != parts[i]) | (not across))]
        bound = np.minimum(counts[i], counts[near]).sum(axis=1)
        for j in near[bound >= need[near - i]]:
            if joined[j] != joined[i] and (sets is None or _overlap(sets[i], sets[j]) >= need[j - i]):
                joined[joined == joined[j]] = joined[i]
                found.append((int(ids[i]), int(ids[j])))
    return found


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
