"""Prefix tree of conversations that share their first turns, from composable fingerprints.

A run of turns has a fingerprint: the sum of each turn's digest times a power
of a multiplier, modulo three primes.  Such sums form a monoid.  One scan of
the sorted turns stores the sum of every prefix, and the fingerprint of a
conversation put together from another's head and its own suffix follows from
three stored sums: no rebuilt text is ever written.  Rebuilt turns stay
references to stored turns, and every node of the tree checks through them
that its members' turns are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window as W

from liftpulse.llm.store import saved, with_workers

PRIMES = (2147483647, 2147483629, 2147483587)
# the second set serves if two different runs of turns should share a fingerprint under the first
MULTIPLIERS = ((1103515245, 1566083941, 1812433253), (747796405, 1597334677, 1013904223))
LANES = range(len(PRIMES))
BLOCK = 4096
KEY = ["depth", "k1", "k2"]
DIGEST = ["d1", "d2", "d3", "d4"]


def conversation_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The nodes of the prefix tree of all conversations, after a change of their heads.

    ``conversations`` holds ``(conv_id, turn, role, text)``; turns are ordered
    by ``turn``, NULL first, equal ones by role and text.  NULL roles and texts
    are empty; rows without ``conv_id`` are ignored; repeated rows are turns of
    their own.  ``base`` and ``head`` are expressions over ``conv_id``: the
    first ``head`` turns of a conversation are replaced by those of ``base``
    (all if it has fewer, none if there is no such conversation).

    A node stands for one sequence of first turns.  Columns: ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that one stored
    copy saves in the subtree) and ``ends_sha256`` (of the ids of members that
    end here, in ascending order).  An empty table has no node.
    """
    with_workers(conversations.sparkSession)
    for multipliers in MULTIPLIERS:
        stored = _stored_turns(conversations, multipliers)
        members = saved(_rebuilt(stored, base, head, multipliers), "rebuilt-turns")
        same = F.lit(True)
        for part in ("p1", "p2", *DIGEST):
            same &= F.min(part).eqNullSafe(F.max(part))
        nodes = saved(members.groupBy(*KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.bool_or("more").alias("inner"),
            F.max("chars").alias("chars"), F.max("p1").alias("p1"), F.max("p2").alias("p2"), same.alias("equal")),
            "trie-nodes")
        if nodes.where("not equal").isEmpty():
            return _described(nodes, members)
    raise RuntimeError("different turns share a fingerprint under every multiplier")


def _stored_turns(conversations: DataFrame, multipliers: tuple[int, ...]) -> DataFrame:
    """``(conv_id, place, chars, digest, before, upto)``: every turn with the sums up to it.

    Turns are sorted over all tasks, so a long conversation may span several.
    Each task sums its own part; a small table of what came before, one row for
    each task at most, completes the sums.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text").cast("binary"), 256)
    ordered = (turns.repartitionByRange("conv_id", "turn", F.substring("role", 1, 16), F.substring("text", 1, 32))
               .sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", F.char_length("text").cast("long").alias("chars"),
                       F.unhex(digest).alias("digest"), F.spark_partition_id().alias("part")))
    sums = ", ".join(f"before{i} long, upto{i} long" for i in LANES)
    parts = saved(ordered.mapInArrow(lambda batches: _prefix_sums(batches, multipliers), (
        f"conv_id long, part int, place long, chars long, {', '.join(f'{d} long' for d in DIGEST)}, {sums}")), "turn-sums")
    pieces = parts.groupBy("conv_id", "part").agg(F.max("place").alias("turns"), *(
        F.max_by(f"upto{i}", "place").alias(f"sum{i}") for i in LANES))
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1")
    spread = pieces.join(F.broadcast(several), "conv_id").orderBy("conv_id", "part").collect()
    carried, now = [], None
    for row in spread:  # no more than two for each task
        if now is None or now[0] != row["conv_id"]:
            now = (row["conv_id"], 0, *(0 for _ in LANES))
        powers = [pow(m, now[1], p) for m, p in zip(multipliers, PRIMES)]
        carried.append((row["conv_id"], row["part"], now[1], *now[2:], *powers))
        now = (now[0], now[1] + row["turns"], *(
            (s + w * row[f"sum{i}"]) % p for i, (s, w, p) in enumerate(zip(now[2:], powers, PRIMES))))
    if not carried:
        return parts
    schema = ", ".join(["conv_id long", "part int", "turns long", *(f"sum{i} long" for i in LANES),
                        *(f"power{i} long" for i in LANES)])
    joined = parts.join(F.broadcast(parts.sparkSession.createDataFrame(carried, schema)), ["conv_id", "part"], "left")

    def completed(name: str, i: int) -> Column:
        own = F.col(f"{name}{i}")
        return F.coalesce((F.col(f"sum{i}") + F.col(f"power{i}") * own) % PRIMES[i], own).alias(f"{name}{i}")

    return joined.select("conv_id", "part", (F.col("place") + F.coalesce("turns", F.lit(0))).alias("place"), "chars",
                         *DIGEST, *(completed(name, i) for i in LANES for name in ("before", "upto")))


def _prefix_sums(batches: Iterator[pa.RecordBatch], multipliers: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    conv, turns, sums = None, 0, [0] * len(PRIMES)
    low = [np.array([pow(m, e, p) for e in range(BLOCK)], dtype=np.int64) for m, p in zip(multipliers, PRIMES)]
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch.column("conv_id").to_numpy()
        first = np.concatenate([[ids[0] != conv], ids[1:] != ids[:-1]])
        start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        goes_on = np.cumsum(first) == 0
        place = np.arange(n) - start + np.where(goes_on, turns, 0)
        words = np.frombuffer(b"".join(batch.column("digest").to_pylist()), dtype="<u8").reshape(n, 4)
        out = {"conv_id": batch.column("conv_id"), "part": batch.column("part"), "place": pa.array(place + 1),
               "chars": batch.column("chars")} | {d: pa.array(words[:, k].view(np.int64)) for k, d in enumerate(DIGEST)}
        for i, (m, p) in enumerate(zip(multipliers, PRIMES)):
            blocks, block = np.unique(place // BLOCK, return_inverse=True)
            high = np.array([pow(m, int(b) * BLOCK, p) for b in blocks], dtype=np.int64)[block]
            term = (words[:, i] % np.uint64(p)).astype(np.int64) * (low[i][place % BLOCK] * high % p) % p
            total = np.cumsum(term)
            upto = (total - (total - term)[start] + np.where(goes_on, sums[i], 0)) % p
            out |= {f"before{i}": pa.array((upto - term) % p), f"upto{i}": pa.array(upto)}
            sums[i] = int(upto[-1])
        conv, turns = ids[-1], int(place[-1]) + 1
        yield pa.record_batch(out)


def _keys(sums: list[Column]) -> list[Column]:
    """Three sums below 2**31 in two numbers."""
    return [F.shiftleft(sums[0], 31) + sums[1], sums[2]]


def _rebuilt(turns: DataFrame, base: Column, head: Column, multipliers: tuple[int, ...]) -> DataFrame:
    """One row for each depth of each rebuilt conversation, 0 included.

    ``k1, k2`` name the run of turns up to there, ``p1, p2`` the one before it;
    ``d1`` to ``d4`` are the digest of the stored turn that stands there.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("turns"))
    plan = lengths.select("conv_id", "turns", base.cast("long").alias("base"),
                          F.greatest(F.lit(0), F.coalesce(head, F.lit(0))).cast("long").alias("cut"))
    plan = (plan.join(lengths.select(F.col("conv_id").alias("base"), F.col("turns").alias("others")), "base", "left")
            .withColumn("head", F.least("cut", F.coalesce("others", F.lit(0)))).drop("others"))
    upto = [f"upto{i}" for i in LANES]
    for name, of, place in (("head", "base", "head"), ("cut", "conv_id", "cut")):
        ends = turns.select(F.col("conv_id").alias(of), F.col("place").alias(place), *(
            F.col(u).alias(f"{name}_{u}") for u in upto))
        plan = plan.join(ends, [of, place], "left")
    plan = saved(plan.select("conv_id", "base", "head", "cut", (F.col("head") + F.greatest(
        F.lit(0), F.col("turns") - F.col("cut"))).alias("length"), *(
        F.coalesce(f"{name}_{u}", F.lit(0)).alias(f"{name}_{u}") for name in ("head", "cut") for u in upto),
        _shifts(multipliers)(F.col("head") - F.col("cut")).alias("shift")), "rebuild-plan")

    def row(depth: Column, now: list[Column], before: list[Column]) -> list[Column]:
        (k1, k2), (p1, p2) = _keys(now), _keys(before)
        return ["conv_id", depth.alias("depth"), k1.alias("k1"), k2.alias("k2"), p1.alias("p1"), p2.alias("p2"),
                "chars", *DIGEST, (depth < F.col("length")).alias("more")]

    def joined_on(name: str) -> list[Column]:
        """The fingerprint of head and suffix together, from the sums of both."""
        return [(F.col(f"head_upto{i}") + F.get("shift", F.lit(i)) * F.pmod(
            F.col(f"{name}{i}") - F.col(f"cut_upto{i}"), F.lit(p))) % p for i, p in enumerate(PRIMES)]

    from_base = plan.where("head > 0").join(turns.withColumnRenamed("conv_id", "base"), "base").where("place <= head")
    own = plan.join(turns, "conv_id").where("place > cut")
    roots = plan.withColumns({"chars": F.lit(0).cast("long")} | {d: F.lit(None).cast("long") for d in DIGEST})
    none = [F.lit(0).cast("long")] * len(PRIMES)
    return (from_base.select(row(F.col("place"), [F.col(u) for u in upto], [F.col(f"before{i}") for i in LANES]))
            .unionByName(own.select(row(F.col("head") + F.col("place") - F.col("cut"), joined_on("upto"), joined_on("before"))))
            .unionByName(roots.select(row(F.lit(0).cast("long"), none, none))))


def _shifts(multipliers: tuple[int, ...]):
    @F.pandas_udf("array<long>")
    def shifts(by: pd.Series) -> pd.Series:
        powers = {e: [pow(m, int(e), p) for m, p in zip(multipliers, PRIMES)] for e in by.unique()}
        return by.map(powers)
    return shifts


def _described(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Family, subtree sums and ends of each node.

    A node counts for its smallest member.  The sum over a subtree is then what
    its members count for, less what its own smallest member has further up.
    """
    nodes = nodes.withColumns({"leaf": (~F.col("inner")).cast("long"), "saves": (F.col("n_convs") - 1) * F.col("chars")})
    own = nodes.groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves"))
    none = F.lit(0).cast("long").alias("children")
    below = members.join(own, "conv_id").select(*KEY, "leaf", "saves", none)
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"),
        *(F.lit(0).cast("long").alias(c) for c in ("leaf", "saves")), F.lit(1).cast("long").alias("children"))
    sums = below.unionByName(children).groupBy(*KEY).agg(
        F.sum("leaf").alias("leaves_of_members"), F.sum("saves").alias("saved_of_members"), F.sum("children").alias("n_children"))

    part = F.floor(F.col("depth") / BLOCK)
    upper = nodes.groupBy("conv_id", part.alias("part")).agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves"))
    earlier = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    upper = upper.select("conv_id", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_parts")
                                              for c in ("leaf", "saves")))
    within = W.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    placed = nodes.withColumn("part", part).join(upper, ["conv_id", "part"])
    placed = placed.select(*KEY, "conv_id", "p1", "p2", "n_convs", *(
        (F.col(f"{c}_parts") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_above") for c in ("leaf", "saves")))
    full = saved(placed.join(sums, KEY).select(
        *KEY, "conv_id", "p1", "p2", "n_convs", "n_children",
        (F.col("leaves_of_members") - F.col("leaf_above")).alias("n_leaves"),
        (F.col("saved_of_members") - F.col("saves_above")).alias("saved_tokens")), "trie-sums")
    return _with_parents(full).join(_end_digests(members), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``.

    Parents of more than a thousandth of all nodes, of which there can't be a
    thousand, are broadcast; so no task meets all children of a common first turn.
    """
    keys = ["depth", "p1", "p2"]
    crowd = 1000 + nodes.count() // 1000
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"),
                                                   F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    few = parents.where(F.col("n_children") > crowd).drop("n_children")
    rest = parents.where(F.col("n_children") <= crowd).drop("n_children")
    near = nodes.join(F.broadcast(few), keys, "left")
    return near.where("parent_conv_id is not null").unionByName(
        near.where("parent_conv_id is null").drop("parent_conv_id").join(rest, keys, "left"))


def _end_digests(members: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end.

    Ids are joined in blocks of neighbouring ids; the digest then runs over a
    node's blocks in order, so the ids of a large node never meet in memory.
    """
    ends = members.where("not more").groupBy(*KEY, F.floor(F.col("conv_id") / BLOCK).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return ends.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(
        _digests, "depth long, k1 long, k2 long, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * 4
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                               names=[*KEY, "ends_sha256"])

    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield table(done)
    if node:
        yield table([(*node, digest.hexdigest())])
