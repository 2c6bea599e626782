"""Balanced label propagation: shards of even size that keep linked documents together.

Documents that share a link key (by default: that have equal texts) are
neighbours.  Each round counts, for every key, its members in each shard, and
lets documents move to the shard that holds most of their neighbours while
that shard has room.  A last step makes the shards' row counts exactly even;
documents with the fewest neighbours beside them move first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window as W

from liftpulse.llm.store import saved

RANK_ROWS = 20_000


def _per_shard(shards: int, value: Column) -> Column:
    return F.array(*(F.sum(F.when(F.col("shard") == j, value).otherwise(0)) for j in range(shards)))


def _numbered(docs: DataFrame, rows: int, by: str) -> DataFrame:
    """``place``: 0, 1, ... within each value of ``by``, in order of ``rank``.

    Ranks are first counted in buckets of bounded size, so no task orders a
    whole shard.  ``rank`` lies between 0 and 1.
    """
    buckets = 1 + rows // RANK_ROWS
    dealt = docs.withColumn("bucket", F.least(F.lit(buckets - 1), F.floor(F.col("rank") * buckets)).cast("int"))
    before = (dealt.groupBy(by, "bucket").agg(F.count("*").alias("held")).withColumn(
        "before", F.sum("held").over(W.partitionBy(by).orderBy("bucket").rowsBetween(
            W.unboundedPreceding, -1))).select(by, "bucket", F.coalesce("before", F.lit(0)).alias("before")))
    return (dealt.join(before, [by, "bucket"])
            .withColumn("place", F.col("before") - 1 + F.row_number().over(
                W.partitionBy(by, "bucket").orderBy("rank", "row")))
            .drop("before", "bucket"))


def assign_shards(docs: DataFrame, key: Column | None = None, shards: int = 8, rounds: int = 4) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each).

    Row counts of the shards differ by one at most.  NULL texts are linked with
    nothing.  Repeated rows are rows of their own.  The result has the columns
    ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot``; an empty table gives an empty result.
    """
    text = F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = saved(docs.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        (key if key is not None else F.when(text.isNotNull(), F.md5(text.cast("binary")))).alias("key"))
        .withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    room = -(-total // shards)
    linked = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    mix = F.pmod(F.xxhash64("doc_id", "row"), F.lit(1 << 40)) / float(1 << 40)
    now = saved(_beside(rows, linked).withColumn("rank", mix)
                .withColumn("shard", F.floor(F.col("rank") * shards).cast("int"))
                .withColumn("spread", F.when(F.col("members") * 4 > room, F.col("rank")).otherwise(
                    F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)))  # large groups move in parts
                .select("doc_id", "size", "text_crc32", "row", "rank", "shard", "spread",
                        F.when(F.col("members") > 1, F.col("key")).alias("key")), "shard-start")
    for turn in range(rounds):
        now = saved(_propagated(now, shards, room, turn), "shard-round")
    return _evened(now, shards, total)


def _beside(rows: DataFrame, keyed: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``keyed`` has for their key.

    Rows without a key stay out of the join, which would send all of them to one task.
    """
    return rows.where("key is not null").join(keyed, "key", "left").unionByName(
        rows.where("key is null"), allowMissingColumns=True)


def shard_rows(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with all its columns, each row with its ``shard`` and ``slot``.

    Rows with one id and text are interchangeable, so their places are dealt
    out to them by number.  Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = assign_shards(docs, shards=shards).withColumnRenamed("text_crc32", "_crc")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    same = W.partitionBy("doc_id", "_crc").orderBy("_size")

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(same))

    left = numbered(docs.drop("shard", "slot").withColumns({"_crc": crc, "_size": F.coalesce(F.octet_length("text"), F.lit(-1))}))
    right = numbered(placed.withColumn("_size", F.col("size"))).select(
        F.col("doc_id").alias("_id"), F.col("_crc").alias("_sum"), F.col("_copy").alias("_number"), "shard", "slot")
    return left.join(right, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_crc") == F.col("_sum")) & (
        F.col("_copy") == F.col("_number"))).drop("_id", "_sum", "_number", "_crc", "_size", "_copy")


def _propagated(now: DataFrame, shards: int, room: int, turn: int) -> DataFrame:
    """One round: whole groups of neighbours move where most of them are, within quotas."""
    votes = (now.where("key is not null").groupBy("key").agg(_per_shard(shards, F.lit(1)).alias("votes"))
             .withColumn("most", F.array_max("votes"))
             .withColumn("best", F.filter(F.sequence(F.lit(0), F.lit(shards - 1)),
                                          lambda j: F.get("votes", j) == F.col("most")))
             .withColumn("wanted", F.get("best", F.pmod(F.xxhash64("key", F.lit(turn)), F.size("best")).cast("int"))))
    asked = _beside(now, votes.select("key", "wanted")).withColumn(
        "draw", (F.col("spread") + 0.38 * turn) % 1)
    moves = F.col("wanted").isNotNull() & (F.col("wanted") != F.col("shard"))
    flow = {(r["shard"], r["wanted"]): r["n"] for r in
            asked.where("key is not null").groupBy("shard", "wanted").agg(F.count("*").alias("n")).collect()}
    open_share = []
    for j in range(shards):  # documents without neighbours make way in the last step
        stay = flow.get((j, j), 0)
        come = sum(n for (a, b), n in flow.items() if b == j and a != j)
        open_share.append(1.0 if not come else max(0.0, min(1.0, (room - stay) / come)))
    share = F.get(F.array(*map(F.lit, open_share)), F.col("wanted"))
    return (asked.withColumn("shard", F.when(moves & (F.col("draw") < share), F.col("wanted")).otherwise(F.col("shard")))
            .drop("wanted", "draw"))


def _evened(now: DataFrame, shards: int, total: int) -> DataFrame:
    """Move the surplus of full shards into free places, then number each shard."""
    held = {r["shard"]: r["n"] for r in now.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    goal = [total // shards + (j < total % shards) for j in range(shards)]
    free = [(j, goal[j] - held.get(j, 0)) for j in range(shards) if held.get(j, 0) < goal[j]]
    first = F.when(F.col("key").isNull(), F.col("rank") / 2).otherwise(0.5 + F.col("spread") / 2)
    surplus = F.get(F.array(*(F.lit(max(0, held.get(j, 0) - goal[j])) for j in range(shards))), F.col("shard"))
    placed = _numbered(now.withColumn("rank", first), total, "shard").withColumn("over", F.col("place") < surplus)
    before = 0
    offsets = []
    for j in range(shards):
        offsets.append(before)
        before += max(0, held.get(j, 0) - goal[j])
    spare = F.get(F.array(*map(F.lit, offsets)), F.col("shard")) + F.col("place")
    target, filled = F.lit(None).cast("int"), 0
    for j, n in free:
        target = F.when((spare >= filled) & (spare < filled + n), F.lit(j)).otherwise(target)
        filled += n
    final = placed.withColumn("shard", F.when(F.col("over"), target).otherwise(F.col("shard"))).drop("place", "over")
    final = saved(final, "shard-even")
    return _numbered(final, total, "shard").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.col("place").cast("long").alias("slot"))


def cut_links(sharded: DataFrame, key: str) -> DataFrame:
    """Share of linked documents that lie outside the fullest shard of their key."""
    members = sharded.groupBy(key, "shard").count()
    groups = members.groupBy(key).agg(F.max("count").alias("top"), F.sum("count").alias("all"))
    return groups.where(F.col("all") > 1).agg(1 - F.sum("top") / F.sum("all"))
