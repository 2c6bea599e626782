"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from liftpulse.llm.store import saved


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``.

    The component is the smallest node reachable.  Every round hangs each
    node's larger neighbours, then its smaller ones, on the smallest node near
    it; the edge table never grows and turns into one star for each component
    after a few rounds.  Each round's edges are a table in the shared folder,
    in as few files as their size needs, so a small graph takes few tasks.
    NULL ends and self-loops are ignored; no edges give no rows.
    """
    now = _distinct(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                    .where("a is not null and b is not null and a <> b"))
    now = saved(now, "edges")
    seen = _fingerprint(now)
    for _ in range(max_rounds):
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        near = both.groupBy("hi").agg(F.min("lo").alias("m")).select(
            F.col("hi").alias("node"), F.least("hi", "m").alias("m"))
        large = (now.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
                 .join(near, "node").select(F.col("other").alias("hi"), F.col("m").alias("lo")))
        large = _distinct(large)
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        now = saved(_distinct(
            small.select("hi", F.col("m").alias("lo"))
            .unionByName(small.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))), "edges")
        mark = _fingerprint(now)
        if mark == seen:
            return (now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                    .unionByName(now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
        seen = mark
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("hi <> lo").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
