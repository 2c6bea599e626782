"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard.

``run(spark, root)`` reads ``documents``, ``labels`` and ``benchmark`` below
``root`` and applies the stages in order.  Every stage but the last returns
the columns it was given; each result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from liftpulse.llm import decontamination, mixing, near_duplicates, quality, sharding
from liftpulse.llm.queries import LANGUAGE_TARGETS, SHARDS, languages_of_labelled, table
from liftpulse.llm.store import saved, split_by_ids


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = saved(ids.select("doc_id").distinct(), "dropped-ids")
    doubtful, kept = split_by_ids(docs, gone)
    return kept.unionByName(doubtful.join(gone, "doc_id", "left_anti").select(*docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose nearest labelled texts are mostly of low quality."""
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return _without(docs, quality.score_quality(docs, labels, F.lit(True)).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of its equal rows."""
    groups = saved(near_duplicates.near_duplicate_groups(docs), "near-duplicate-groups")
    again = saved(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    doubtful, single = split_by_ids(_without(docs, groups.where("doc_id <> component_id")), again)
    return single.unionByName(doubtful.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, table(spark, root, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of thin languages, 4 times at most, to bring token shares to their targets; none is dropped."""
    labelled = languages_of_labelled(docs, table(spark, root, "labels"))
    copies = (mixing.mix_to_targets(docs, labelled, LANGUAGE_TARGETS, least_rate=1.0).where("copies > 1")
              .groupBy("doc_id").agg(F.max("copies").alias("_copies")))
    copies = saved(copies, "copies")
    doubtful, single = split_by_ids(docs, copies)
    again = F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1))))
    return single.unionByName(doubtful.join(copies, "doc_id", "left").withColumn("_copy", again).select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every row with its place in one of 8 even shards, copies of a text together."""
    return sharding.shard_rows(docs, shards=SHARDS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The prepared corpus: the columns of ``documents``, ``shard`` and ``slot``.

    NULL and empty texts pass like others unless a stage finds them wanting; an
    empty table gives an empty corpus.
    """
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
