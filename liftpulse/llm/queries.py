"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result.

The folder holds ``documents (doc_id, text, lang, source, n_chars)``, ``labels
(doc_id, quality, toxic)``, ``embeddings (vec_id, embedding)``, ``pages
(page_id, url, html)`` and ``benchmark (item_id, text)`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from liftpulse.llm import (conversation_trie, decontamination, hard_negatives, language_model, line_dedup, mixing,
                           near_duplicates, page_text, personal_data, quality, sharding, topk_index, web_archive)
from liftpulse.session import work_path

# share of tokens that each language should have after mixing
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
SHARDS = 8


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(of: str, folds: int) -> Column:
    """A stable fold of an id: the CRC-32 of its digits, modulo ``folds``."""
    return F.crc32(F.col(of).cast("string").cast("binary")) % folds


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Texts without the passages of 50 words and more that an earlier line run already holds."""
    return line_dedup.remove_repeated_passages(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and place in it; row counts are even and equal texts stay together."""
    placed = sharding.assign_shards(table(spark, root, "documents"), shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def languages_of_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: the language of the documents in the label table."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def language_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should appear so that languages reach their token shares."""
    docs = table(spark, root, "documents")
    return mixing.mix_to_targets(docs, languages_of_labelled(docs, table(spark, root, "labels")), LANGUAGE_TARGETS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best inner products for every hundredth vector, against all others."""
    return topk_index.exact_top_k(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


NEAREST_VECTORS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(CAST(x AS DOUBLE) * 1024) AS BIGINT)) AS x
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.x::DOUBLE[], c.x::DOUBLE[]) AS BIGINT) AS score
    FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text: counts, a digest of the plain kinds, and all spans."""
    return personal_data.personal_data_digest(personal_data.find_personal_data(table(spark, root, "documents")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    held_out = fold("doc_id", 3) == 1
    scored = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels").select(
        "doc_id", F.col("quality").alias("label")), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back and measure every payload."""
    path = work_path(spark, "llm", "archives", unique=True)
    web_archive.write_archives(table(spark, root, "pages"), path)
    return web_archive.archive_summary(spark, path)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every text; a seventh of the documents is held out from training."""
    held_out = fold("doc_id", 7) == 2
    scored = language_model.train_and_score(table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, copied or reworded."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 over 3-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"), words=3, percent=90)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(table(spark, root, "pages"))


def shared_conversation_starts(spark: SparkSession, root: str) -> DataFrame:
    """Prefix tree of all conversations, each begun with up to 5 turns of the first one of its hundred."""
    conv = F.col("conv_id")
    return conversation_trie.conversation_trie(table(spark, root, "conversations"), conv - conv % 100, fold("conv_id", 6))


def hard_negative_examples(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; the label of every seventh row is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, root, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


HARD_NEGATIVES_SQL = """
WITH v AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(CAST(x AS DOUBLE) * 256)) AS x
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS same,
           CAST(list_dot_product(a.x::DOUBLE[], c.x::DOUBLE[]) AS BIGINT) AS score
    FROM v a JOIN v c ON a.vec_id <> c.vec_id WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id, CAST(row_number() OVER (
           PARTITION BY anchor_id, positive_id ORDER BY n.score DESC, n.vec_id) AS INTEGER) AS rank,
       n.vec_id AS negative_id, positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same AND 50 * positive_score <= 100 * n.score AND 100 * n.score <= 95 * positive_score
QUALIFY rank <= 3
"""
