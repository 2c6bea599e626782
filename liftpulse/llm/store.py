"""Working tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from liftpulse.session import ship_package, work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage: a lost executor re-reads files instead of recomputing.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, *extra: str) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and ``extra`` columns only.

    Other columns, whatever their names, never meet those of an operator.
    """
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text", *extra)


def with_workers(spark: SparkSession) -> SparkSession:
    """Make the package importable in Python workers."""
    ship_package(spark)
    return spark


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose ``doc_id`` may be among ``ids``, and rows whose isn't.

    A bitmap of hashed ids, 4 MB at most whatever their number, is broadcast.
    It spares most texts the shuffle of a join with a few ids; the first part
    still has to be joined.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 25)) + 1
    bits = (ids.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.get(F.array(*(F.shiftright(byte, i) % 2 for i in range(8))), (place % 8).cast("int")), F.lit(0))
    marked = docs.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left").withColumn("_hit", hit)
    return tuple(marked.where(F.col("_hit") == n).select(*docs.columns) for n in (1, 0))
