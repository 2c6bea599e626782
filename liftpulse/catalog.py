"""Reading the stored and landed tables of a fleet folder.

A fleet folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Scans use the declared schemas of :mod:`liftpulse.schemas`, so Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftpulse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Days and hours of the jobs are UTC; make sure the session agrees."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema (the session runs in UTC)."""
    use_utc(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one landed table (new files become micro-batches).

    A table stored as a folder of Parquet files is watched as that folder;
    a table stored as one file is watched through its parent folder with a
    file-name filter.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_file(spark, path):
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(root.rstrip("/")))
    return reader.parquet(path)


class Fleet:
    """Lazy handle on the tables of one fleet folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
