"""Spark session defaults and the shared working folder.

Every job runs in a UTC session: days and hours are UTC unless an operator
takes an explicit time zone.  Working tables (stream checkpoints, sinks of the
streaming jobs, lineage cuts) live below the folder that the cluster names in
``spark.checkpoint.dir`` (or, when the cluster names none, below the
session's warehouse directory); the library never picks a machine-local
temporary folder.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "liftpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the SparkContext (``setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting.  When neither is set, a folder below the
    session's warehouse directory (``spark.sql.warehouse.dir``, the shared
    location the cluster already names for tables) is used and registered.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_liftpulse_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder for a job's working tables."""
    root = checkpoint_root(spark).rstrip("/")
    tail = "/".join(p.strip("/") for p in parts)
    if unique:
        tail = f"{tail}-{uuid.uuid4().hex[:12]}"
    return f"{root}/liftpulse/{tail}"


def ship_package(spark: SparkSession) -> None:
    """Make ``liftpulse`` importable in Python workers that run grouped tasks.

    Clusters normally install the package on every node; when a worker
    cannot import it (for example a local session started from another
    folder), the package is zipped once per SparkContext into the shared
    checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_liftpulse_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_path(spark, "pyfiles", unique=True)
    if "://" in target and not target.startswith("file:"):
        sc._liftpulse_shipped = True
        return
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    path = os.path.join(local, "liftpulse.zip")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(path)
    sc._liftpulse_shipped = True


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    The rows are persisted while the checkpoint is written, so the plan runs
    once (a bare checkpoint computes it twice: once for the action and once
    for the write), then the cache is released.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
