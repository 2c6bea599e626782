"""Landed floor-history CSV files, one row per text line.

A file is named after its lift (``<name>.csv``); line 1 is the header
``Timestamp;FLOOR`` and every other line is ``yyyy-MM-dd HH:mm:ss;<floor>``
without a zone.  Parsing is per line and fully columnar, so files of any size
spread over the cluster; the per-file de-duplication of (time, floor) is one
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
MAX_STORED_FLOOR = 100


def lift_name_of(path: F.Column) -> F.Column:
    """The lift name of a file path: the file name without ``.csv``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.csv$", "")


def parse_lines(lines: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Data lines with parsed time and floor and a ``status`` per line.

    ``status`` is ``bad`` for an empty or unparseable time or floor, or a
    negative floor; ``ok`` otherwise.  Times are read in ``source_tz``.
    """
    data = lines.where(F.col("line_no") != 1)
    pos = F.instr(F.col("line"), ";")
    time_text = F.trim(F.when(pos > 0, F.expr("substring(line, 1, instr(line, ';') - 1)")))
    floor_text = F.trim(F.when(pos > 0, F.expr("substring(line, instr(line, ';') + 1)")))
    local = F.try_to_timestamp(time_text, F.lit(TIME_FORMAT))
    time = local if source_tz == "UTC" else F.to_utc_timestamp(local, source_tz)
    floor = F.when(floor_text.rlike(INTEGER_TEXT), floor_text.try_cast("decimal(38,0)"))
    parsed = data.select("file_path", "line_no", lift_name_of(F.col("file_path")).alias("lift_name"),
                         time.alias("time"), floor.alias("floor_value"))
    ok = F.col("time").isNotNull() & F.col("floor_value").isNotNull() & (F.col("floor_value") >= 0)
    return parsed.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("bad")))


def clean_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines, one per (file, time, floor): the lowest line number wins.

    ``quarantine`` marks floors above the stored range.
    """
    ok = parsed.where(F.col("status") == "ok")
    kept = (ok.groupBy("file_path", "lift_name", "time", "floor_value")
            .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")))
    return kept.withColumn("quarantine", F.col("floor_value") > MAX_STORED_FLOOR)
