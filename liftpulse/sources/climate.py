"""Daily climate archives to daily weather rows.

Archive members arrive as lines (``archive, member, line_no, content``) of
Latin-1 text.  Per archive the first ``produkt_klima_tag*`` member is read:
``;``-separated, space-padded, header on line 1.  Columns are found by header
name, so absent columns give NULLs.  All work is column expressions over the
line table, partitioned by archive member; nothing is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftpulse.functions import join_dimension
from liftpulse.operators.tables import first_per_key, upsert
from liftpulse.sources.weather import DAILY_COLUMNS

PRODUCT_PREFIX = "produkt_klima_tag"
# Missing-value markers of the archives.
MISSING_VALUES = (-999, -9999)
# Archive column -> daily weather column.
MEASURES = {"TMK": "temperature_avg", "TXK": "temperature_max", "TNK": "temperature_min",
            "RSK": "precipitation", "FM": "wind_speed", "SDK": "sunshine_min"}
WEATHER_MEASURES = ["temperature_min", "temperature_max", "temperature_avg", "precipitation",
                    "wind_speed", "sunshine_min"]


def product_members(lines: DataFrame) -> DataFrame:
    """The member read from each archive: the first product member by name."""
    return (lines.where(F.col("member").startswith(PRODUCT_PREFIX))
            .groupBy("archive").agg(F.min("member").alias("member")))


def archives_without_product(lines: DataFrame) -> DataFrame:
    """Archives that hold no product member; they load nothing."""
    archives = lines.select("archive").distinct()
    return archives.join(product_members(lines), "archive", "left_anti")


def _cells(lines: DataFrame) -> DataFrame:
    text = F.decode(F.col("content"), "ISO-8859-1")
    return lines.select("archive", "member", "line_no",
                        F.transform(F.split(text, ";"), lambda c: F.trim(c)).alias("cells"))


def _number(cell) -> F.Column:
    v = cell.try_cast("decimal(18,4)")
    return F.when(v.isin(*MISSING_VALUES), F.lit(None)).otherwise(v)


def read_climate(lines: DataFrame) -> DataFrame:
    """Normalised rows of all product members, with the archive they came from."""
    chosen = join_dimension(lines, product_members(lines), ["archive", "member"], "left_semi")
    cells = _cells(chosen)
    header = (cells.where(F.col("line_no") == 1)
              .select("archive", "member", F.col("cells").alias("header")))
    data = cells.where(F.col("line_no") > 1)
    rows = join_dimension(data, header, ["archive", "member"])

    def col(name):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.get(F.col("cells"), pos - 1))

    day = F.try_to_timestamp(col("MESS_DATUM"), F.lit("yyyyMMdd"))
    vals = {k: _number(col(k)) for k in MEASURES}
    return rows.select(
        "archive",
        (day + F.expr("INTERVAL 12 HOURS")).alias("time"),
        vals["TNK"].cast("double").alias("temperature_min"),
        vals["TXK"].cast("double").alias("temperature_max"),
        vals["TMK"].cast("double").alias("temperature_avg"),
        vals["RSK"].cast("double").alias("precipitation"),
        F.round(vals["FM"] * F.lit(3.6).cast("decimal(4,1)"), 1).cast("double").alias("wind_speed"),
        F.bround(vals["SDK"] * 60, 0).cast("int").alias("sunshine_min"),
    ).where(F.col("time").isNotNull())


def climate_daily(lines: DataFrame, station_id: str) -> DataFrame:
    """Archive rows as daily weather rows, the recent ('_akt') archive winning."""
    rows = read_climate(lines).select(
        "*",
        F.lit(station_id).alias("station_id"),
        F.lit(None).cast("int").alias("icon"),
        F.lit("dwd_opendata").alias("source"),
        F.when(F.col("archive").contains("_akt"), 1).otherwise(0).alias("archive_rank"))
    return rows


def observed_days(lines: DataFrame, station_id: str) -> DataFrame:
    """One row for each day that an archive holds, the same that :func:`import_climate` writes."""
    return first_per_key(climate_daily(lines, station_id), ["time", "station_id"],
                         [F.col("archive_rank").desc(), F.col("archive").desc()])


def import_climate(daily: DataFrame, lines: DataFrame, station_id: str) -> DataFrame:
    """The daily weather table after upserting the archives over ``daily``.

    A matched (time, station) takes the six archive measures, NULLs included,
    and keeps its icon and source; new rows have icon NULL and source
    ``dwd_opendata``.  The historical archive applies first, the recent last.
    """
    batch = climate_daily(lines, station_id)
    return upsert(daily.select(*DAILY_COLUMNS), batch, ["time", "station_id"],
                  [F.col("archive_rank"), F.col("archive")], WEATHER_MEASURES)
