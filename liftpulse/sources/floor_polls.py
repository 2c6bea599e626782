"""Live floor polls: gateway bodies to (lift name, floor) elements.

A body is a JSON list of lift objects, or one object read as a one-element
list.  Each gateway names the dot paths of the lift name and floor (defaults
``name`` and ``currentFloor``) and may replace the name by a fixed one.  The
per-source paths come from the small ``poll_sources`` table by a checked
broadcast join, and are applied as column paths into a ``variant`` parse of
each element, so a body is parsed once.

Floors follow Python ``int()``: a JSON integer, a JSON number truncated
toward zero, or a string holding a signed integer (spaces allowed); ``"3.7"``
and other values drop the element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftpulse.functions import join_dimension

DEFAULT_NAME_PATH = "name"
DEFAULT_FLOOR_PATH = "currentFloor"


def poll_elements(polls: DataFrame, sources: DataFrame) -> DataFrame:
    """Every accepted element: ``source, received_at, pos, elevator_name, floor``."""
    body = F.btrim(F.col("body"), F.lit(" \t\r\n"))
    as_list = F.when(body.startswith("{"), F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    cfg = sources.select("source", "name_path", "floor_path", "fixed_name")
    rows = join_dimension(polls.select("source", "received_at", as_list.alias("items")), cfg,
                          "source", "left")
    items = rows.select(
        "source", "received_at", "fixed_name",
        F.concat(F.lit("$."), F.coalesce("name_path", F.lit(DEFAULT_NAME_PATH))).alias("np"),
        F.concat(F.lit("$."), F.coalesce("floor_path", F.lit(DEFAULT_FLOOR_PATH))).alias("fp"),
        F.posexplode(F.from_json("items", "array<variant>")).alias("pos", "v"))
    objects = items.where(F.schema_of_variant("v").startswith("OBJECT"))
    name = F.coalesce(F.col("fixed_name"), F.expr("try_variant_get(v, np, 'string')"))
    is_flag = F.expr("try_variant_get(v, fp, 'variant')").isNotNull() & (
        F.expr("schema_of_variant(try_variant_get(v, fp, 'variant'))") == "BOOLEAN")
    floor = F.when(~is_flag, F.expr("try_variant_get(v, fp, 'bigint')"))
    out = objects.select("source", "received_at", "pos", name.alias("elevator_name"),
                         floor.alias("floor"))
    return out.where(F.col("elevator_name").isNotNull() & F.col("floor").isNotNull())
