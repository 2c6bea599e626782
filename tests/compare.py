"""Helpers to compare Spark results with reference results as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    out = [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False)]
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 6) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(df.columns), rows_of(pdf, list(df.columns), digits)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            path = os.path.join(root, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    pdf = con.execute(sql).fetchdf()
    return rows_of(pdf, columns, digits)


def assert_same_rows(left: list[tuple], right: list[tuple], label: str = "") -> None:
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        assert a == b, f"{label}: first difference {a} != {b}"
