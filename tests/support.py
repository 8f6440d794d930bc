"""Helpers shared by the tests: sessions, data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("name_lines", "name_fields", "name_clean", "office_lines", "register_lines")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalize_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def duckdb_rows(sql: str, folder: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, digits: int = 6) -> str:
    """Empty string when the two results are equal as multisets, else a short report."""
    a, b = normalize_rows(spark_result, digits), normalize_rows(duck_result, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"spark={sum(a.values())} duckdb={sum(b.values())} only_spark={only_a} only_duckdb={only_b}"
