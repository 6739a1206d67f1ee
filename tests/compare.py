"""Row-set comparison between a Spark DataFrame and DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["layoffs", "employees", "departments", "film", "film_category", "actor",
              "address", "store_customer", "inventory", "rental", "payment", "patients"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{places}g}")
    if isinstance(v, Decimal):
        return f"D{v.normalize():f}" if v == v.to_integral() else f"D{v.normalize()}"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 9):
    return [tuple(_norm(v, places) for v in row) for row in rows]


def sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def diff_rows(spark_rows, duck_rows, places: int = 9, ordered: bool = False):
    """Return a short description of the difference, or None when the rows agree."""
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    if a == b:
        return None
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return f"spark={len(a)} duck={len(b)} only_spark={only_a} only_duck={only_b}"
