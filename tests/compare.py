"""Comparison of Spark results with DuckDB results, value by value."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np

SQL_DIR = Path(__file__).resolve().parents[1] / "shopstream" / "plans" / "sql"
TABLES = ["click_records", "cart_events", "order_events", "user_changes", "article_changes", "article_feed", "app_clicks"]


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, np.generic):
        return normalise(v.item())
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(normalise(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(tables_dir: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return canonical(con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall())


def spark_rows(df) -> list[tuple]:
    return canonical(df.collect())


def diff(a: list[tuple], b: list[tuple], limit: int = 3) -> str:
    sa, sb = set(a), set(b)
    return f"{len(a)} vs {len(b)} rows; only spark {sorted(sa - sb, key=repr)[:limit]}; only duckdb {sorted(sb - sa, key=repr)[:limit]}"
