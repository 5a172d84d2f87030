"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ["reading_docs", "weather_docs", "station_catalog", "stg_air_quality"]


def duckdb_connection(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(v):
    """Comparable plain value: UTC-naive times, floats, tuples for rows and lists."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        return (1, repr(v))
    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when equal)."""
    left = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(normalise(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if not close(a, b):
            problems.append(f"spark {a}\n duck  {b}")
            if len(problems) >= limit:
                break
    return problems
