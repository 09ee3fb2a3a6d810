"""Comparing a Spark DataFrame with DuckDB's answer to reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ["conn_archive", "log_messages", "spool_lines", "range_requests", "watch_requests"]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset, else a short description."""
    e, a = Counter(expected), Counter(actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return (
        f"expected {len(expected)} rows, got {len(actual)}; "
        f"missing {missing}; unexpected {extra}"
    )
