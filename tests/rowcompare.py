"""Compare Spark and DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = [
    "log_lines", "tsv_requests", "site_files", "accounts", "saved_reports",
    "saved_searches", "purge_requests",
]


def normalise(value):
    """Plain, hashable Python values: Rows and dicts become tuples, times naive UTC."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def difference(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; else a short description of what differs."""
    a, b = collections.Counter(left), collections.Counter(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{len(left)} vs {len(right)} rows; "
        f"only in first: {only_a!r}; only in second: {only_b!r}"
    )
