"""Comparison helpers: Spark results against DuckDB queries of the expected results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["connector_tables", "crm_properties", "ticket_feed", "ticket_events", "crm_changes",
          "crm_archive", "export_lines", "metric_queries", "metric_results", "branch_snapshots",
          "landed_pages", "object_pages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A value in a form equal across Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value == value.to_integral() else str(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, dict):
        return ("m", tuple(sorted((norm(k), norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    if isinstance(value, (list, tuple)):
        return ("a", tuple(norm(v) for v in value))
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, sql: str, root: str):
    rel = duck(root).sql(sql)
    assert sorted(rel.columns) == sorted(df.columns), (rel.columns, df.columns)
    got = spark_rows(df.select(*rel.columns))
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
    if got != want:
        g, w = Counter(got), Counter(want)
        only_got = list((g - w).elements())[:5]
        only_want = list((w - g).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\n"
                             f"only in result: {only_got}\nonly expected: {only_want}")
