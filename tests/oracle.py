"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TRACKER_TABLES = ["categories", "search_keywords", "scrape_runs", "target_outcomes", "raw_pages",
                  "page_items", "listings", "category_snapshots", "search_snapshots", "keyword_items"]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRACKER_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if isinstance(value, dt.datetime):
        # Naive values from Spark are local wall clock; timestamp() inverts that.
        return round(value.timestamp() * 1e6)
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def rows_of_duck(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(location)
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(canon(v) for v in row) for row in rel.fetchall()]


def assert_same(df, location: str, sql: str, limit: int = 5) -> int:
    """Multiset equality of rows; column names must match too."""
    names, expected = rows_of_duck(location, sql)
    assert list(df.columns) == list(names), (df.columns, names)
    got = rows_of_spark(df)
    a, b = collections.Counter(got), collections.Counter(expected)
    if a != b:
        extra = list((a - b).items())[:limit]
        lacking = list((b - a).items())[:limit]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; spark only: {extra}; duckdb only: {lacking}")
    return len(got)
