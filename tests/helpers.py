"""Comparing result rows regardless of order and container types."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

LANDED_TABLES = (
    "api_account",
    "field_list",
    "group_list",
    "pull_marks",
    "version_maps",
    "deletion_logs",
    "collection_records",
    "item_records",
)


def plain(value):
    """A hashable, comparable form of one cell."""
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((plain(k), plain(v)) for k, v in value.items()))
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(plain(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` with each landed table of ``folder`` as a view; (columns, rows)."""
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def spark_rows(df, columns):
    return df.select(*columns).collect()
