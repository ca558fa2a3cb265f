"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

BOOKSTORE_TABLES = ["book_orders", "customer_accounts", "customer_updates", "book_catalog",
                    "catalog_update_lines", "book_changes"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BOOKSTORE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict") and isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def assert_same(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None):
    con = duck(tables_dir)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == expected_cols, (got_cols, expected_cols)
    if columns:
        assert got_cols == [c.lower() for c in columns]
    want = bag(rel.fetchall())
    got = bag(spark_df.collect())
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"missing: {missing}\nextra: {extra}")
    return sum(got.values())
