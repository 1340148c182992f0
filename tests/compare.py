"""Compare a Spark result with the same report computed by DuckDB from the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("titles", "titles_loaded", "layoffs", "menu_items", "order_details", "lineitem", "orders", "part", "customer", "nation", "events")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        # Sums of fractions depend on their order in the last of their 16 digits.
        return None if math.isnan(v) else round(float(f"{v:.13g}"), 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, data_dir: str, sql: str, ordered_by: str | None = None) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    names, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == names, (df.columns, names)
    left, right = normalise(got), normalise(expected)
    if left != right:
        missing = list((right - left).elements())[:5]
        extra = list((left - right).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}")
    if ordered_by:
        idx = df.columns.index(ordered_by)
        assert [_norm(r[idx]) for r in got] == [_norm(r[idx]) for r in expected]
    return len(got)
