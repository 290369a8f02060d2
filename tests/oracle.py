"""Comparing a DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("speed_feed", "legacy_feed", "spring_feed", "segment_map")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert ``df`` equals the SQL result as a multiset of rows; returns the row count."""
    names, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), (len(g), len(e))
    mismatches = [(a, b) for a, b in zip(g, e) if not _same(a, b, rel)]
    assert not mismatches, mismatches[:5]
    return len(g)


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    """Two row collections are equal as multisets, doubles to a relative tolerance."""
    g = normalized([tuple(r) for r in got])
    e = normalized([tuple(r) for r in expected])
    assert len(g) == len(e), (len(g), len(e))
    bad = [(a, b) for a, b in zip(g, e) if not _same(a, b, rel)]
    assert not bad, bad[:3]
