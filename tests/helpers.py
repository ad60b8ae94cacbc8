"""Result comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "edges", "flights", "airports", "airlines", "movies", "bigrams", "parcels", "applications",
    "counties", "states", "race_results", "patients",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str) -> None:
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"{g} != {w}"
