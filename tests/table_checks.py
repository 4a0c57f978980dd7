"""Comparison of DataFrames with SQL over the same tables, run on DuckDB.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from ``TEST_DATA_DIR``."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "indicator_wide", "gdp_wide", "catalog_lines", "slab_depth", "slab_strike",
    "plate_motion", "gps_lines", "cloud_lines", "coral_samples",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _key(r):
    return tuple("" if x is None else (f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r)


def close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, base_dir: str, sql: str, rel=1e-6):
    """The DataFrame holds the same rows as the SQL over DuckDB, in any order."""
    cols, expected = duck_rows(base_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    assert len(got) == len(expected)
    got.sort(key=_key)
    expected.sort(key=_key)
    for a, b in zip(got, expected):
        assert close(list(a), list(b), rel), (a, b)
