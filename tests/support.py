"""Helpers for comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "flowers", "flower_lines", "house_lines", "body_lines", "rating_lines", "rain_lines", "review_lines",
    "movie_ratings", "feature_vectors", "lineitem",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if isinstance(x, (tuple, dt.date)) else (1, x) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, sort_by=None) -> None:
    """Same columns, same multiset of rows, floats equal within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    key_cols = sort_by or cols
    g = sorted(rows_of(got, cols), key=lambda r: _key([r[cols.index(c)] for c in key_cols]))
    e = sorted(rows_of(expected, cols), key=lambda r: _key([r[cols.index(c)] for c in key_cols]))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b, rel), f"row {a} != expected {b}"
