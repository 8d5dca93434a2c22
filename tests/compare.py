"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

REL_TOL = 1e-6
ABS_TOL = 1e-9


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, float):
        return (3, float(f"{v:.6g}"))
    if isinstance(v, int):
        return (3, float(v))
    return (4, str(v))


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_matches(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    """Spark rows equal the SQL's rows (as multisets unless ``ordered``), floats within tolerance."""
    rel = con.sql(sql)
    expected_cols = [d[0] for d in rel.description]
    assert df.columns == expected_cols, f"columns differ:\n spark {df.columns}\n sql   {expected_cols}"
    got = [_norm(tuple(r)) for r in df.collect()]
    want = [_norm(tuple(r)) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, sql {len(want)}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"
    return len(got)
