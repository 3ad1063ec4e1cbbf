"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, pd.Timestamp) or (hasattr(v, "isoformat") and hasattr(v, "year")):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value // 1000)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return ("l", tuple(_norm(x) for x in list(v)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, Decimal):
        # All digits count, but not how many zeros end them.
        return ("s", f"{v.normalize():f}" if v else "0")
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def fetch(con, sql: str) -> pd.DataFrame:
    """Rows of a DuckDB statement as Python values (NULL stays None)."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def assert_same_rows(got, want) -> None:
    """Equal as multisets of rows, doubles within 1e-6 relative.

    ``got`` may be a Spark DataFrame; its rows are collected as Python
    values so that NULL stays NULL (``toPandas`` turns NULL integers to NaN).
    """
    if isinstance(want, str):
        raise TypeError("pass the DuckDB rows, not the statement")
    if hasattr(got, "collect"):
        got = pd.DataFrame([tuple(r) for r in got.collect()], columns=got.columns, dtype=object)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g = sorted(tuple(_norm(v) for v in r) for r in got.itertuples(index=False))
    w = sorted(tuple(_norm(v) for v in r) for r in want.itertuples(index=False))
    for a, b in zip(g, w):
        assert all(_close(p, q) for p, q in zip(a, b)), f"{a} != {b}"
