"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per ``<name>.parquet`` in ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if v is pd.NaT or v is pd.NA:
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
        # pandas turns a DuckDB DATE into a midnight timestamp; compare dates that way.
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sortable(x):
    if isinstance(x, float):
        return x if x.is_integer() else float(f"{x:.6g}")
    if isinstance(x, list):
        return str([_sortable(y) for y in x])
    if isinstance(x, int) and not isinstance(x, bool):
        return float(x)
    return x


def _key(row):
    return tuple((x is None, "num" if isinstance(x, (int, float)) else str(type(x)), _sortable(x))
                 for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b, strict=True))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
                     abs_: float = 1e-9, check_names: bool = True) -> None:
    """Same columns and the same multiset of rows, floats compared with tolerance."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    if check_names:
        assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got), key=_key)
    w = sorted(rows_of(want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w, strict=True)):
        ok = len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b, strict=True))
        assert ok, f"row {i} differs:\n spark  {a}\n duckdb {b}"
