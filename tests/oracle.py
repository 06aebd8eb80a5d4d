"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sell_in", "stocks", "products", "forecast_list", "model_forecasts", "manual_weights"]


def data_root(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([row.asDict(recursive=True) for row in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return _rows(recs, columns)


def close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, columns=None, rel=1e-6):
    """Row multisets equal up to float tolerance (rows sorted on both sides)."""
    columns = columns or df.columns
    left = spark_rows(df, columns)
    right = duck_rows(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not all(close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
