"""Row-by-row comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from riskloom.sources.tables import TABLE_NAMES


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        f = os.path.join(path, f"{name}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def assert_matches(spark_df, sql: str, path: str, key=None, rel=1e-9, abs_=1e-6):
    """Spark DataFrame equals DuckDB result: same columns, same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(path).sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    sort_cols = key or cols

    def sort_key(r):
        return tuple((x is None, str(x)) for x in r)

    g = sorted(rows_of(got, cols), key=lambda r: sort_key([r[cols.index(c)] for c in sort_cols]))
    w = sorted(rows_of(want, cols), key=lambda r: sort_key([r[cols.index(c)] for c in sort_cols]))
    bad = []
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not _same(a, b, rel, abs_):
                bad.append((c, rg[: len(sort_cols)] if key else None, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
