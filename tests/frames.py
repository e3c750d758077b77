"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FEEDS = ["client_feed", "account_feed", "card_feed", "blacklist_feed", "transfer_feed",
         "card_tx_feed", "decision_rules", "name_lists", "crawl_documents"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bool, int, str)):
        return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]


def _key(row: tuple):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return sdf.columns, [tuple(_norm(x) for x in r) for r in sdf.collect()]


def assert_same(sdf, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """Same column names and the same multiset of rows (floats within ``rel``)."""
    cols, got = spark_rows(sdf)
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert cols == names, f"columns differ: {cols} vs {names}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), \
            f"row differs:\n spark  {g}\n duckdb {w}"
    return len(got)
