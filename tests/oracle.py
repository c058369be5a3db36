"""Compare a Spark result with reference SQL run in DuckDB over the same
landed tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ("play_feed", "player_weeks", "landed_weeks", "refresh_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)), key=repr)


def _arrow_rows(table) -> list[tuple]:
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows and the
    same column names; returns the row count. Values travel through Arrow so
    that NULL, NaN and integer types stay distinct."""
    got = spark_df.toArrow()
    want = duck(data_dir).sql(sql).to_arrow_table()
    assert got.column_names == want.column_names, (got.column_names, want.column_names)
    a, b = _arrow_rows(got), _arrow_rows(want)
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
    return len(a)
