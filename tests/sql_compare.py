"""Helpers to compare a job's DataFrame with a reference SQL query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["feed_records", "feed_pages", "stored_notifications", "holdout_scores", "sync_state",
          "model_registry", "evaluations", "model_coefficients", "keyword_weights"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    result = con.execute(sql)
    return Counter(tuple(_value(v) for v in row) for row in result.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}")
