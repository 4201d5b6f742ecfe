"""Result comparison for tests: Spark DataFrames against DuckDB SQL.

Both sides become lists of normalized tuples (timestamps as UTC epoch
microseconds, dates as ISO text, floats rounded, NaN and null kept apart) and
are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return (
        f"rows {len(left)} vs {len(right)}; only in first: {only_l}; only in second: {only_r}"
    )
