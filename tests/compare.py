"""Comparing result sets from Spark and DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("app_events", "installs", "tracker_clicks", "web_sessions", "ad_spend", "crm_orders", "spheres", "web_hits")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff_report(a: Counter, b: Counter, limit: int = 8) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"


def assert_same(df, con, sql: str) -> None:
    cols, a = rows_of_spark(df)
    b = rows_of_duck(con, sql, cols)
    assert a == b, diff_report(a, b)
