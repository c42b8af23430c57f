"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ["customer_feed", "employee_feed", "product_feed", "order_feed",
               "order_archive_feed", "order_drops", "employment_feed"]


def duck_connection(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return format(Decimal(v).normalize(), "f")
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, drop=("loaded_at",)):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def duck_rows(con, sql: str, cols):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(r[i] for i in idx) for r in rows]


def assert_same_rows(df, con, sql: str, drop=("loaded_at",)):
    srows, cols = spark_rows(df, drop)
    drows = duck_rows(con, sql, cols)
    s, d = normalized(srows), normalized(drows)
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{len(only_s)} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{len(only_d)} only in reference, e.g. {list(only_d)[:3]}")
