"""Comparison helpers: run a plain-SQL statement in DuckDB over the same Parquet tables
and compare its rows with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ad_insights", "campaign_snapshots", "ad_snapshots", "audience_demographics", "audience_locations",
          "exchange_rates", "touchpoints", "purchases")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, ignore=("_loaded_at",), limit_report=5):
    columns = [c for c in spark_df.columns if c not in ignore]
    got = sorted(rows_of_spark(spark_df, columns), key=_key)
    want = sorted(rows_of_duck(con, sql, columns), key=_key)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:limit_report]
        missing = [r for r in want if r not in got_set][:limit_report]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\ncolumns {columns}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
    return len(got)
