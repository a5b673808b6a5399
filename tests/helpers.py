"""Comparing Spark results with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def ordered_rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def ordered_rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
