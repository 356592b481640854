"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, Row

from tests.conftest import FLEET_TABLES


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple((x is None, repr(x)) for x in row))


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FLEET_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    spark_cols = df.columns
    spark_rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, rows = duck_rows(sql, folder)
    assert spark_cols == cols, f"columns differ: {spark_cols} vs {cols}"
    a = sorted(spark_rows, key=_key)
    b = sorted(rows, key=_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_spark}; "
                             f"only in SQL: {only_duck}")
