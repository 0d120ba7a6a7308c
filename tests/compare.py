"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def _plain(value, sort_arrays: bool = False):
    if isinstance(value, Row):
        return tuple(_plain(v, sort_arrays) for v in value)
    if isinstance(value, dict):
        return tuple(_plain(v, sort_arrays) for v in value.values())
    if isinstance(value, (list, tuple)):
        items = [_plain(v, sort_arrays) for v in value]
        if sort_arrays:
            items = sorted(items, key=repr)
        return tuple(items)
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(tables_dir: str, sql: str, sort_arrays: bool = False) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_plain(v, sort_arrays) for v in r) for r in rows)


def spark_rows(df: DataFrame, sort_arrays: bool = False) -> Counter:
    return Counter(tuple(_plain(v, sort_arrays) for v in r) for r in df.collect())


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str, sort_arrays: bool = False) -> None:
    got = spark_rows(df, sort_arrays)
    want = duckdb_rows(tables_dir, sql, sort_arrays)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
