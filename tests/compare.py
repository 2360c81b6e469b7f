"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from vialtrack.schemas import TABLES


def normalise(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in records)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def assert_same(df, sql: str, folder: str, con=None):
    con = con or duck(folder)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    assert df.columns == expected_cols, f"columns {df.columns} != {expected_cols}"
    got = rows_of(df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
