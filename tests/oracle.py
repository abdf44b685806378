"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("taxi_trips", "taxi_zones", "chart_rows", "chart_world")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return normalized(duck(data_dir).sql(sql).fetchall())


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows (as multisets, or in order); returns the row count."""
    got = normalized(tuple(r) for r in df.collect())
    want = sql_rows(data_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: Spark {g} != SQL {w}"
    return len(got)
