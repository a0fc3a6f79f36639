"""The tables as DuckDB views, and row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

from racefold.sources.tables import TABLES, table_path


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = table_path(base, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(t):
    return repr(t)


def spark_rows(df):
    return [norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    if got != want:
        gs, ws = set(map(_key, got)), set(map(_key, want))
        only_got = [g for g in got if _key(g) not in ws][:5]
        only_want = [w for w in want if _key(w) not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\n"
            f"only in spark: {only_got}\nonly in duckdb: {only_want}")
