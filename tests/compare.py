"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def normalize(v):
    """Plain Python values: Rows and dicts to sorted tuples, lists kept in order."""
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, normalize(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def as_multiset(rows, cols):
    out = {}
    for r in rows:
        k = tuple(normalize(r[c]) for c in cols)
        out[k] = out.get(k, 0) + 1
    return out


def assert_same(df, data_dir: str, sql: str, show: int = 5):
    cols, expected = duck(data_dir, sql)
    got = spark_rows(df)
    assert list(df.columns) == cols, (df.columns, cols)
    a, b = as_multiset(got, cols), as_multiset(expected, cols)
    if a != b:
        only_spark = [k for k in a if a[k] != b.get(k)][:show]
        only_duck = [k for k in b if b[k] != a.get(k)][:show]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(expected)} reference rows\n"
            f"spark only: {only_spark}\nreference only: {only_duck}"
        )
