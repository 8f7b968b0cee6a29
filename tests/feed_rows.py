"""Build small broker records for tests.  All rows here are made up for the tests."""

import datetime as dt
import json

from docweave.sources.tables import FEED_SCHEMA

BASE = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def envelope(op, before=None, after=None, commit_ms=1709337600000, capture_ms=None):
    return json.dumps({"before": before, "after": after, "source": {"ts_ms": commit_ms}, "op": op,
                       "ts_ms": capture_ms if capture_ms is not None else commit_ms + 500})


def record(table, offset, value, partition=0, key=None, minutes=None, key_field="id"):
    pk = None
    if value is not None:
        try:
            env = json.loads(value)
            pk = (env.get("after") or env.get("before") or {}).get(key_field)
        except (ValueError, AttributeError):
            pk = None
    k = key if key is not None else json.dumps({key_field: pk})
    ts = BASE + dt.timedelta(minutes=offset if minutes is None else minutes)
    return (k.encode(), value.encode() if isinstance(value, str) else value, f"postgres.public.{table}",
            partition, offset, ts)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)
