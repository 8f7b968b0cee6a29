"""Snapshot events: every existing row as a change event, as a capture connector emits on first start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.schema import TABLES, Tables


def row_json(df: DataFrame, spec) -> F.Column:
    """The row as JSON text: every column by name, NULL as null, dates as day numbers."""
    fields = []
    for c, t in spec.columns:
        v = F.col(c)
        if isinstance(t, T.DateType):
            v = F.unix_date(v)
        fields.append(v.alias(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def snapshot_events_of(df: DataFrame, name: str) -> DataFrame:
    """Snapshot read events (op r, no before image) for one table."""
    spec = TABLES[name]
    return df.select(
        F.lit(spec.topic).alias("topic"),
        F.col(spec.key).cast("bigint").alias("pk"),
        F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before"),
        row_json(df, spec).alias("after"),
    )


def snapshot_events(tables: Tables) -> DataFrame:
    """Snapshot events of every table in ``tables``."""
    parts = [snapshot_events_of(df, n) for n, df in tables.frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_records(events: DataFrame) -> DataFrame:
    """Events as broker records: key ``{"<pk field>": n}`` and the JSON envelope as value."""
    key_field = F.when(F.col("topic").endswith(".restaurant_service") | F.col("topic").endswith(".restaurant_address"),
                       F.lit("restaurant_id")).otherwise(F.lit("id"))
    key = F.to_json(F.map_from_arrays(F.array(key_field), F.array(F.col("pk"))))
    now = F.unix_millis(F.current_timestamp()).cast("string")
    envelope = F.concat(
        F.lit('{"before":null,"after":'), F.col("after"), F.lit(',"source":{"snapshot":"true","ts_ms":'), now,
        F.lit('},"op":"r","ts_ms":'), now, F.lit("}"),
    )
    return events.select(
        key.cast("binary").alias("key"), envelope.cast("binary").alias("value"), "topic",
    )


def record_events(records: DataFrame) -> DataFrame:
    """Snapshot events as read back from their records."""
    value = F.from_json(F.col("value").cast("string"), "before string, after string, op string")
    pk = F.regexp_extract(F.col("key").cast("string"), r"-?\d+", 0).cast("bigint")
    return records.select("topic", pk.alias("pk"), value.alias("e")).select("topic", "pk", "e.op", "e.before", "e.after")
