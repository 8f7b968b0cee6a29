"""Load the exported source tables and the change feed from Parquet.

Each table is read with its declared schema, so a projection later in a
plan reaches the scan as a pruned ``ReadSchema`` and filters as
``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docweave.functions.documents import conform_to_schema
from docweave.schema import EXPORTED, TABLES, Tables
from docweave.session import new_work_dir

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table with its declared column order and types."""
    spec = TABLES[name]
    rows = spark.read.parquet(table_path(data_dir, name)).select(*spec.column_names)
    return conform_to_schema(rows, spec.schema)


def load_tables(spark: SparkSession, data_dir: str, names=None) -> Tables:
    """The exported tables as lazy DataFrames (nothing is read until an action)."""
    return Tables({n: load_table(spark, data_dir, n) for n in (names or EXPORTED)})


FEED_GLOB = "change_feed*.parquet"


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured change feed: broker records with binary key and value.

    Every ``change_feed*.parquet`` file or folder of ``data_dir`` is read, the
    same files a feed stream over the folder picks up.
    """
    return spark.read.schema(FEED_SCHEMA).parquet(os.path.join(data_dir, FEED_GLOB))


def feed_stream(spark: SparkSession, data_dir: str | None = None, transport: str = "parquet", **options) -> DataFrame:
    """The change feed as an unbounded stream of broker records, read from its beginning.

    With ``data_dir``, its ``change_feed*`` files of the format ``transport`` are
    read.  Without it, ``transport`` is a source that needs no path and has the
    same columns, such as ``feed_stream(spark, transport="kafka",
    subscribePattern="postgres.public.*", startingOffsets="earliest",
    **{"kafka.bootstrap.servers": ...})``.
    """
    reader = spark.readStream.format(transport).options(**options)
    if data_dir is None:
        return reader.load().select(*FEED_SCHEMA.names)
    return reader.schema(FEED_SCHEMA).load(os.path.join(data_dir, f"change_feed*.{transport}"))


def load_feed_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed from a copy split by topic, for jobs that need many of its tables.

    The feed is read once; each table then reads the files of its own topic only.
    """
    path = new_work_dir(spark, "feed")
    load_feed(spark, data_dir).write.partitionBy("topic").parquet(path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)
