"""Read the corpus tables and map functions over their rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import new_work_dir
from docweave.sources.tables import table_path


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def map_batches(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """Apply ``fn(record batch) -> record batch`` to every Arrow batch, without a shuffle."""
    return df.mapInArrow(lambda batches: (fn(b) for b in batches), schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The written table outlives lost executors, is computed once however often it
    is used, and has a known size, from which Spark chooses between join methods.
    """
    path = new_work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chosen_rows(df: DataFrame, key: str, limit: int) -> list:
    """At most ``limit`` rows for the driver, chosen by a hash of ``key`` and their content: the same ones in every run.

    The last hash to be taken is found from the keys alone, so whole rows leave only the tasks that hold a chosen one.
    """
    order = F.xxhash64(key)
    last = df.select(order.alias("order")).orderBy("order").limit(limit).agg(F.max("order")).first()[0]
    if last is None:
        return []
    return df.where(order <= last).orderBy(order, F.xxhash64(*df.columns)).limit(limit).collect()
