"""Statistics of the change feed kept by a stream, each record counted once.

Capture timestamps can step back by days within a partition, so no watermark
may drop a record, and redelivered records have to be recognised however late
they come.  The stream therefore remembers every offset it has counted, as one
bit in a bitmap per topic, partition and block of offsets, instead of one state
row per record.

Each micro-batch writes two folders of its own: its bitmaps and its partial
aggregates.  A replayed batch overwrites both and looks only at the bitmaps of
earlier batches, so a restarted query counts nothing twice.  Readers merge the
partial aggregates.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.arrays import bit_is_set
from docweave.session import new_work_dir
from docweave.sinks import batch_ids
from docweave.sources import feed as feedlib
from docweave.sources.tables import feed_stream

BLOCK = ["topic", "partition", "block"]


def offset_blocks(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as one bitmap per topic, partition and block of offsets."""
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen"))


def without_seen(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """``records`` whose offsets are not set in ``blocks``, which may hold several bitmaps of a block."""
    merged = blocks.groupBy(*BLOCK).agg(F.bitmap_or_agg("seen").alias("_seen"))
    counted = bit_is_set(F.col("_seen"), F.bitmap_bit_position("offset"))
    joined = records.withColumn("block", F.bitmap_bucket_number("offset")).join(merged, BLOCK, "left")
    return joined.where(F.col("_seen").isNull() | ~counted).select(*records.columns)


class CountedOffsets:
    """The offsets that a stream has counted, as one folder of bitmaps for each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, os.path.join(root, "offsets")

    def new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` of records that no batch before ``batch_id`` has counted."""
        earlier = [os.path.join(self.folder, f"batch={i}") for i in batch_ids(self.spark, self.folder) if i < batch_id]
        return without_seen(rows, self.spark.read.parquet(*earlier)) if earlier else rows

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the batch's offsets; its last step, as a batch without them is counted again."""
        offset_blocks(batch).write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch_id}"))


@dataclass(frozen=True)
class Statistic:
    """Sums and maxima of decoded feed records by some keys.

    All expressions are over the columns of ``parse_envelopes``; records for which
    ``where`` is not true are left out.
    """

    keys: dict[str, Column]
    sums: dict[str, Column]
    maxima: dict[str, Column] = field(default_factory=dict)
    where: Column | None = None

    def rows(self, records: DataFrame) -> DataFrame:
        """The values of each record, each record once; only these are shuffled, not the payloads."""
        env = feedlib.parse_envelopes(records)
        env = env if self.where is None else env.where(self.where)
        # Prefixed, as a key may have the name of a column of the record id.
        values = [c.alias(f"_{n}") for n, c in {**self.keys, **self.sums, **self.maxima}.items()]
        return feedlib.dedupe_decoded(env.select(*feedlib.RECORD_ID, *values), feedlib.RECORD_ID)

    def aggregate(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        return rows.groupBy(*[F.col(prefix + k).alias(k) for k in self.keys]).agg(
            *[F.sum(prefix + n).alias(n) for n in self.sums], *[F.max(prefix + n).alias(n) for n in self.maxima])


class StatisticStore:
    """A statistic's partial aggregates and the offsets they cover, one folder each per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, statistic: Statistic):
        self.spark, self.statistic = spark, statistic
        self.folder, self.offsets = os.path.join(root, "partial"), CountedOffsets(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.offsets.new(self.statistic.rows(batch), batch_id)
        self.statistic.aggregate(rows, "_").write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch_id}"))
        self.offsets.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self.statistic.aggregate(self.spark.read.parquet(self.folder))


def run_statistic(stream: DataFrame, statistic: Statistic, root: str) -> DataFrame:
    """Count ``stream`` until caught up and return the statistic; the same ``root`` resumes it."""
    store = StatisticStore(stream.sparkSession, root, statistic)
    query = (stream.writeStream.foreachBatch(store.process)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read()


def feed_rate() -> Statistic:
    """Records, tombstones and largest capture lag per topic and hour of capture time."""
    decodable = ~F.col("status").isin("tombstone", "malformed_json")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)  # whole hours in UTC in every time zone
    return Statistic(
        keys={"topic": F.col("topic"), "window_start": hour},
        sums={"records": F.lit(1), "tombstones": (F.col("status") == "tombstone").cast("int")},
        maxima={"max_lag_ms": F.when(decodable, F.unix_millis("timestamp") - F.col("commit_ms"))},
    )


def new_orders() -> Statistic:
    """Inserted orders and their amount per commit day (UTC) and restaurant."""
    return Statistic(
        keys={
            "day": F.date_from_unix_date(F.floor(F.col("commit_ms") / F.lit(86400000)).cast("int")),
            "restaurant_id": F.get_json_object("after", "$.restaurant_id").try_cast("bigint"),
        },
        sums={"inserted": F.lit(1), "amount": F.get_json_object("after", "$.total_amount").try_cast("bigint")},
        where=(F.col("status") == "ok") & (F.col("op") == "c"),
    )


def feed_rate_per_hour(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records per topic per capture hour, computed as a stream over the feed files."""
    return run_statistic(feed_stream(spark, data_dir), feed_rate(), root or new_work_dir(spark, "feed-rate"))


def new_orders_per_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Inserted orders per restaurant and commit day, computed as a stream over the feed files."""
    orders = feedlib.relation_for(feed_stream(spark, data_dir), "order")
    return run_statistic(orders, new_orders(), root or new_work_dir(spark, "new-orders"))
