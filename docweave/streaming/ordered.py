"""Results that depend on the order of the feed, carried from one micro-batch to the next.

Batches follow each other in offset order within a partition, as brokers deliver them;
records that come again are recognised by their offset and have no effect.  Every batch writes
folders of its own and reads only those of earlier batches, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.arrays import repeated_values
from docweave.operators.sequence import clamped_end, walk_summary
from docweave.plans.feed_jobs import late_records, link_additions, link_changes
from docweave.session import new_work_dir
from docweave.sinks import KeyedStore, batch_ids, complete_folders
from docweave.sources import feed as feedlib
from docweave.sources.tables import feed_stream, load_table
from docweave.streaming.feed_stream import CountedOffsets

START = -1  # the batch that holds the exported table


def run_batches(feed: DataFrame, process: Callable[[DataFrame, int], None], root: str) -> None:
    """Process ``feed`` until caught up; the same ``root`` resumes it."""
    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()


class LateRecords:
    """Writes every record that is older than an earlier one of its partition to a side table.

    Between batches only the newest timestamp of each partition is carried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, os.path.join(root, "late")
        self.offsets = CountedOffsets(spark, root)
        self.newest = KeyedStore(spark, os.path.join(root, "newest"), ["topic", "partition"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = self.offsets.new(batch.select(*feedlib.RECORD_ID, "timestamp"), batch_id)
        earlier = complete_folders(self.spark, self.newest.folder, before=batch_id)
        newest = self.newest.read(earlier) if earlier else None
        late_records(records, newest=newest).write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch_id}"))
        seen = records.select("topic", "partition", F.col("timestamp").alias("newest"))
        seen = seen if newest is None else seen.unionByName(newest)
        self.newest.write(seen.groupBy("topic", "partition").agg(F.max("newest").alias("newest")), batch_id)
        self.offsets.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder).drop("batch")


def late_records_stream(spark: SparkSession, data_dir: str, root: str | None = None, **options) -> DataFrame:
    """Late records of the feed, found batch by batch."""
    root = root or new_work_dir(spark, "late")
    late = LateRecords(spark, root)
    run_batches(feed_stream(spark, data_dir, **options), late.process, root)
    return late.read()


class IngredientLinks:
    """Each dish's ingredients under additions and retractions.

    A batch stores two numbers for each dish and ingredient that it touches: the sum of its additions and
    retractions and the lowest running sum.  Readers chain them, so no batch reads what is stored.
    """

    KEYS = ["dish_id", "ingredient_id"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, os.path.join(root, "links")
        self.offsets = CountedOffsets(spark, root)

    def _write(self, log: DataFrame, batch_id: int) -> None:
        summary = walk_summary(log, self.KEYS, "_seq", "_sign")
        summary.write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch_id}"))

    def start(self, bridge: DataFrame) -> None:
        """Begin with the exported bridge table; done once."""
        if START not in batch_ids(self.spark, self.folder):
            self._write(link_additions(bridge), START)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._write(link_changes(self.offsets.new(batch, batch_id)), batch_id)
        self.offsets.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Per dish its ingredient ids, each as often as it is linked, ascending; NULL when none is left."""
        parts = F.sort_array(F.collect_list(F.struct("batch", "total", "lowest")))
        counts = self.spark.read.parquet(self.folder).groupBy(*self.KEYS).agg(clamped_end(parts).alias("count"))
        counts = counts.withColumn("count", F.when(F.col("ingredient_id").isNull(), 0).otherwise(F.col("count")))
        return repeated_values(counts, ["dish_id"], "ingredient_id").withColumnRenamed("values", "ingredient_ids")


def ingredient_multiset_stream(spark: SparkSession, data_dir: str, root: str | None = None, **options) -> DataFrame:
    """Each dish's linked ingredient ids, kept current from new changes alone."""
    root = root or new_work_dir(spark, "links")
    links = IngredientLinks(spark, root)
    links.start(load_table(spark, data_dir, "dish_ingredient"))
    feed = feedlib.relation_for(feed_stream(spark, data_dir, **options), "dish_ingredient")
    run_batches(feed, links.process, root)
    return links.read()
