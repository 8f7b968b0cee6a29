"""Customer and address change records captured within 30 days of each other.

Every pair has to be found, also with records that arrive late, so no watermark may
drop a record and the join has to remember all of them.  They lie on disk, in folders by
the 30 days in which they were captured.  A micro-batch adds its records there and reads only the
same and the neighbouring 30 days, so its memory does not grow with the feed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.documents import pair_documents
from docweave.operators.joins import interval_join
from docweave.schema import TABLES
from docweave.session import new_work_dir
from docweave.sinks import RecordLog, append_batch, console, tee
from docweave.sources import feed as feedlib
from docweave.sources.tables import feed_stream

BAND = dt.timedelta(days=30)
CUSTOMER, ADDRESS = TABLES["customer_info"], TABLES["customer_address"]
RECORDS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("customer_id", T.LongType()), T.StructField("image", T.StringType())])


def images(records: DataFrame) -> DataFrame:
    """The after image of every customer and address record, with the customer that it names."""
    env = feedlib.parse_envelopes(records.where(F.col("topic").isin(CUSTOMER.topic, ADDRESS.topic)))
    env = env.where(~F.col("status").isin("tombstone", "malformed_json") & F.col("after").startswith("{"))
    customer = F.when(F.col("topic") == CUSTOMER.topic, F.from_json("after", "id bigint")["id"]).otherwise(
        F.from_json("after", "customer_id bigint")["customer_id"])
    return env.select("topic", "partition", "offset", "timestamp", customer.alias("customer_id"), F.col("after").alias("image")).where(
        F.col("customer_id").isNotNull())


def matches(customers: DataFrame, addresses: DataFrame, band: dt.timedelta) -> DataFrame:
    """Pairs of one customer strictly less than ``band`` apart.

    Records meet by customer and block of time, so even a customer with very many records is dealt to several tasks.
    """
    customers, addresses = customers.where(F.col("topic") == CUSTOMER.topic), addresses.where(F.col("topic") == ADDRESS.topic)
    near = F.array(*[F.struct("customer_id", (F.col("block") + d).alias("block")) for d in (-1, 0, 1)])
    left = customers.select(
        F.col("offset").alias("customer_offset"), F.col("partition").alias("customer_partition"), F.col("timestamp").alias("customer_time"),
        "customer_id", F.from_json("image", CUSTOMER.wire_schema).alias("customer"), F.explode(near).alias("_near"))
    right = addresses.select(
        F.col("offset").alias("address_offset"), F.col("partition").alias("address_partition"), F.col("timestamp").alias("address_time"),
        F.from_json("image", ADDRESS.wire_schema).alias("address"), F.struct("customer_id", "block").alias("_in"))
    joined = interval_join(left, right, ("_near", "_in"), ("customer_time", "address_time"), band, band)
    return joined.select(
        "customer_offset", "customer_partition", "address_offset", "address_partition",
        "customer_id", F.col("address.id").alias("address_id"), "customer_time", "address_time",
        pair_documents(F.col("customer"), F.col("address")).alias("document"))


class PairStream:
    """Finds the pairs that each micro-batch completes and hands them to ``sink``."""

    def __init__(self, spark: SparkSession, root: str, sink: Callable[[DataFrame, int], None], band: dt.timedelta = BAND):
        width = int(band.total_seconds() * 1_000_000)
        self.records = RecordLog(spark, os.path.join(root, "records"), RECORDS, place=F.floor(F.unix_micros("timestamp") / width))
        self.sink, self.band = sink, band

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.records.append(images(batch), batch_id)
        new = self.records.batch(batch_id)
        blocks = [r[0] for r in new.select("block").distinct().collect()]
        held = self.records.blocks(sorted({b + d for b in blocks for d in (-1, 0, 1)}), before=batch_id)
        pairs = matches(new, new.unionByName(held), self.band).unionByName(matches(held, new, self.band))
        self.sink(pairs, batch_id)


def customer_address_pairs(spark: SparkSession, data_dir: str, root: str | None = None, print_documents: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the pairing stream until caught up, appending pair documents; return the pairs.

    Each pair is appended as a JSON document ``{customer, addresses}``;
    with ``print_documents`` every document is also printed by the executors.
    Running it again with the same ``root`` resumes from the saved progress.
    """
    root = root or new_work_dir(spark, "pairs")
    out = os.path.join(root, "pairs")
    sinks = [append_batch(out)]
    if print_documents:
        sinks.append(console("document"))
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    q = (feed_stream(spark, data_dir, **options).writeStream.foreachBatch(PairStream(spark, root, tee(*sinks)).process)
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out).drop("batch", "document")
