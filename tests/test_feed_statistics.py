"""Feed statistics count each record once, whatever is redelivered and wherever the stream stops."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docweave.sources.tables import feed_stream
from docweave.streaming.feed_stream import feed_rate, new_orders, offset_blocks, run_statistic, without_seen
from tests.feed_rows import envelope, feed_df, record


def order(offset, restaurant, amount, day=0, **where):
    image = {"id": offset, "restaurant_id": restaurant, "total_amount": amount}
    return record("order", offset, envelope("c", after=image, commit_ms=1709337600000 + day * 86_400_000), **where)


FIRST = [order(0, 1, 5), order(1, 1, None), order(2, 2, 7, day=1), record("order", 3, None), record("order", 4, "{cut")]
# Offsets 1 and 4 come again, 0 of another partition is new, and 40,000 lies in another block.
SECOND = [order(1, 1, None), record("order", 4, "{cut"), order(0, 1, 11, partition=1), order(40_000, 2, 1, day=1, minutes=2),
          order(40_000, 2, 1, day=1, minutes=2)]


@pytest.mark.parametrize("transport", ["parquet", "orc"])
def test_stop_and_resume_count_each_record_once(spark, transport):
    data, root = tempfile.mkdtemp(prefix="feed-data-"), tempfile.mkdtemp(prefix="feed-work-")
    for i, rows in enumerate([FIRST, SECOND]):
        feed_df(spark, rows).coalesce(1).write.format(transport).save(os.path.join(data, f"change_feed_{i}.{transport}"))
        stream = feed_stream(spark, data, transport)
        rate = run_statistic(stream, feed_rate(), os.path.join(root, "rate"))
        orders = run_statistic(stream, new_orders(), os.path.join(root, "orders"))
    assert [r[2:] for r in rate.collect()] == [(7, 1, rate.first().max_lag_ms)]
    found = {(str(r.day), r.restaurant_id): (r.inserted, r.amount) for r in orders.collect()}
    assert found == {("2024-03-02", 1): (3, 16), ("2024-03-03", 2): (2, 8)}
    again = run_statistic(stream, new_orders(), os.path.join(root, "orders"))  # nothing new
    assert again.exceptAll(orders).count() == 0


def test_offsets_are_remembered_exactly(spark):
    ids = spark.range(70_000).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.col("id").alias("offset"))
    seen = ids.where("offset % 3 = 0")
    blocks = offset_blocks(seen.where("offset < 30000")).unionByName(offset_blocks(seen.where("offset >= 30000")))
    left = without_seen(ids, blocks)
    assert left.exceptAll(ids.where("offset % 3 != 0")).count() == 0
    assert left.count() == ids.count() - seen.count()
