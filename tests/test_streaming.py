"""Incremental maintenance equals the batch view of the current state, across a stop and a replay."""

import os
import tempfile

from pyspark.sql import functions as F

from docweave.plans.views import CUSTOMER_VIEW_TABLES, DISH_VIEW_TABLES, RESTAURANT_VIEW_TABLES, customer_view, \
    current_state, dish_view, restaurant_view
from docweave.schema import EXPORTED
from docweave.sources.tables import load_feed, load_table
from docweave.streaming.maintain import maintain_views

PARTS = 4


def split_data(spark, src):
    """Copy the exports and split the feed into PARTS files by offset range, in offset order."""
    dst = tempfile.mkdtemp(prefix="stream-data-")
    for name in EXPORTED:
        load_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    feed = load_feed(spark, src)
    top = feed.agg(F.max("offset")).first()[0] + 1
    for i in range(PARTS):
        lo, hi = top * i // PARTS, top * (i + 1) // PARTS
        part = feed.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1)
        part.write.parquet(os.path.join(dst, "pending", f"change_feed_{i:03d}.parquet"))
    return dst


def release(dst, i):
    os.rename(os.path.join(dst, "pending", f"change_feed_{i:03d}.parquet"),
              os.path.join(dst, f"change_feed_{i:03d}.parquet"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_views_survive_stop_and_replay(spark, sf001):
    dst = split_data(spark, sf001)
    root = tempfile.mkdtemp(prefix="stream-work-")
    for i in range(2):
        release(dst, i)
    maintain_views(spark, dst, ["customer", "dish", "restaurant"], root=root, max_files_per_trigger=1)
    for i in range(2, PARTS):
        release(dst, i)
    stores = maintain_views(spark, dst, ["customer", "dish", "restaurant"], root=root, max_files_per_trigger=1)

    truth = {
        "customer": customer_view(current_state(spark, dst, CUSTOMER_VIEW_TABLES)),
        "dish": dish_view(current_state(spark, dst, DISH_VIEW_TABLES)),
        "restaurant": restaurant_view(current_state(spark, dst, RESTAURANT_VIEW_TABLES)),
    }
    for name, df in truth.items():
        assert same(stores[name].select(*df.columns), df), name

    uninterrupted = maintain_views(spark, dst, ["customer"], root=tempfile.mkdtemp(prefix="stream-work-"))
    assert same(uninterrupted["customer"], stores["customer"])

    # Replaying a committed batch rewrites its own folders with the same content.
    from docweave.streaming.maintain import VIEW_DEPS, ViewMaintenance
    before = stores["customer"].collect()
    m = ViewMaintenance(spark, root, _exports(spark, dst), [VIEW_DEPS["customer"], VIEW_DEPS["dish"],
                                                              VIEW_DEPS["restaurant"]])
    replay = spark.read.parquet(os.path.join(dst, "change_feed_003.parquet"))
    m.process(replay, 3)
    after = m.stores["customer"].read()
    assert same(after, spark.createDataFrame(before, after.schema))


def _exports(spark, d):
    from docweave.sources.tables import load_tables
    return load_tables(spark, d, sorted(set(CUSTOMER_VIEW_TABLES + DISH_VIEW_TABLES + RESTAURANT_VIEW_TABLES)
                                        - {"payment_method"}))
