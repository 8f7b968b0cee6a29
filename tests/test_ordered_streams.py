"""Pairs, late records and retractions are the same however the feed is split, stopped and delivered again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docweave.operators.state import current_tables
from docweave.plans.feed_jobs import ingredient_multiset_job, late_feed_records_job
from docweave.plans.views import CUSTOMER_VIEW_TABLES, current_state, customer_view, customer_view_as_of, customer_view_job, order_view
from docweave.sources.tables import load_feed, load_tables
from docweave.streaming.maintain import maintain_views
from docweave.streaming.ordered import ingredient_multiset_stream, late_records_stream
from docweave.streaming.pairs import customer_address_pairs


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    """A folder to which parts of the feed can be added, in offset order; a tenth of the older records comes again with each."""
    folder = tmp_path_factory.mktemp("split")
    feed = load_feed(spark, sf001).persist()
    load_tables(spark, sf001, ["dish_ingredient"])["dish_ingredient"].write.parquet(str(folder / "dish_ingredient.parquet"))
    last = feed.agg(F.max("offset")).first()[0]
    cuts = [-1, last // 5, last // 2, last]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = feed.where(F.col("offset").between(low + 1, high) | ((F.col("offset") <= low) & (F.col("offset") % 10 == 0)))
        part.coalesce(1).write.parquet(str(folder / f"change_feed_{i}.parquet"))
    return str(folder)


def same(a, b):
    a, b = a.persist(), b.select(*a.columns).persist()
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_late_records(spark, sf001, split_feed, tmp_path):
    found = late_records_stream(spark, split_feed, str(tmp_path), maxFilesPerTrigger=1)
    assert same(late_feed_records_job(spark, sf001), found)
    assert len(list(tmp_path.glob("late/batch=*"))) == 3


def test_ingredients_from_new_changes_alone(spark, sf001, split_feed, tmp_path):
    found = ingredient_multiset_stream(spark, split_feed, str(tmp_path), maxFilesPerTrigger=1)
    assert same(ingredient_multiset_job(spark, sf001), found)


def test_pairs_across_batches(spark, sf001, split_feed, tmp_path):
    """Compared with a plain join of all records."""
    found = customer_address_pairs(spark, split_feed, str(tmp_path), print_documents=False, max_files_per_trigger=1)
    feed = load_feed(spark, sf001).dropDuplicates(["topic", "partition", "offset"])

    def records(topic, key, names):
        after = F.get_json_object(F.col("value").cast("string"), "$.after")
        rows = feed.where(F.col("topic") == f"postgres.public.{topic}").select(
            *[F.col(c).alias(n) for c, n in zip(("offset", "partition", "timestamp"), names)],
            F.get_json_object(after, f"$.{key}").cast("long").alias("customer_id"), F.get_json_object(after, "$.id").cast("long").alias("id"))
        return rows.where("customer_id is not null")

    customers = records("customer", "id", ("customer_offset", "customer_partition", "customer_time")).drop("id")
    addresses = records("customer_address", "customer_id", ("address_offset", "address_partition", "address_time"))
    pairs = customers.join(addresses.withColumnRenamed("id", "address_id"), "customer_id").where(
        "abs(unix_micros(customer_time) - unix_micros(address_time)) < 30L * 86400 * 1000000")
    assert pairs.count() > 0
    assert same(pairs, found)


def test_orders_follow_their_customer_and_restaurant(spark, sf001):
    found = maintain_views(spark, sf001, ["order"])["order"]
    assert same(order_view(current_state(spark, sf001, ["food_order", "customer_info", "restaurant_info"])), found)


def test_customer_view_at_a_time(spark, sf001):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    assert same(customer_view_job(spark, sf001), customer_view_as_of(spark, sf001, start))
    now = customer_view(current_tables(load_tables(spark, sf001), load_feed(spark, sf001), CUSTOMER_VIEW_TABLES))
    assert same(now, customer_view_as_of(spark, sf001, start + dt.timedelta(days=400)))
