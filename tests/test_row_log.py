"""Stores laid out by key: moves, deletes, folds and replays keep them equal to the batch views."""

import json
import os
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from docweave.operators.state import current_tables
from docweave.plans.views import CUSTOMER_VIEW_TABLES, customer_view
from docweave.schema import TABLES
from docweave.sinks import FOLD, KeyedStore, RecordLog, batch_ids, with_keys, without_keys
from docweave.sources.tables import FEED_SCHEMA, load_feed, load_tables
from docweave.streaming import maintain


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def change(table, offset, op, before, after):
    """A made-up record of the change feed."""
    spec = TABLES[table]
    value = {"before": before, "after": after, "op": op, "source": {"ts_ms": 1_709_300_000_000 + offset, "table": spec.db_name}, "ts_ms": 1_709_300_000_000}
    row = after or before
    return (json.dumps({spec.key: row[spec.key]}).encode(), json.dumps(value).encode(), spec.topic, 0, offset, None)


def scans(df):
    """The partition filters of every scan in the plan, long ones cut off."""
    return re.findall(r"PartitionFilters: \[(.*?)(?:\]|\.\.\.), PushedFilters", df._jdf.queryExecution().executedPlan().toString())


def feed_of(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA).withColumn("timestamp", F.current_timestamp())


def wire(row, **altered):
    """A table row as the feed holds it, with dates as day numbers."""
    import datetime as dt

    out = {k: (v - dt.date(1970, 1, 1)).days if isinstance(v, dt.date) else v for k, v in row.asDict().items()}
    return out | altered


@pytest.fixture(scope="module")
def exports(spark, sf001):
    return load_tables(spark, sf001, [t for t in CUSTOMER_VIEW_TABLES if t != "payment_method"])


def test_documents_follow_the_stored_rows(spark, exports, tmp_path):
    m = maintain.ViewMaintenance(spark, str(tmp_path), exports, [maintain.CUSTOMER], partitions=8)
    m.bootstrap()
    customers = [r.id for r in exports["customer_info"].orderBy("id").limit(5).collect()]
    order = exports["food_order"].where(F.col("customer_id") == customers[0]).orderBy("id").first()
    reviewed = exports["reviews_dish"].join(exports["customer_info"].select(F.col("id").alias("customer_id")), "customer_id").orderBy("id").first()
    dish = exports["dish"].where(F.col("id") == reviewed.dish_id).first()
    gone = exports["customer_info"].where(F.col("id") == customers[3]).first()
    batches = [
        # An order that moves by a repeated read, which has no before image, and a dish whose before image is not what was stored.
        [change("food_order", 1, "r", None, wire(order, customer_id=customers[1])),
         change("dish", 1, "u", wire(dish, name="new name"), wire(dish, name="new name"))],
        [change("food_order", 2, "u", wire(order), wire(order, customer_id=customers[2])),
         change("customer_info", 1, "d", wire(gone), None), change("payment_method", 1, "c", None, {"id": 5, "customer_id": customers[2], "name": "cash"})],
        # The first change again, which is older than what is stored; the deleted customer comes back.
        [change("food_order", 1, "r", None, wire(order, customer_id=customers[1])), change("customer_info", 2, "c", None, wire(gone)),
         change("food_order", 3, "u", {"id": "x"}, {"id": "x"})],
    ]
    feed = []
    for i, rows in enumerate(batches):
        feed += rows
        m.process(feed_of(spark, rows), i)
        truth = customer_view(current_tables(exports, feed_of(spark, feed), CUSTOMER_VIEW_TABLES))
        assert same(m.stores["customer"].read().select(*truth.columns), truth), i
    m.process(feed_of(spark, batches[2]), 2)  # a replay
    assert same(m.stores["customer"].read().select(*truth.columns), truth)
    bad = RecordLog(spark, str(tmp_path / "quarantine"), maintain.QUARANTINE).read().collect()
    assert [(r.offset, r.reason) for r in bad] == [(3, "bad_key")]


def test_a_change_reads_only_its_partitions(spark, exports, tmp_path):
    m = maintain.ViewMaintenance(spark, str(tmp_path), exports, [maintain.CUSTOMER], partitions=16)
    m.bootstrap()
    customer = exports["customer_info"].orderBy("id").first()
    keys = spark.createDataFrame([(customer.id,)], "id long")
    cut = m.cut(maintain.CUSTOMER, keys)
    for table, by in (("customer_info", "id"), *maintain.CUSTOMER.children):
        filters = scans(cut[table])
        assert table == "payment_method" or filters, table  # payment methods have no rows yet
        assert all(f"= {by})" in f and re.search(rf"_part#\d+ (=|IN) \(?{customer.id % 16}\)", f) for f in filters), filters
    m.process(feed_of(spark, [change("customer_info", 1, "u", wire(customer), wire(customer, first_name="N"))]), 0)
    written = [d for d in os.listdir(tmp_path / "store" / "customer" / "batch=0") if d.startswith("_part")]
    assert written == [f"_part={customer.id % 16}"]


def test_documents_are_looked_up_without_moving_tables(spark, exports, tmp_path):
    m = maintain.ViewMaintenance(spark, str(tmp_path), exports, [maintain.CUSTOMER], partitions=8)
    m.bootstrap()
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to send around
    try:
        cut = m.cut(maintain.CUSTOMER, exports["customer_info"].select("id"))
        plans = {t: cut[t]._jdf.queryExecution().executedPlan().toString() for t in ("customer_info", "food_order", "reviews_dish", "dish")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert not [t for t, plan in plans.items() if "SortMergeJoin" in plan]


@pytest.mark.parametrize("in_blocks", [True, False])
def test_rows_are_chosen_by_key(spark, in_blocks):
    rows = spark.createDataFrame([(1,), (1,), (2,), (-3,), (0,), (70_000,), (None,)], "k long")

    def left(df):
        return sorted((r.k for r in df.collect()), key=str)

    some = spark.createDataFrame([(1,), (-3,), (70_000,), (5,), (5,)], "k long")
    assert left(with_keys(rows, "k", some, in_blocks)) == [-3, 1, 1, 70_000]
    assert left(without_keys(rows, some, in_blocks)) == [0, 2, None]
    null = some.unionByName(spark.createDataFrame([(None,)], "k long"))
    assert left(with_keys(rows, "k", null, in_blocks)) == [-3, 1, 1, 70_000]
    assert left(without_keys(rows, null, in_blocks)) == [0, 2]


def test_a_topic_gets_few_files(spark, sf001, tmp_path):
    feed = load_feed(spark, sf001).repartition(6)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged, "true")
    spark.conf.set(merged, "false")  # as with so many records that every task has enough
    try:
        log = RecordLog(spark, str(tmp_path / "log"), FEED_SCHEMA)
        log.append(feed.unionByName(feed), 0)
    finally:
        spark.conf.set(merged, before)
    files = [str(f.parent) for f in tmp_path.glob("log/**/*.parquet")]
    assert files and len(files) == len(set(files))
    assert log.read().count() == feed.select("topic", "partition", "offset").distinct().count()


def test_a_copy_of_a_table_holds_what_is_read_there(spark, exports, tmp_path):
    m = maintain.ViewMaintenance(spark, str(tmp_path), exports, [maintain.CUSTOMER], partitions=8)
    m.bootstrap()
    reviews = m.tables["reviews_dish"]
    assert reviews.rows("dish_id").columns == ["id", "dish_id", "customer_id"]
    stored = spark.read.parquet(os.path.join(reviews.folder, "batch=-1"))
    texts = {r["_by"]: r["texts"] for r in stored.groupBy("_by").agg(F.count("description").alias("texts")).collect()}
    assert texts["customer_id"] > 0 and texts["id"] == texts["dish_id"] == 0


def test_folds_keep_what_readers_see(spark, tmp_path):
    row = "id long, v string"
    store = KeyedStore(spark, str(tmp_path / "s"), partitions=4)

    def seen():
        return sorted((r.id, r.v) for r in store.read().collect())

    for i, (rows, keys) in enumerate([([(1, "a"), (2, "b"), (3, "c")], None), ([(1, "d")], [(1,), (2,)]), ([(4, "e")], None)]):
        store.write(spark.createDataFrame(rows, row), i, spark.createDataFrame(keys, "id long") if keys else None)
    before, old = seen(), store.read()
    assert before == [(1, "d"), (3, "c"), (4, "e")]
    os.makedirs(tmp_path / "s" / f"{FOLD}1" / "_part=1")  # a fold that was interrupted has no mark of completion
    assert seen() == before
    store.fold(1)
    assert seen() == before and old.count() == 3  # a reader that began before the fold can finish
    store.write(spark.createDataFrame([(1, "d")], row), 1, spark.createDataFrame([(1,), (2,)], "id long"))  # a replay of a folded batch
    store.write(spark.createDataFrame([], row), 3, spark.createDataFrame([(4,)], "id long"))
    store.fold(3)
    assert seen() == [(1, "d"), (3, "c")] and batch_ids(spark, store.folder, FOLD) == [1, 3]
    folded = spark.read.parquet(os.path.join(store.folder, f"{FOLD}3"))
    assert sorted(r.id for r in folded.collect()) == [1, 3]
    other = KeyedStore(spark, store.folder, partitions=4)  # a later run removes nothing that it did not write
    left = set(os.listdir(store.folder))
    other.write(spark.createDataFrame([(5, "f")], row), 4)
    other.fold(4)
    assert left <= set(os.listdir(store.folder)) and len(other.read().collect()) == 3


def test_latency_has_one_row_per_change_and_view(spark, sf001, tmp_path):
    got = maintain.view_refresh_latency(spark, sf001, str(tmp_path)).persist()
    assert got.count() == got.dropDuplicates(["topic", "partition", "offset", "view"]).count() > 0
    assert got.where("latency_ms != rewritten_ms - commit_ms or rewritten_ms < 1.7e12").count() == 0
    changed = got.where("topic = 'postgres.public.restaurant_info' and view = 'restaurant'")
    assert changed.where("rewritten_ms is null").count() == 0


def test_a_session_without_a_checkpoint_folder(sf001, tmp_path):
    code = (
        "from docweave.session import local_session, work_root; from docweave.plans import views; spark = local_session(2, 2, '1g');"
        f"assert views.customer_orders_view_job(spark, {sf001!r}).count() > 0 and work_root(spark) == work_root(spark)"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYSPARK_SUBMIT_ARGS": "pyspark-shell"}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=300)


def test_plans_of_a_batch_begin_at_what_earlier_steps_stored(spark, exports, tmp_path, monkeypatch):
    m = maintain.ViewMaintenance(spark, str(tmp_path), exports, [maintain.CUSTOMER_ORDERS], partitions=8)
    m.bootstrap()
    plans, write = [], KeyedStore.write

    def noted(store, rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(store, rows, *args, **kwargs)

    monkeypatch.setattr(KeyedStore, "write", noted)
    customer = exports["customer_info"].orderBy("id").first()
    m.process(feed_of(spark, [change("customer_info", 0, "u", wire(customer), wire(customer, first_name="N"))]), 0)
    assert len(plans) == 1 and "InMemoryTableScan" not in plans[0]
    assert os.listdir(tmp_path / "work") == []
    assert m.stores["customer_orders"].read().where(F.col("id") == customer.id).first().first_name == "N"
