"""Jobs write their results, give back what is stored, and can run again on the same folder."""

import json
import os

import pytest
from pyspark.sql import functions as F

from docweave.plans import feed_jobs, reports, views
from docweave.sinks import AppendTable, KeyedStore, batch_ids
from docweave.sources import feed as feedlib
from docweave.sources.tables import load_feed, load_table, load_tables
from docweave.streaming import maintain


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keyed_store_keeps_the_latest_row_and_deletes(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "s"))
    row = "id long, v string"
    store.replace(spark.createDataFrame([(1, "a"), (2, "b")], row))
    got = store.replace(spark.createDataFrame([(1, "c"), (3, None)], row))
    assert sorted((r.id, r.v) for r in got.collect()) == [(1, "c"), (3, None)]
    store.write(spark.createDataFrame([(2, "d")], row), 1)  # a replayed batch overwrites itself
    assert sorted((r.id, r.v) for r in store.read().collect()) == [(1, "a"), (2, "d")]


def test_append_table_adds_only_new_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), ["id"])
    table.append(spark.createDataFrame([(1, "a")], "id long, v string"))
    got = table.append(spark.createDataFrame([(1, "changed"), (2, "b")], "id long, v string"))
    assert sorted((r.id, r.v) for r in got.collect()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("job, name, key", [
    (views.customer_orders_view_job, "customer_orders", "id"),
    (views.customer_view_job, "customer", "id"),
    (views.dish_view_job, "dish", "id"),
    (views.restaurant_view_job, "restaurant", "id"),
    (reports.restaurant_documents_json_job, "restaurant_documents", "_id"),
])
def test_view_stores_hold_one_document_per_root(spark, sf001, tmp_path, job, name, key):
    first = job(spark, sf001, str(tmp_path)).collect()
    again = job(spark, sf001, str(tmp_path))
    stored = KeyedStore(spark, str(tmp_path / "store" / name), [key]).read()
    assert batch_ids(spark, str(tmp_path / "store" / name)) == [0, 1]
    assert again.count() == stored.select(key).distinct().count() == len(first)
    assert same(again, spark.createDataFrame(first, again.schema))


def test_restaurant_profiles_are_appended_with_nulls(spark, sf001, tmp_path):
    first = reports.restaurant_profile_job(spark, sf001, str(tmp_path))
    assert same(first, reports.restaurant_profile_job(spark, sf001, str(tmp_path)))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "restaurant_profile" / "batch=*")).collect()]
    info = {r.id: r for r in load_table(spark, sf001, "restaurant_info").collect()}
    service = {r.restaurant_id: r for r in load_table(spark, sf001, "restaurant_service").collect()}
    address = {r.restaurant_id: r for r in load_table(spark, sf001, "restaurant_address").collect()}
    both = info.keys() & service.keys() & address.keys()
    assert len(lines) == 2 * len(both)
    for doc in lines:
        i, s, a = info[doc["ID"]], service[doc["ID"]], address[doc["ID"]]
        assert doc == {
            "ID": i.id, "name": i.name, "province": a.province, "vatCode": i.vat_code, "email": i.email,
            "accessibleEntrance": s.accessible, "reviews": [],
            "address": {"street": a.street, "number": a.address_number, "zipCode": a.zip_code, "city": a.city, "country": a.country},
            "status": {"takeAway": s.take_away, "delivery": s.delivery, "dineIn": s.dine_in},
            "services": {"parkingLots": s.parking_lots, "childrenArea": s.children_area, "childrenFood": s.children_food},
        }


def test_snapshot_records_decode_to_the_tables(spark, sf001, tmp_path):
    events = feed_jobs.cdc_snapshot_job(spark, sf001, str(tmp_path))
    tables = load_tables(spark, sf001)
    assert events.count() == sum(df.count() for df in tables.frames.values())
    records = spark.read.parquet(str(tmp_path / "records")).withColumns(
        {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()})
    orders = feedlib.record_changes(records, feed_jobs.TABLES["food_order"])
    assert orders.where("_commit_ms is null").count() == 0
    assert same(orders.select(*tables["food_order"].columns), tables["food_order"])


def test_feed_results_are_stored(spark, sf001, tmp_path):
    feed = load_feed(spark, sf001)
    feed_jobs.cdc_decode_job(spark, sf001, str(tmp_path))
    rejected = feed_jobs.rejected_feed_records_job(spark, sf001, str(tmp_path))  # the same table, filled already
    assert rejected.count() > 0 and same(rejected, feedlib.rejected_records(feed))
    routed = feed_jobs.route_topics_job(spark, sf001, str(tmp_path))
    order = spark.read.parquet(os.path.join(str(tmp_path), "topics", "table=order"))
    assert order.count() == routed.where("table = 'order'").count() > 0
    assert same(feed_jobs.compacted_feed_job(spark, sf001, str(tmp_path)), feed_jobs.compact_feed(feed))
    audit = feed_jobs.audit_log_job(spark, sf001, str(tmp_path)).count()
    assert audit == feed_jobs.audit_log_job(spark, sf001, str(tmp_path)).count() == feed_jobs.audit_log(feed).count()


def test_current_orders_stay_deleted(spark, sf001, tmp_path):
    first = feed_jobs.current_orders_job(spark, sf001, str(tmp_path)).collect()
    state = spark.read.parquet(str(tmp_path / "state" / "food_order"))
    assert state.where("_deleted").count() > 0
    again = feed_jobs.current_orders_job(spark, sf001, str(tmp_path))
    assert same(again, spark.createDataFrame(first, again.schema))


def test_stream_continues_from_a_rebuild(spark, sf001, tmp_path):
    """Documents are those of the batch views wherever the feed is cut."""
    got = maintain.cold_start_handover(spark, sf001, str(tmp_path / "a"))
    expected = []
    for name, build, tables in (
        ("customer", views.customer_view, views.CUSTOMER_VIEW_TABLES), ("dish", views.dish_view, views.DISH_VIEW_TABLES),
        ("restaurant", views.restaurant_view, views.RESTAURANT_VIEW_TABLES),
    ):
        expected.append(maintain.as_json_documents(name, build(views.current_state(spark, sf001, tables))))
    assert same(got.select("view", "id", "doc"), expected[0].unionByName(expected[1]).unionByName(expected[2]))
    assert 0 < got.where("changed").count() < got.count()
    maintain.rebuild_views(spark, sf001, str(tmp_path / "b"))
    stores = maintain.maintain_views(spark, sf001, ["customer", "dish", "restaurant"], str(tmp_path / "b"))
    assert same(maintain.as_json_documents("dish", stores["dish"]), expected[1])
    with pytest.raises(ValueError):
        maintain.rebuild_views(spark, sf001, str(tmp_path / "b"))
