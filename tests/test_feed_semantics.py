"""Decoding and change application on small made-up feeds with odd records."""

from pyspark.sql import functions as F

from docweave.operators.state import current_table
from docweave.plans.feed_jobs import audit_log, child_moves, ingredient_multiset, late_records
from docweave.schema import TABLES
from docweave.sources import feed as feedlib
from tests.feed_rows import envelope, feed_df, record


def pm(i, cust, name):
    return {"id": i, "customer_id": cust, "name": name}


def odd_feed(spark):
    rows = [
        record("payment_method", 0, envelope("r", after=pm(1, 10, "Cash"))),
        record("payment_method", 1, envelope("c", after=pm(2, 10, "Card"))),
        record("payment_method", 1, envelope("c", after=pm(2, 10, "Card"))),          # redelivered copy
        record("payment_method", 2, envelope("u", before=pm(2, 10, "Card"), after=pm(2, 11, "Card"))),
        record("payment_method", 3, envelope("d", before=pm(1, 10, "Cash"))),
        record("payment_method", 4, None, key='{"id":1}'),                             # tombstone
        record("payment_method", 5, '{"before":null,"after":{"id":3'),                # cut-off JSON
        record("payment_method", 6, envelope("x", after=pm(4, 1, "Gift"))),           # unknown op
        record("payment_method", 7, envelope("u", after=pm(5, 1, "Gift"))),           # update without before
        record("payment_method", 8, envelope("c", after=pm(1, 12, "Cash again"))),    # re-insert after delete
    ]
    return feed_df(spark, rows)


def test_decode_kinds_and_signs(spark):
    rows = feedlib.cdc_decode(odd_feed(spark)).orderBy("offset", "image").collect()
    got = [(r.offset, r.image, r.kind, r.sign, r.pk) for r in rows]
    assert got == [(0, 1, "+I", 1, 1), (1, 1, "+I", 1, 2), (2, 0, "-U", -1, 2), (2, 1, "+U", 1, 2),
                   (3, 0, "-D", -1, 1), (8, 1, "+I", 1, 1)]


def test_rejects_are_quarantined(spark):
    rows = {r.offset: r.reason for r in feedlib.rejected_records(odd_feed(spark)).collect()}
    assert rows == {5: "malformed_json", 6: "bad_op", 7: "missing_image"}


def test_current_rows_follow_offset_order(spark):
    rows = current_table(None, odd_feed(spark), "payment_method").orderBy("id").collect()
    assert [(r.id, r.customer_id, r.name) for r in rows] == [(1, 12, "Cash again"), (2, 11, "Card")]


def test_export_rows_are_replaced_and_deleted(spark):
    export = spark.createDataFrame([(1, 99, "Old"), (7, 70, "Kept")], TABLES["payment_method"].schema)
    rows = current_table(export, odd_feed(spark), "payment_method", with_counts=True).orderBy("id").collect()
    assert [(r.id, r.name, r.changes) for r in rows] == [(1, "Cash again", 3), (2, "Card", 2), (7, "Kept", 0)]


def test_child_moves_and_audit(spark):
    feed = odd_feed(spark)
    moves = child_moves(feed).collect()
    assert [(m.pk, m.old_parent, m.new_parent) for m in moves] == [(2, 10, 11)]
    audit = {(r.offset, r.column): (r.old_value, r.new_value) for r in audit_log(feed).collect()}
    assert audit[(2, "customer_id")] == ("10", "11")
    assert (2, "name") not in audit
    assert audit[(1, "name")] == (None, '"Card"')
    assert audit[(3, "name")] == ('"Cash"', None)


def test_retraction_multiset(spark):
    bridge = spark.createDataFrame([(1, 7, 100, None)], TABLES["dish_ingredient"].schema)

    def link(i, dish, ing):
        return {"id": i, "dish_id": dish, "ingredient_id": ing, "supplier_id": None}

    rows = [
        record("dish_ingredient", 0, envelope("c", after=link(2, 7, 100))),             # +a again
        record("dish_ingredient", 1, envelope("d", before=link(1, 7, 100))),            # -a
        record("dish_ingredient", 2, envelope("d", before=link(3, 8, 200))),            # -b on empty: nothing
        record("dish_ingredient", 3, envelope("c", after=link(4, 8, 200))),             # +b
        record("dish_ingredient", 4, envelope("c", after=link(5, 9, None))),            # +NULL
        record("dish_ingredient", 5, envelope("u", before=link(2, 7, 100), after=link(2, 10, 100))),  # move
    ]
    out = {r.dish_id: r.ingredient_ids for r in
           ingredient_multiset(bridge, feed_df(spark, rows), bucket_size=2).collect()}
    assert out == {7: None, 8: [200], 9: None, 10: [100]}


def test_late_records_use_partition_order(spark):
    rows = [record("order", o, None, key='{"id":1}', minutes=m) for o, m in [(0, 10), (1, 5), (2, 10), (3, 20), (4, 1)]]
    late = {r.offset: r.lag_ms for r in late_records(feed_df(spark, rows), bucket_size=2).collect()}
    assert late == {1: 5 * 60000, 4: 19 * 60000}


def test_route_topics_is_exact(spark):
    rows = [record("order", 0, envelope("c", after={"id": 1})),
            record("ORDER", 1, envelope("c", after={"id": 2})),
            record("supplier", 2, envelope("c", after={"id": 3}))]
    out = feedlib.route_topics(feed_df(spark, rows)).collect()
    assert [(r.table, r.offset) for r in out] == [("order", 0)]


def test_snapshot_events_round_trip(spark, sf001):
    from docweave.sources.snapshot import snapshot_events_of
    from docweave.sources.tables import load_table

    df = load_table(spark, sf001, "food_order")
    ev = snapshot_events_of(df, "food_order")
    back = ev.select(feedlib.typed_row(F.col("after"), TABLES["food_order"]).alias("r")).select("r.*")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
