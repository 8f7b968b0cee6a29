"""Jobs over the change history equal a plain-Python replay of the feed over damaged exports."""

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from docweave.plans.feed_jobs import capture_latency_quantiles_job, feed_sequence_check_job, order_versions_job
from docweave.schema import TABLES
from docweave.sources.tables import load_feed, load_table
from docweave.streaming.maintain import affected_view_keys_job

EPOCH = dt.date(1970, 1, 1)
SNAPSHOT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


class Replay:
    """Exports and valid changes of every table as Python rows, and the state that the changes lead to."""

    def __init__(self, spark, folder):
        self.exports = {n: self.export(spark, folder, n) for n in TABLES}
        self.changes = {n: [] for n in TABLES}
        names = {s.topic: n for n, s in TABLES.items()}
        records = {(r.topic, r.partition, r.offset): r for r in load_feed(spark, folder).collect()}
        self.latencies = defaultdict(list)
        for r in sorted(records.values(), key=lambda r: r.offset):
            try:
                event = json.loads(bytes(r.value))
            except (TypeError, ValueError):
                continue
            self.latencies[r.topic].append(event["ts_ms"] - event["source"]["ts_ms"])
            name = names[r.topic]
            pk = (event["after"] or event["before"])[TABLES[name].key]
            self.changes[name].append((r, pk, event))
        self.current = {n: dict(rows) for n, rows in self.exports.items()}
        for name, changes in self.changes.items():
            for _, pk, event in changes:
                self.current[name][pk] = event["after"]
            self.current[name] = {k: row for k, row in self.current[name].items() if row}

    @staticmethod
    def export(spark, folder, name):
        if not TABLES[name].exported:
            return {}
        rows = [r.asDict() for r in load_table(spark, folder, name).collect()]
        wire = [{c: (v - EPOCH).days if isinstance(v, dt.date) else v for c, v in row.items()} for row in rows]
        return {row[TABLES[name].key]: row for row in wire}


@pytest.fixture(scope="module")
def damaged(spark, sf001):
    """The tables with lost customers, restaurants and orders and altered dishes: made up for these tests."""
    folder = tempfile.mkdtemp(prefix="damaged-")
    for name in (n for n, s in TABLES.items() if s.exported):
        rows = load_table(spark, sf001, name)
        if name in ("customer_info", "restaurant_info", "food_order"):
            rows = rows.where("id % 5 != 0")
        if name == "dish":
            rows = rows.withColumn("name", F.when(F.col("id") % 2 == 0, "renamed").otherwise(F.col("name")))
        rows.write.parquet(f"{folder}/{name}.parquet")
    load_feed(spark, sf001).write.parquet(f"{folder}/change_feed.parquet")
    return folder


@pytest.fixture(scope="module")
def replay(spark, damaged):
    return Replay(spark, damaged)


def same_rows(found, expected):
    found = [tuple(r) for r in found.collect()]
    assert expected and len(found) == len(set(found))
    assert set(found) == set(expected)


def test_breaks_of_the_history(spark, damaged, replay):
    expected = []
    for name, changes in replay.changes.items():
        now = dict(replay.exports[name])
        for r, pk, event in changes:
            row, op = now.get(pk), event["op"]
            if op in "ud" and row is None:
                problem = "missing_row"
            elif op in "ud" and event["before"] != row:
                problem = "before_mismatch"
            else:
                problem = "exists" if op in "cr" and row else None
            if problem:
                expected.append((r.topic, r.partition, r.offset, pk, problem))
            now[pk] = event["after"]
    assert {"missing_row", "before_mismatch"} <= {e[-1] for e in expected}
    same_rows(feed_sequence_check_job(spark, damaged), expected)


def test_documents_that_the_feed_touches(spark, damaged, replay):
    changed = {n: {pk for _, pk, _ in c} for n, c in replay.changes.items()}

    def named(table, column):
        return {i[column] for _, _, e in replay.changes[table] for i in (e["before"], e["after"]) if i}

    def embedding(table, column, lookup, root):
        return {row[root] for row in replay.current[table].values() if row[column] in changed[lookup]}

    children = ("food_order", "customer_address", "payment_method", "reviews_dish", "restaurant_review")
    views = {
        "customer": changed["customer_info"].union(
            *[named(t, "customer_id") for t in children],
            embedding("reviews_dish", "dish_id", "dish", "customer_id"),
            embedding("restaurant_review", "restaurant_id", "restaurant_info", "customer_id")),
        "dish": changed["dish"].union(
            named("dish_ingredient", "dish_id"), named("reviews_dish", "dish_id"),
            embedding("dish_ingredient", "ingredient_id", "ingredient", "dish_id"),
            embedding("dish", "restaurant_id", "restaurant_info", "id")),
        "restaurant": changed["restaurant_info"].union(
            changed["restaurant_service"], changed["restaurant_address"],
            named("restaurant_review", "restaurant_id"), named("dish", "restaurant_id")),
    }
    expected = [(view, i) for view, ids in views.items() for i in ids if i is not None]
    same_rows(affected_view_keys_job(spark, damaged), expected)


def test_versions_of_orders(spark, damaged, replay):
    history = defaultdict(list)
    for pk, row in replay.exports["food_order"].items():
        history[pk].append((SNAPSHOT, row))
    for _, pk, event in replay.changes["food_order"]:
        commit = dt.datetime.fromtimestamp(event["source"]["ts_ms"] / 1000, dt.timezone.utc)
        history[pk].append((commit, event["after"]))
    expected = []
    for pk, steps in history.items():
        number = 0
        for (start, row), (end, _) in zip(steps, steps[1:] + [(None, None)]):
            if row:
                number += 1
                expected.append((pk, number, start.timestamp(), end and end.timestamp(), row["customer_id"],
                                 row["payment_date"], row["delivery_date"], row["total_amount"]))
    found = order_versions_job(spark, damaged).select(
        "id", "version", (F.unix_micros("valid_from") / 1e6), (F.unix_micros("valid_to") / 1e6), "customer_id",
        F.unix_date("payment_date"), F.unix_date("delivery_date"), "total_amount")
    same_rows(found, expected)


def test_latency_quantiles_have_the_right_rank(spark, damaged, replay):
    found = capture_latency_quantiles_job(spark, damaged).collect()
    assert {r.topic: r.records for r in found} == {t: len(v) for t, v in replay.latencies.items()}
    for r in found:
        values = replay.latencies[r.topic]
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below <= (share + 0.01) * len(values) and upto >= (share - 0.01) * len(values)
