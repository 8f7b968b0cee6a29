"""File readers round-trip odd rows; strict decoding; interval-join bounds; approximate and learned outputs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docweave.functions.documents import encode_documents, pair_documents
from docweave.operators.joins import interval_join
from docweave.plans import learn, reports
from docweave.plans.feed_jobs import capture_latency_quantiles
from docweave.schema import TABLES
from docweave.sinks import append_batch, tee
from docweave.sources.files import PROTOTYPE_RECORDS, csv_load, decode_prototype_records, json_source, strict_decode
from docweave.sources.tables import load_feed, load_table


def odd_dishes(spark):
    # Made-up dish rows with commas, quotes, line breaks, empty text, NULLs and non-ASCII text.
    rows = [
        (1, 10, 'Pasta, "al dente"', 12, "EUR", "main", "line one\nline two"),
        (2, None, "", None, " eur", None, "Crème brûlée 🍮 甜点"),
        (3, 11, None, -5, "EURO", "", None),
    ]
    return spark.createDataFrame(rows, TABLES["dish"].schema)


def test_csv_round_trip_by_position(spark):
    df = odd_dishes(spark)
    path = tempfile.mkdtemp(prefix="csv-") + "/dish"
    renamed = df.select(*[F.col(c).alias(f"h{i}") for i, c in enumerate(df.columns)])
    (renamed.write.option("header", "true").option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = csv_load(spark, path, TABLES["dish"])
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_rejects_a_line_that_does_not_fit(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(path, "bad.csv"), "w") as fh:
        fh.write("a,b,c,d,e\n1,2,3,not-a-number,x\n")
    with pytest.raises(Exception):
        csv_load(spark, path, TABLES["reviews_dish"]).collect()


def test_flat_json_binds_by_name(spark):
    path = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(path, "r.json"), "w") as fh:
        fh.write('{"vat_code": 5, "id": 1, "name": "A", "extra": true}\n')
        fh.write('{"id": 2, "phone": null}\n')
    rows = json_source(spark, path, TABLES["restaurant_info"]).orderBy("id").collect()
    assert (rows[0].id, rows[0].name, rows[0].vat_code) == (1, "A", 5)
    assert (rows[1].id, rows[1].name, rows[1].phone) == (2, None, None)


def test_strict_decode(spark):
    df = spark.createDataFrame([('{"id": 1, "name": "n"}',), ('{"id": 1, "Name": "n"}',), ('{"id": "x"}',),
                                ('{"id": 1',)], "t string")
    out = df.select(strict_decode(F.col("t"), PROTOTYPE_RECORDS["customer"]).alias("d")).collect()
    assert out[0].d.accepted and out[0].d.record.age == 0 and out[0].d.record.gender is None
    assert out[1].d.reason == "unknown_field" and out[1].d.unknown_fields == ["Name"]
    assert out[2].d.reason == "bad_value"
    assert out[3].d.reason == "malformed"


def test_each_record_is_parsed_once(spark):
    rows = [("customer", 1, '{"id": 1, "name": "n"}'), ("order", 2, '{"id": 2, "age": 3}'), ("address", 3, '{"id": "x"}'), ("other", 4, "{}")]
    out = decode_prototype_records(spark.createDataFrame(rows, "type string, id long, value string"))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == len(PROTOTYPE_RECORDS)
    got = {r.id: tuple(r)[2:5] for r in out.collect()}
    assert got == {1: ("accepted", None, None), 2: ("rejected", "unknown_field", ["age"]), 3: ("rejected", "bad_value", None), 4: (None, None, None)}


def test_interval_join_bounds_are_exclusive(spark):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    left = spark.createDataFrame([(1, t0)], "k long, lt timestamp")
    band = dt.timedelta(days=30)
    right = spark.createDataFrame(
        [(1, t0 + band), (1, t0 - band), (1, t0 + band - dt.timedelta(milliseconds=1)),
         (1, t0 - band + dt.timedelta(milliseconds=1)), (2, t0)], "rk long, rt timestamp")
    got = sorted(r.rt.replace(tzinfo=None) for r in
                 interval_join(left, right, ("k", "rk"), ("lt", "rt"), band, band).collect())
    inside = [t0 + band - dt.timedelta(milliseconds=1), t0 - band + dt.timedelta(milliseconds=1)]
    assert got == sorted(t.replace(tzinfo=None) for t in inside)


def test_rating_prediction_beats_the_mean(spark, sf01):
    usable = learn.usable_ratings(load_table(spark, sf01, "restaurant_review"))
    train, test = learn.held_out(usable)
    model = learn.rmse(learn.predict_ratings(train, test), test).first()[0]
    mean = train.select(F.avg("rating")).first()[0]
    base = learn.rmse(test.select("id", F.lit(mean).alias("prediction")), test).first()[0]
    assert model <= 0.9 * base, (model, base)


def test_recommendations_equal_ranking_every_dish(spark):
    # Made-up customers, dishes, reviews and orders.
    customers = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    dishes = spark.createDataFrame([(i, 100 + i % 2) for i in range(1, 30)], "id long, restaurant_id long") \
        .select("id", "restaurant_id")
    reviews = spark.createDataFrame(
        [(i, (i * 7) % 29 + 1, 1 + i % 2, i % 6) for i in range(40)], "id long, dish_id long, customer_id long, rating int")
    orders = spark.createDataFrame([(1, 100), (1, 100), (1, 101), (2, 101)], "customer_id long, restaurant_id long")
    got = {(r.customer_id, r.rank): r.dish_id for r in
           learn.recommend_dishes(customers, dishes, reviews, orders, k=3).collect()}
    # Brute force: score every unreviewed dish of every restaurant the customer used.
    scores = {r.dish_id: (r.restaurant_id, r.dish_score) for r in learn.dish_scores(dishes, reviews).collect()}
    reviewed = {(r.customer_id, r.dish_id) for r in reviews.collect()}
    activity = {}
    for r in orders.collect():
        activity[(r.customer_id, r.restaurant_id)] = activity.get((r.customer_id, r.restaurant_id), 0) + 1
    for c, d in reviewed:
        key = (c, scores[d][0])
        activity[key] = activity.get(key, 0) + 1
    for c in (1, 2):
        total = sum(v for (cc, _), v in activity.items() if cc == c)
        cands = [(-(activity.get((c, rest), 0) / total) * s, d) for d, (rest, s) in scores.items()
                 if activity.get((c, rest)) and (c, d) not in reviewed]
        best = [d for _, d in sorted(cands)[:3]]
        assert [got[(c, i)] for i in (1, 2, 3)] == best
    # Customer 3 has no history and gets the best-rated dishes.
    assert [got[(3, i)] for i in (1, 2, 3)] == [d for _, d in sorted((-s, d) for d, (_, s) in scores.items())[:3]]


def test_recommendations_go_on_after_a_list_of_seen_dishes(spark):
    dishes = spark.createDataFrame([(d, 1) for d in range(1, 8)], "id bigint, restaurant_id bigint")
    reviews = spark.createDataFrame([(1, d, 10 - d) for d in range(1, 5)] + [(2, d, 10 - d) for d in range(1, 8)], "customer_id bigint, dish_id bigint, rating int")
    best = learn.recommend_dishes(spark.createDataFrame([(1,)], "id bigint"), dishes, reviews,
                                  spark.createDataFrame([], "customer_id bigint, restaurant_id bigint"), k=2)
    assert [(r.rank, r.dish_id) for r in best.orderBy("rank").collect()] == [(1, 5), (2, 6)]
    # Seen dishes leave the lists before single dishes are dealt out by customer.
    assert not [line for line in best._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftAnti" in line and "dish_id" in line]


def test_quantiles_within_rank_error(spark, sf01):
    orders = load_table(spark, sf01, "food_order")
    got = {r.restaurant_id: r for r in reports.order_amount_quantiles(orders).collect()}
    amounts = {}
    for r in orders.where("restaurant_id is not null and total_amount is not null").collect():
        amounts.setdefault(r.restaurant_id, []).append(r.total_amount)
    for rid, vals in amounts.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[rid].p50), (0.9, got[rid].p90)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (rid, q, v)
    lat = capture_latency_quantiles(load_feed(spark, sf01)).collect()
    assert all(r.p50 <= r.p95 <= r.p99 for r in lat)


def test_documents_as_json_text(spark):
    rows = spark.createDataFrame([(7, None, 'say "hi"', ["a", None])], "id long, name string, text string, tags array<string>")
    assert encode_documents(rows, "id").collect() == [(7, r'{"_id":7,"id":7,"name":null,"text":"say \"hi\"","tags":["a",null]}')]
    pair = pair_documents(F.struct("id", "name"), F.struct("text"), pretty=False)
    assert rows.select(pair).first()[0] == r'{"customer":{"id":7,"name":null},"addresses":{"text":"say \"hi\""}}'
    lines = rows.select(pair_documents(F.struct("id"), F.struct("name"))).first()[0].splitlines()
    assert [x.strip() for x in lines] == ['{', '"customer" : {', '"id" : 7', '},', '"addresses" : {', '"name" : null', '}', '}']


def test_one_batch_feeds_several_sinks(spark, tmp_path):
    seen = []
    sinks = [append_batch(str(tmp_path / "a")), append_batch(str(tmp_path / "b"), "json"), lambda df, i: seen.append((i, df.is_cached))]
    write = tee(*sinks)
    for batch, rows in ((0, 5), (1, 3), (1, 2)):  # the last batch comes again with other rows
        df = spark.range(rows)
        write(df, batch)
        assert not df.is_cached
    assert seen == [(0, True), (1, True), (1, True)]
    assert spark.read.parquet(str(tmp_path / "a")).count() == spark.read.json(str(tmp_path / "b")).count() == 7
