"""Checks of tables and documents on small rows made up for the tests."""

import datetime as dt
import json
from docweave.plans.reports import largest_documents
from docweave.schema import TABLES
from tests.feed_rows import  record


def table(spark, name, *rows):
    spec = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_largest_documents_break_ties_by_id(spark):
    customers = table(spark, "customer_info", *[{"id": i} for i in (1, 2, 3, 4)])
    orders = table(spark, "food_order", *[{"id": i, "customer_id": c} for i, c in enumerate([3, 3, 2, None, 9, 9, 9])])
    addresses = table(spark, "customer_address", {"id": 1, "customer_id": 2})
    top = largest_documents(customers, {"food_order": orders, "customer_address": addresses}, k=3)
    assert found(top) == [(1, 2, 2, 1), (2, 3, 2, 2), (3, 1, 0, 0)]
