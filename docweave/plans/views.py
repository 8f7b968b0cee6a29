"""The single views: one nested document per customer, dish, restaurant and order.

Each view is a function of a ``Tables`` set, so the same definition builds
the view at the snapshot (from the exports), over the current state (the
exports with the change feed applied), or for the affected keys of one
micro-batch (tables cut down by a semi join).

Arrays hold one element per child row whose foreign key equals the root's
id, ordered by element id; a root without children gets NULL.  Values are
copied as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.nest import (
    nest_children,
    nest_one_to_one,
    nest_parent,
    nest_through_bridge,
    nest_with_lookup,
)
from docweave.operators.state import current_tables, snapshot_reads, state_as_of
from docweave.schema import Tables
from docweave.sinks import store_rows
from docweave.sources.tables import load_feed, load_feed_by_topic, load_tables

CUSTOMER_VIEW_TABLES = ["customer_info", "food_order", "customer_address", "reviews_dish",
                        "restaurant_review", "dish", "restaurant_info", "payment_method"]
DISH_VIEW_TABLES = ["dish", "dish_ingredient", "ingredient", "restaurant_info", "reviews_dish"]
RESTAURANT_VIEW_TABLES = ["restaurant_info", "restaurant_review", "dish", "restaurant_address",
                          "restaurant_service"]

ORDER_VIEW_TABLES = ["food_order", "customer_info", "restaurant_info"]

ORDER_CUSTOMER_FIELDS = ["id", "username", "first_name", "last_name", "fiscal_code"]
ORDER_RESTAURANT_FIELDS = ["id", "name", "vat_code"]
ADDRESS_FIELDS = ["id", "street", "address_number", "zip_code", "city", "province", "country"]

# The columns that each view reads of its tables.
VIEW_COLUMNS = {
    "customer": {
        "customer_info": ["id", "first_name", "last_name"], "food_order": ["id", "customer_id", "name", "description"],
        "payment_method": ["id", "customer_id", "name"], "customer_address": [*ADDRESS_FIELDS, "customer_id"],
        "reviews_dish": ["id", "customer_id", "dish_id", "rating", "description"], "dish": ["id", "name"],
        "restaurant_review": ["id", "customer_id", "restaurant_id", "rating", "description"], "restaurant_info": ["id", "name"],
    },
    "customer_orders": {"customer_info": ["id", "first_name", "last_name"], "food_order": ["id", "customer_id", "name", "description"]},
    "dish": {
        "dish": ["id", "name", "price", "currency", "category", "description", "restaurant_id"],
        "dish_ingredient": ["id", "dish_id", "ingredient_id"], "reviews_dish": ["id", "dish_id", "customer_id", "rating", "description"],
        "ingredient": ["id", "name", "description", "carbs", "fats", "fibers", "proteins", "salt", "calories"],
        "restaurant_info": ["id", "name", "email", "phone", "cuisine_type", "price_range", "vat_code"],
    },
    "restaurant": {
        "restaurant_info": ["id", "name", "phone", "email", "cuisine_type", "price_range", "vat_code"],
        "restaurant_review": ["id", "restaurant_id", "customer_id", "rating", "description"],
        "dish": ["id", "restaurant_id", "name", "price", "currency", "category", "description"],
        "restaurant_address": ["restaurant_id", *ADDRESS_FIELDS[1:]],
        "restaurant_service": ["restaurant_id", "take_away", "delivery", "dine_in", "parking_lots", "accessible", "children_area", "children_food"],
    },
    "order": {
        "food_order": ["id", "name", "order_date", "payment_date", "delivery_date", "description", "total_amount", "currency",
                       "supply_order", "supplier_id", "customer_id", "restaurant_id"],
        "customer_info": ORDER_CUSTOMER_FIELDS, "restaurant_info": ORDER_RESTAURANT_FIELDS,
    },
}


def customer_orders_view(t: Tables) -> DataFrame:
    """Customers with their orders only: id, first_name, last_name, orders."""
    root = t["customer_info"].select("id", "first_name", "last_name")
    return nest_children(root, t["food_order"], "customer_id", ["id", "name", "description"], "orders")


def customer_view(t: Tables) -> DataFrame:
    """Customers with orders, payment methods, addresses and reviews naming the reviewed item."""
    view = t["customer_info"].select("id", "first_name", "last_name")
    view = nest_children(view, t["payment_method"], "customer_id", ["id", "name"], "payment_method")
    view = nest_children(view, t["customer_address"], "customer_id", ADDRESS_FIELDS, "addresses")
    dish = t["dish"].select(F.col("id").alias("_dish_id"), F.col("name").alias("_dish_name"))
    view = nest_with_lookup(
        view, t["reviews_dish"], dish, ("dish_id", "_dish_id"), "customer_id",
        ["id", "dish_id", dish["_dish_name"].alias("name"), "rating", "description"], "dish_review",
    )
    rest = t["restaurant_info"].select(F.col("id").alias("_rest_id"), F.col("name").alias("_rest_name"))
    view = nest_with_lookup(
        view, t["restaurant_review"], rest, ("restaurant_id", "_rest_id"), "customer_id",
        ["id", "restaurant_id", rest["_rest_name"].alias("name"), "rating", "description"],
        "restaurant_review",
    )
    # Orders are by far the longest arrays; joined last, they are copied once, not by every join.
    view = nest_children(view, t["food_order"], "customer_id", ["id", "name", "description"], "orders")
    return view.select("id", "first_name", "last_name", "orders", "payment_method", "addresses", "dish_review", "restaurant_review")


def dish_view(t: Tables) -> DataFrame:
    """Dishes with ingredients (through the bridge), the serving restaurant and reviews."""
    root = t["dish"].select("id", "name", "price", "currency", "category", "description", "restaurant_id")
    ing = t["ingredient"].select(
        F.col("id").alias("_ing_id"), *[F.col(c).alias(f"_ing_{c}") for c in
                                        ["name", "description", "carbs", "fats", "fibers", "proteins",
                                         "salt", "calories"]]
    )
    view = nest_through_bridge(
        root, t["dish_ingredient"], ing, ("ingredient_id", "_ing_id"), "dish_id",
        ["id", *[ing[f"_ing_{c}"].alias(c) for c in
                 ["name", "description", "carbs", "fats", "fibers", "proteins", "salt", "calories"]]],
        "ingredients",
    )
    view = nest_parent(
        view, t["restaurant_info"], "restaurant_id",
        ["id", "name", "email", "phone", "cuisine_type", "price_range", "vat_code"], "served_in",
    )
    view = nest_children(view, t["reviews_dish"], "dish_id",
                         ["id", "customer_id", "rating", "description"], "reviews")
    return view.select("id", "name", "price", "currency", "category", "description",
                       "ingredients", "served_in", "reviews")


def restaurant_view(t: Tables) -> DataFrame:
    """Restaurants with reviews, served dishes, branch address and services."""
    root = t["restaurant_info"].select("id", "name", "phone", "email", "cuisine_type", "price_range",
                                       "vat_code")
    view = nest_children(root, t["restaurant_review"], "restaurant_id",
                         ["id", "restaurant_id", "customer_id", "rating", "description"], "reviews")
    view = nest_children(view, t["dish"], "restaurant_id",
                         ["id", "name", "price", "currency", "category", "description"], "served_dishes")
    view = nest_one_to_one(view, t["restaurant_address"], "restaurant_id",
                           ["restaurant_id", "street", "address_number", "zip_code", "city", "province",
                            "country"], "branches")
    view = nest_one_to_one(view, t["restaurant_service"], "restaurant_id",
                           ["take_away", "delivery", "dine_in", "parking_lots", "accessible",
                            "children_area", "children_food"], "services")
    return view


def order_view(t: Tables) -> DataFrame:
    """Orders with the customer who placed them and the restaurant that takes them."""
    plain = ["order_date", "payment_date", "delivery_date", "description", "total_amount", "currency", "supply_order", "supplier_id"]
    root = t["food_order"].select("id", F.col("name").alias("number"), *plain, "customer_id", "restaurant_id")
    view = nest_parent(root, t["customer_info"], "customer_id", ORDER_CUSTOMER_FIELDS, "customer", as_struct=True)
    view = nest_parent(view, t["restaurant_info"], "restaurant_id", ORDER_RESTAURANT_FIELDS, "restaurant", as_struct=True)
    return view.select("id", "number", *plain, "customer", "restaurant")


def snapshot_tables(spark: SparkSession, data_dir: str, names: list[str]) -> Tables:
    """The exports, plus payment methods from the feed's snapshot reads when asked for."""
    exported = [n for n in names if n != "payment_method"]
    t = load_tables(spark, data_dir, exported)
    if "payment_method" in names:
        t = t.with_(payment_method=snapshot_reads(load_feed(spark, data_dir), "payment_method"))
    return t


def current_state(spark: SparkSession, data_dir: str, names: list[str]) -> Tables:
    """The listed tables after the whole change feed."""
    exports = load_tables(spark, data_dir, [n for n in names if n != "payment_method"])
    return current_tables(exports, load_feed(spark, data_dir), names)


def customer_view_as_of(spark: SparkSession, data_dir: str,
                        at: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The customer view as it stood at the commit time ``at``, which must not be before the exports."""
    exports = load_tables(spark, data_dir, [n for n in CUSTOMER_VIEW_TABLES if n != "payment_method"])
    feed = load_feed_by_topic(spark, data_dir)
    at_ms = int(at.timestamp() * 1000)
    return customer_view(Tables({n: state_as_of(exports[n] if n in exports else None, feed, n, at_ms) for n in CUSTOMER_VIEW_TABLES}))


# Jobs: each reads a data folder, writes one document per root to the view's store and returns the stored view.

def customer_orders_view_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    view = customer_orders_view(snapshot_tables(spark, data_dir, ["customer_info", "food_order"]))
    return store_rows(view, "customer_orders", root=root)


def customer_view_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_rows(customer_view(snapshot_tables(spark, data_dir, CUSTOMER_VIEW_TABLES)), "customer", root=root)


def dish_view_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_rows(dish_view(snapshot_tables(spark, data_dir, DISH_VIEW_TABLES)), "dish", root=root)


def restaurant_view_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_rows(restaurant_view(snapshot_tables(spark, data_dir, RESTAURANT_VIEW_TABLES)), "restaurant", root=root)
