"""Reports and lookups over the exported tables.

Aggregates run before joins wherever the result allows it, so a hot key
(the corporate customer, the most reviewed restaurant) is reduced
map-side to one partial row per task before any shuffle or join sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.documents import encode_documents, group_columns
from docweave.operators.joins import inner_join_flat
from docweave.operators.state import snapshot_reads
from docweave.plans.views import restaurant_view, snapshot_tables, RESTAURANT_VIEW_TABLES
from docweave.sinks import append_rows, store_rows
from docweave.sources.tables import load_feed, load_table

# ---------------------------------------------------------------- ratings


def rating_stats(reviews: DataFrame, key: str, valid: F.Column) -> DataFrame:
    """Per ``key``: all reviews, reviews with a valid rating, and their mean rating."""
    return reviews.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(valid, 1)).alias("rated"),
        F.avg(F.when(valid, F.col("rating"))).cast("double").alias("mean_rating"),
    )


def restaurant_rating_summary(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per restaurant: reviews, rated (rating 0..10) and their mean."""
    valid = F.col("rating").between(0, 10)
    stats = rating_stats(reviews, "restaurant_id", valid)
    return restaurants.join(stats, restaurants["id"] == stats["_k"], "left").select(
        "id", "name", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("rated", F.lit(0)).alias("rated"), "mean_rating",
    )


def restaurant_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_rating_summary(load_table(spark, data_dir, "restaurant_info"),
                                     load_table(spark, data_dir, "restaurant_review"))


def dish_rating_summary(dishes: DataFrame, reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per dish: the serving restaurant's name, reviews, rated (rating >= 0) and their mean."""
    stats = rating_stats(reviews, "dish_id", F.col("rating") >= 0)
    names = restaurants.select(F.col("id").alias("_rid"), F.col("name").alias("restaurant_name"))
    out = dishes.join(stats, dishes["id"] == stats["_k"], "left")
    out = out.join(names, out["restaurant_id"] == names["_rid"], "left")
    return out.select(
        "id", "restaurant_id", "restaurant_name", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("rated", F.lit(0)).alias("rated"), "mean_rating",
    )


def dish_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dish_rating_summary(load_table(spark, data_dir, "dish"), load_table(spark, data_dir, "reviews_dish"),
                               load_table(spark, data_dir, "restaurant_info"))


def top_reviewed_dishes(dishes: DataFrame, reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` dishes with most reviews (ties: smaller id first) and their mean rating."""
    stats = reviews.where(F.col("dish_id").isNotNull()).groupBy(F.col("dish_id").alias("_k")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").cast("double").alias("mean_rating")
    )
    scored = dishes.join(stats, dishes["id"] == stats["_k"], "left").select(
        "id", "name", F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_rating"
    )
    order = [F.col("reviews").desc(), F.col("id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "name", "reviews", "mean_rating")


def top_reviewed_dishes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviewed_dishes(load_table(spark, data_dir, "dish"), load_table(spark, data_dir, "reviews_dish"))


# ---------------------------------------------------------------- orders

def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer and normalised currency: orders, total amount, first and last order date.

    Orders are aggregated first and only then matched to existing customers,
    so the corporate account's orders never pass a join one by one.
    """
    per = orders.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.upper(F.trim(F.col("currency"))).alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("bigint").alias("total"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    ids = customers.select(F.col("id").alias("customer_id"))
    return per.join(ids, "customer_id", "left_semi")


def customer_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_summary(load_table(spark, data_dir, "customer_info"),
                                  load_table(spark, data_dir, "food_order"))


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Orders, supply orders and amount per order date and restaurant."""
    return orders.groupBy("order_date", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("supply_order"), 1)).alias("supply_orders"),
        F.sum("total_amount").cast("bigint").alias("amount"),
    )


def daily_order_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_counts(load_table(spark, data_dir, "food_order"))


def delivery_delay_summary(orders: DataFrame) -> DataFrame:
    """Per restaurant: delivered orders, delivery delay in days, impossible and missing dates."""
    both = F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull()
    days = F.datediff("delivery_date", "order_date")
    ok = both & (days >= 0)
    return orders.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.when(both, 1)).alias("delivered"),
        F.avg(F.when(ok, days)).cast("double").alias("mean_days"),
        F.max(F.when(ok, days)).cast("int").alias("max_days"),
        F.count(F.when(both & (days < 0), 1)).alias("before_order"),
        F.count(F.when(F.col("delivery_date").isNull(), 1)).alias("undelivered"),
    )


def delivery_delay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_delay_summary(load_table(spark, data_dir, "food_order"))


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per restaurant: exact order count and approximate p50 and p90 of the amount.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group (rank
    error at most 1/accuracy), and every reported value is an amount that
    occurs.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        orders.where(F.col("restaurant_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("restaurant_id", "orders", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"))
    )


def approx_order_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_amount_quantiles(load_table(spark, data_dir, "food_order"))


def heavy_hitters(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all orders with a customer.

    Counts are exact: a per-customer count aggregates map-side, and the
    total is a scalar subquery rather than a value pulled to the driver.
    """
    with_customer = orders.where(F.col("customer_id").isNotNull())
    total = with_customer.select(F.count(F.lit(1))).scalar()
    counts = with_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= total * F.lit(share)).select(
        "customer_id", "orders", (F.col("orders") / total).cast("double").alias("share")
    )


def heavy_hitter_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(load_table(spark, data_dir, "food_order"))


# ---------------------------------------------------------------- dishes

def dish_nutrition_totals(dishes: DataFrame, bridge: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Per dish: bridge links, links to a known ingredient, and nutrient sums over them."""
    nutrients = ["carbs", "proteins", "fats", "fibers", "salt", "calories"]
    ing = ingredients.select(F.col("id").alias("_iid"), *[F.col(c).alias(f"_{c}") for c in nutrients])
    links = bridge.where(F.col("dish_id").isNotNull()).join(ing, bridge["ingredient_id"] == ing["_iid"], "left")
    stats = links.groupBy(F.col("dish_id").alias("_k")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count("_iid").alias("known"),
        *[F.sum(f"_{c}").cast("bigint").alias(c) for c in nutrients],
    )
    out = dishes.select("id").join(stats, dishes["id"] == stats["_k"], "left")
    return out.select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("known", F.lit(0)).alias("known"),
        *nutrients,
    )


def dish_nutrition_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dish_nutrition_totals(load_table(spark, data_dir, "dish"), load_table(spark, data_dir, "dish_ingredient"),
                                 load_table(spark, data_dir, "ingredient"))


def duplicate_dish_links(bridge: DataFrame) -> DataFrame:
    """(dish, ingredient) pairs linked by more than one bridge row, with the bridge ids."""
    return (
        bridge.where(F.col("dish_id").isNotNull() & F.col("ingredient_id").isNotNull())
        .groupBy("dish_id", "ingredient_id")
        .agg(F.count(F.lit(1)).alias("links"), F.sort_array(F.collect_list("id")).alias("bridge_ids"))
        .where(F.col("links") > 1)
    )


def duplicate_dish_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_dish_links(load_table(spark, data_dir, "dish_ingredient"))


# ---------------------------------------------------------------- customers

CUSTOMER_CHILDREN = [("food_order", "has_orders"), ("customer_address", "has_addresses"),
                     ("reviews_dish", "has_dish_reviews"), ("restaurant_review", "has_restaurant_reviews")]


def customers_without_children(customers: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Customers lacking at least one kind of child row, with a flag per child table."""
    out = customers.select("id")
    for table, flag in CUSTOMER_CHILDREN:
        refs = (children[table].where(F.col("customer_id").isNotNull())
                .groupBy(F.col("customer_id").alias(f"_{flag}")).agg(F.lit(True).alias(flag)))
        out = out.join(refs, out["id"] == refs[f"_{flag}"], "left").drop(f"_{flag}")
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for _, f in CUSTOMER_CHILDREN]
    out = out.select("id", *flags)
    return out.where(~(F.col("has_orders") & F.col("has_addresses") & F.col("has_dish_reviews")
                       & F.col("has_restaurant_reviews")))


def customers_without_children_job(spark: SparkSession, data_dir: str) -> DataFrame:
    children = {t: load_table(spark, data_dir, t) for t, _ in CUSTOMER_CHILDREN}
    return customers_without_children(load_table(spark, data_dir, "customer_info"), children)


def largest_documents(customers: DataFrame, children: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """The ``k`` customers whose view documents hold the most child elements."""
    parts = [
        df.select("customer_id", F.lit(1 if name == "food_order" else 0).alias("_is_order"))
        for name, df in children.items()
    ]
    refs = parts[0]
    for p in parts[1:]:
        refs = refs.unionByName(p)
    counts = refs.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_k")).agg(
        F.count(F.lit(1)).alias("elements"), F.sum("_is_order").cast("bigint").alias("orders")
    )
    scored = customers.select("id").join(counts, customers["id"] == counts["_k"], "left").select(
        "id", F.coalesce("elements", F.lit(0)).alias("elements"), F.coalesce("orders", F.lit(0)).alias("orders")
    )
    order = [F.col("elements").desc(), F.col("id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "elements", "orders")


def largest_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    children = {t: load_table(spark, data_dir, t) for t, _ in CUSTOMER_CHILDREN}
    children["payment_method"] = snapshot_reads(load_feed(spark, data_dir), "payment_method")
    return largest_documents(load_table(spark, data_dir, "customer_info"), children)


# ---------------------------------------------------------------- restaurants

def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per restaurant: reviews and distinct reviewing customers.

    The distinct count is exact and two-stage: (restaurant, customer) pairs
    are deduplicated map-side first, then counted per restaurant.  Unlike a
    per-group sketch it needs no fixed buffer per restaurant.
    """
    rows = reviews.where(F.col("restaurant_id").isNotNull() & F.col("customer_id").isNotNull())
    pairs = rows.groupBy("restaurant_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("restaurant_id").agg(
        F.sum("n").cast("bigint").alias("reviews"), F.count(F.lit(1)).alias("reviewers")
    )


def approx_distinct_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_reviewers(load_table(spark, data_dir, "restaurant_review"))


def reviews_of_restaurant(reviews: DataFrame, restaurant_id: int = 1) -> DataFrame:
    """All reviews of one restaurant, as stored (the filter reaches the Parquet scan)."""
    return reviews.where(F.col("restaurant_id") == F.lit(restaurant_id))


def reviews_of_restaurant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_of_restaurant(load_table(spark, data_dir, "restaurant_review"))


def restaurant_by_name(restaurants: DataFrame, services: DataFrame, addresses: DataFrame,
                       name: str | F.Column | None = None) -> DataFrame:
    """Restaurants named exactly ``name`` (default: restaurant 1's name) with service and address."""
    if name is None:
        name = restaurants.where(F.col("id") == 1).select("name").scalar()
    elif isinstance(name, str):
        name = F.lit(name)
    found = restaurants.where(F.col("name") == name).select("id", "name", "email", "phone")
    svc = services.select(F.col("restaurant_id").alias("_sid"), "delivery", "take_away")
    adr = addresses.select(F.col("restaurant_id").alias("_aid"), "city", "street")
    out = found.join(svc, found["id"] == svc["_sid"], "left").join(adr, found["id"] == adr["_aid"], "left")
    return out.select("id", "name", "email", "phone", "delivery", "take_away", "city", "street")


def restaurant_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_by_name(load_table(spark, data_dir, "restaurant_info"),
                              load_table(spark, data_dir, "restaurant_service"),
                              load_table(spark, data_dir, "restaurant_address"))


def norm(c: F.Column) -> F.Column:
    """Text compared without surrounding spaces or case."""
    return F.lower(F.trim(c))


def restaurant_view_filter(restaurants: DataFrame, addresses: DataFrame, services: DataFrame,
                           city: str | None = None, delivery: bool = True) -> DataFrame:
    """Restaurants in ``city`` (trimmed, any case; default restaurant 1's city) with the delivery flag."""
    if city is None:
        target = addresses.where(F.col("restaurant_id") == 1).select(norm(F.col("city"))).scalar()
    else:
        target = norm(F.lit(city))
    adr = addresses.where(norm(F.col("city")) == target).select(F.col("restaurant_id").alias("_aid"), "city")
    svc = services.where(F.col("delivery") == F.lit(delivery)).select(
        F.col("restaurant_id").alias("_sid"), "parking_lots")
    out = restaurants.join(adr, restaurants["id"] == adr["_aid"], "inner")
    out = out.join(svc, out["id"] == svc["_sid"], "inner")
    return out.select("id", "name", "city", "parking_lots")


def restaurant_view_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_view_filter(load_table(spark, data_dir, "restaurant_info"),
                                  load_table(spark, data_dir, "restaurant_address"),
                                  load_table(spark, data_dir, "restaurant_service"))


PROFILE_REVIEW = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("rating", T.IntegerType()),
    T.StructField("description", T.StringType()),
]))

# Sub-documents of the restaurant profile: (group, [(source column, field name), ...]).
PROFILE_GROUPS = [
    ("address", [("street", "street"), ("address_number", "number"), ("zip_code", "zipCode"),
                 ("city", "city"), ("country", "country")]),
    ("status", [("take_away", "takeAway"), ("delivery", "delivery"), ("dine_in", "dineIn")]),
    ("services", [("parking_lots", "parkingLots"), ("children_area", "childrenArea"),
                  ("children_food", "childrenFood")]),
]


def restaurant_profile(restaurants: DataFrame, services: DataFrame, addresses: DataFrame) -> DataFrame:
    """Restaurants having both a service and an address row, regrouped into sub-documents."""
    flat = inner_join_flat(restaurants, (services, "restaurant_id"), (addresses, "restaurant_id"))
    top = [("id", "ID"), ("name", "name"), ("province", "province"), ("vat_code", "vatCode"),
           ("email", "email"), ("accessible", "accessibleEntrance")]
    return group_columns(flat, top, PROFILE_GROUPS, empty_arrays={"reviews": PROFILE_REVIEW})


def restaurant_profile_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every profile as a JSON document with explicit nulls; returns the documents of this run."""
    profiles = restaurant_profile(load_table(spark, data_dir, "restaurant_info"),
                                  load_table(spark, data_dir, "restaurant_service"),
                                  load_table(spark, data_dir, "restaurant_address"))
    return append_rows(profiles, "restaurant_profile", root=root, fmt="json")


def restaurant_documents_json_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The restaurant view as JSON documents carrying ``_id`` and ``id``, upserted by ``_id``."""
    view = restaurant_view(snapshot_tables(spark, data_dir, RESTAURANT_VIEW_TABLES))
    return store_rows(encode_documents(view, "id"), "restaurant_documents", ["_id"], root)
