"""Learning from reviews and orders: rating prediction and dish recommendations.

Both are DataFrame aggregates and key-partitioned joins; no model is
collected to the driver and no job enumerates all customer-item pairs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.session import new_work_dir
from docweave.sinks import set_down
from docweave.sources.tables import load_table


def usable_ratings(reviews: DataFrame) -> DataFrame:
    """Restaurant reviews with a rating in 0..10 and both ids present."""
    return reviews.where(F.col("rating").between(0, 10) & F.col("restaurant_id").isNotNull()
                         & F.col("customer_id").isNotNull())


def held_out(usable: DataFrame, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test): test rows are those whose id is divisible by ``every``."""
    is_test = (F.col("id") % every) == 0
    return usable.where(~is_test), usable.where(is_test)


def fit_biases(train: DataFrame, user: str, item: str, rating: str = "rating",
               reg_user: float = 5.0, reg_item: float = 5.0, rounds: int = 3) -> tuple[F.Column, DataFrame, DataFrame]:
    """Regularised baseline model ``r ~ mu + b_user + b_item`` by alternating shrunken means.

    Returns ``mu`` (a scalar subquery), the user biases and the item biases.
    Each round is two grouped aggregates and two joins on a single key.
    """
    mu = train.select(F.avg(rating)).scalar()
    b_item = train.select(F.col(item)).distinct().withColumn("b_item", F.lit(0.0))
    b_user = None
    for _ in range(rounds):
        resid = train.join(b_item, item, "left").select(
            user, (F.col(rating) - mu - F.coalesce("b_item", F.lit(0.0))).alias("_r"))
        b_user = resid.groupBy(user).agg((F.sum("_r") / (F.count(F.lit(1)) + reg_user)).alias("b_user"))
        resid = train.join(b_user, user, "left").select(
            item, (F.col(rating) - mu - F.coalesce("b_user", F.lit(0.0))).alias("_r"))
        b_item = resid.groupBy(item).agg((F.sum("_r") / (F.count(F.lit(1)) + reg_item)).alias("b_item"))
    return mu, b_user, b_item


def predict_ratings(train: DataFrame, test: DataFrame, lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Predicted rating per test row (``id``, ``prediction``), clipped to [lo, hi]."""
    mu, b_user, b_item = fit_biases(train, "customer_id", "restaurant_id")
    scored = test.join(b_user, "customer_id", "left").join(b_item, "restaurant_id", "left")
    raw = mu + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_item", F.lit(0.0))
    return scored.select("id", F.least(F.lit(hi), F.greatest(F.lit(lo), raw)).cast("double").alias("prediction"))


def restaurant_rating_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out restaurant review ratings from who reviewed what."""
    train, test = held_out(usable_ratings(load_table(spark, data_dir, "restaurant_review")))
    return predict_ratings(train, test)


def rmse(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``rating``, joined on ``id``."""
    j = predictions.join(truth.select("id", "rating"), "id")
    return j.select(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"))


# ---------------------------------------------------------------- recommendations

def dish_scores(dishes: DataFrame, reviews: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Per dish: a shrunken mean rating (pulled towards the global mean; negative ratings break the schema's rule and don't count)."""
    valid = reviews.where((F.col("rating") >= 0) & F.col("dish_id").isNotNull())
    global_mean = valid.select(F.avg("rating")).scalar()
    stats = valid.groupBy("dish_id").agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    scored = dishes.where(F.col("restaurant_id").isNotNull()).select("id", "restaurant_id").join(
        stats, dishes["id"] == stats["dish_id"], "left")
    score = (F.coalesce("_s", F.lit(0)) + global_mean * prior_weight) / (F.coalesce("_n", F.lit(0)) + prior_weight)
    return scored.select(F.col("id").alias("dish_id"), "restaurant_id", score.alias("dish_score"))


def recommend_dishes(customers: DataFrame, dishes: DataFrame, reviews: DataFrame, orders: DataFrame,
                     k: int = 10) -> DataFrame:
    """Top ``k`` unreviewed dishes per customer, from restaurants the customer uses.

    Score = the customer's share of activity at the dish's restaurant (orders
    there plus dish reviews there) times the dish's shrunken mean rating.
    Within one restaurant the ranking follows the dish score, so the best
    ``k`` unreviewed dishes of a restaurant lie among its top ``k + m``,
    where ``m`` is how many of its dishes the customer reviewed.  Menus are cut
    into lists of ``k`` dishes in that order, and a customer's row asks for the first of
    them only.  The best ``k`` dishes of all lie in the ``k`` lists with the best first dish, so
    single dishes are ranked from those lists alone, and the result equals ranking every dish.
    Customers without any activity get the best-rated dishes of all.
    """
    work = new_work_dir(customers.sparkSession, "recommendations")
    scores = set_down(dish_scores(dishes, reviews), os.path.join(work, "scores"))
    position = F.row_number().over(Window.partitionBy("restaurant_id").orderBy(F.desc("dish_score"), "dish_id"))
    menus = (scores.withColumn("_list", F.floor((position - 1) / k).cast("int")).groupBy("restaurant_id", "_list")
             .agg(F.collect_list(F.struct("dish_id", "dish_score")).alias("_menu")))
    reviewed = (reviews.where(F.col("customer_id").isNotNull() & F.col("dish_id").isNotNull())
                .select("customer_id", "dish_id").distinct())
    reviewed_at = reviewed.join(scores.select("dish_id", "restaurant_id"), "dish_id")
    activity = (
        orders.where(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .select("customer_id", "restaurant_id", F.lit(None).cast("bigint").alias("_seen"))
        .unionByName(reviewed_at.select("customer_id", "restaurant_id", F.col("dish_id").alias("_seen")))
        .groupBy("customer_id", "restaurant_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count("_seen").alias("_m"), F.collect_set("_seen").alias("_seen"))
    )
    activity = activity.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    activity = set_down(activity, os.path.join(work, "activity"))
    totals = activity.groupBy("customer_id").agg(F.sum("_n").alias("_total"))
    affinity = activity.join(totals, "customer_id").withColumn("affinity", F.col("_n") / F.col("_total"))
    wanted = affinity.withColumn("_list", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") + k - 1) / k).cast("int"))))
    unseen = F.filter("_menu", lambda d: ~F.coalesce(F.array_contains("_seen", d["dish_id"]), F.lit(False)))
    # Negative scores, so that the smallest element is the one that ranks first.
    offers = F.transform(unseen, lambda d: F.struct((-F.col("affinity") * d["dish_score"]).alias("_cost"), d["dish_id"].alias("dish_id")))
    lists = wanted.join(menus, ["restaurant_id", "_list"]).select("customer_id", "restaurant_id", offers.alias("_offers")).where(F.size("_offers") > 0)
    first = Window.partitionBy("customer_id").orderBy(F.array_min("_offers"))
    lists = lists.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= k)
    scored = lists.select("customer_id", "restaurant_id", F.inline("_offers")).select(
        "customer_id", "dish_id", "restaurant_id", (-F.col("_cost")).alias("score"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), "dish_id")
    best = scores.orderBy(F.desc("dish_score"), "dish_id").limit(k)
    best = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("dish_score"), "dish_id")))  # k rows
    new = customers.select(F.col("id").alias("customer_id")).join(activity, "customer_id", "left_anti")
    fallback = new.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k)))).join(best, "rank").select(
        "customer_id", "dish_id", "restaurant_id", F.col("dish_score").alias("score"), "rank")
    ranks = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranks.unionByName(fallback).select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "dish_id", "restaurant_id",
        F.col("score").cast("double").alias("score"))


def dish_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_dishes(load_table(spark, data_dir, "customer_info"), load_table(spark, data_dir, "dish"),
                            load_table(spark, data_dir, "reviews_dish"), load_table(spark, data_dir, "food_order"))
