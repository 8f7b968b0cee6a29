"""Jobs over the change feed: decoding, quarantine, state, history and audit.

Every job reads the whole feed.  Redelivered records (equal topic,
partition and offset) count once, tombstones and undecodable values
carry no change, and each key's changes apply in offset order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.arrays import array_aggr_retract
from docweave.operators.sequence import DEFAULT_BUCKET, with_previous, with_rank, with_running_max_before
from docweave.operators.state import (
    SNAPSHOT_TIME,
    apply_changes,
    current_table,
    net_effects_all,
    state_as_of,
    table_counts_all,
)
from docweave.schema import EXPORTED, TABLES, TOPIC_PREFIX, Tables
from docweave.session import new_work_dir
from docweave.sinks import append_rows, batch_ids, store_rows
from docweave.sources import feed as feedlib
from docweave.sources.snapshot import record_events, snapshot_events, snapshot_records
from docweave.sources.tables import load_feed, load_feed_by_topic, load_table, load_tables
from docweave.streaming.state import ChangeState

ALL_TABLES = list(TABLES)


def _ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


# ---------------------------------------------------------------- decoding

def cdc_snapshot_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every exported row as a snapshot read event (op r), written as keyed records, one folder per topic."""
    path = os.path.join(root or new_work_dir(spark, "snapshot"), "records")
    snapshot_records(snapshot_events(load_tables(spark, data_dir))).write.mode("overwrite").partitionBy("topic").parquet(path)
    return record_events(spark.read.parquet(path))


def cdc_decode_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Signed row changes of the whole feed; records that are not valid JSON go to the quarantine table."""
    rejected_feed_records_job(spark, data_dir, root)
    return feedlib.cdc_decode(load_feed(spark, data_dir))


def route_topics_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The feed split by declared table, one folder ``table=<name>`` each; undeclared topics are left unread."""
    path = os.path.join(root or new_work_dir(spark, "routed"), "topics")
    routed = feedlib.route_topics(load_feed(spark, data_dir))
    routed.write.mode("overwrite").partitionBy("table").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def rejected_feed_records_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Undecodable records, appended to the quarantine table once each."""
    return append_rows(feedlib.rejected_records(load_feed(spark, data_dir)), "quarantine", feedlib.RECORD_ID, root)


def duplicate_feed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the broker delivered more than once."""
    return feedlib.duplicate_records(load_feed(spark, data_dir))


def compact_feed(feed: DataFrame) -> DataFrame:
    """Log compaction: each (topic, key)'s last record, without keys ending in a tombstone.

    ``max_by`` per (topic, key) is reduced map-side, so a key rewritten very
    often does not load one task with its whole history.  Redelivered copies
    are identical and need no removal.
    """
    last = (
        feed.groupBy("topic", "key")
        .agg(F.max_by(F.struct("partition", "offset", "value"), F.col("offset")).alias("r"))
    )
    return last.where(F.col("r.value").isNotNull()).select(
        "topic",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.value").alias("value"),
    )


def compacted_feed_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The compacted records, written as a new table; the feed itself is never changed."""
    return append_rows(compact_feed(load_feed(spark, data_dir)), "compacted_feed", root=root)


# ---------------------------------------------------------------- current state

def current_orders_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current order rows after the feed.

    The last change of every changed order is kept with its offset, deletes
    included, so an older change that arrives in a later run cannot revive a
    deleted order.  The current table is then written as a keyed store.
    """
    root = root or new_work_dir(spark, "orders")
    orders = load_table(spark, data_dir, "food_order")
    state = ChangeState(spark, root, Tables({"food_order": orders}), ["food_order"])
    done = batch_ids(spark, state.folder("food_order"))
    changes = feedlib.record_changes(load_feed(spark, data_dir), TABLES["food_order"], deduped=True)
    state.write_batch(done[-1] + 1 if done else 0, {"food_order": changes})
    return store_rows(state.current("food_order"), "food_order", root=root)


def current_payment_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods, which exist only in the feed, rebuilt from no rows."""
    return current_table(None, load_feed(spark, data_dir), "payment_method")


def current_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants after the feed, with the number of changes applied to each."""
    return current_table(load_table(spark, data_dir, "restaurant_info"), load_feed(spark, data_dir),
                         "restaurant_info", with_counts=True)


def _export_or_none(spark, data_dir, name):
    return load_table(spark, data_dir, name) if name in EXPORTED else None


def current_table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and current row counts, inserts and deletes of every table, in one pass over the feed."""
    return table_counts_all(load_tables(spark, data_dir), load_feed(spark, data_dir))


def net_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net effect of the whole feed per changed key, in one pass over the feed."""
    return net_effects_all(load_tables(spark, data_dir), load_feed(spark, data_dir))


ORDERS_AS_OF_DEFAULT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def orders_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = ORDERS_AS_OF_DEFAULT) -> DataFrame:
    """The order table as it stood at commit time ``at``."""
    return state_as_of(load_table(spark, data_dir, "food_order"), load_feed(spark, data_dir), "food_order",
                       _ms(at))


def orders_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_as_of(spark, data_dir)


def versions(export: DataFrame | None, feed: DataFrame, name: str,
             snapshot_time: dt.datetime = SNAPSHOT_TIME, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """History of a table: one row per version of each key with its validity interval.

    A version starts at the snapshot (export rows) or at its change's commit
    and ends at the commit of the key's next change.
    """
    spec = TABLES[name]
    cols = spec.column_names
    changes = feedlib.record_changes(feed, spec).select(
        "pk", F.col("_offset").alias("_ord"), "_deleted",
        F.timestamp_millis("_commit_ms").alias("valid_from"), *cols,
    )
    steps = changes
    if export is not None:
        start = export.select(
            F.col(spec.key).alias("pk"), F.lit(-1).cast("long").alias("_ord"), F.lit(False).alias("_deleted"),
            F.lit(snapshot_time).cast("timestamp").alias("valid_from"), *cols,
        )
        steps = start.unionByName(changes)
    steps = with_previous(steps, ["pk"], "_ord", F.col("valid_from"), "valid_to",
                          bucket_size=bucket_size, following=True)
    live = steps.where(~F.col("_deleted"))
    return with_rank(live, ["pk"], "_ord", "version", bucket_size=bucket_size)


def order_versions(spark: SparkSession, data_dir: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per version of each order: version number, validity and the tracked columns."""
    ranked = versions(load_table(spark, data_dir, "food_order"), load_feed(spark, data_dir), "food_order",
                      bucket_size=bucket_size)
    return ranked.select(
        F.col("pk").alias("id"), F.col("version").cast("int").alias("version"), "valid_from", "valid_to",
        "customer_id", "payment_date", "delivery_date", "total_amount",
    )


def order_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_versions(spark, data_dir)


# ---------------------------------------------------------------- moves, audit, lateness

# Child tables and the column naming their parent.
PARENT_COLUMNS = {
    "order": "customer_id",
    "customer_address": "customer_id",
    "payment_method": "customer_id",
    "reviews_dish": "customer_id",
    "restaurant_review": "customer_id",
    "dish": "restaurant_id",
    "dish_ingredient": "dish_id",
}


def child_moves(feed: DataFrame) -> DataFrame:
    """Updates that change a child's parent column, with the old and new parent."""
    env = feedlib.parse_envelopes(feedlib.dedupe_records(feed)).where(
        (F.col("status") == "ok") & (F.col("op") == "u")
    )
    table = feedlib.table_of_topic(F.col("topic"))
    column = F.create_map(*[F.lit(x) for kv in PARENT_COLUMNS.items() for x in kv])[table]
    env = env.where(F.col("topic").isin(*[TOPIC_PREFIX + t for t in PARENT_COLUMNS])).select(
        "*", table.alias("table"), column.alias("column")
    )
    def parent(image):
        value = F.lit(None).cast("string")
        for c in sorted(set(PARENT_COLUMNS.values())):
            value = F.when(F.col("column") == c, F.get_json_object(image, f"$.{c}")).otherwise(value)
        return value.try_cast("bigint")

    old, new = parent(F.col("before")), parent(F.col("after"))
    return env.select(
        "topic", "partition", "offset", "table",
        feedlib.pk_of(F.col("table"), F.col("after")).alias("pk"),
        "column", old.alias("old_parent"), new.alias("new_parent"), "commit_ms",
    ).where(~F.col("old_parent").eqNullSafe(F.col("new_parent")))


def child_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return child_moves(load_feed(spark, data_dir))


def _text_columns() -> dict[str, bool]:
    out = {}
    for spec in TABLES.values():
        for c, t in spec.columns:
            out[f"{spec.db_name}.{c}"] = isinstance(t, T.StringType)
    return out


def audit_log(feed: DataFrame) -> DataFrame:
    """One row per changed column value of each c, u and d record.

    Values are JSON text (``null`` for NULL).  Images are read as
    ``map<string,string>``; text columns are re-quoted from the declared
    schema so that a string "5" and a number 5 stay distinct.
    """
    env = feedlib.parse_envelopes(feedlib.dedupe_records(feed)).where(
        (F.col("status") == "ok") & F.col("op").isin("c", "u", "d")
    )
    as_map = T.MapType(T.StringType(), T.StringType())
    env = env.select(
        "topic", "partition", "offset", "op", "commit_ms",
        feedlib.table_of_topic(F.col("topic")).alias("table"),
        F.from_json("before", as_map).alias("b"), F.from_json("after", as_map).alias("a"),
        F.coalesce(F.col("after"), F.col("before")).alias("_img"),
    )
    cols = F.array_distinct(F.concat(F.coalesce(F.map_keys("b"), F.array()),
                                     F.coalesce(F.map_keys("a"), F.array())))
    rows = env.select("*", F.explode(cols).alias("column"))
    text = F.create_map(*[F.lit(x) for kv in _text_columns().items() for x in kv])
    is_text = F.coalesce(text[F.concat_ws(".", "table", "column")], F.lit(False))

    def as_json(v):
        quoted = F.regexp_replace(F.to_json(F.array(v)), r"^\[|\]$", "")
        return F.when(v.isNull(), F.lit("null")).when(is_text, quoted).otherwise(v)

    old = F.when(F.col("op") == "c", F.lit(None)).otherwise(as_json(F.col("b")[F.col("column")]))
    new = F.when(F.col("op") == "d", F.lit(None)).otherwise(as_json(F.col("a")[F.col("column")]))
    keep = (
        F.when(F.col("op") == "c", F.col("a")[F.col("column")].isNotNull())
        .when(F.col("op") == "d", F.col("b")[F.col("column")].isNotNull())
        .otherwise(~old.eqNullSafe(new))
    )
    return rows.where(keep).select(
        "topic", "partition", "offset", "table", feedlib.pk_of(F.col("table"), F.col("_img")).alias("pk"),
        "column", "op", old.cast("string").alias("old_value"), new.cast("string").alias("new_value"),
        "commit_ms",
    )


def audit_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The audit table after appending the feed's entries; entries it holds are neither rewritten nor repeated."""
    return append_rows(audit_log(load_feed(spark, data_dir)), "audit_log", [*feedlib.RECORD_ID, "column"], root)


def late_records(feed: DataFrame, bucket_size: int = DEFAULT_BUCKET, newest: DataFrame | None = None) -> DataFrame:
    """Records whose timestamp is behind the newest earlier record of their partition.

    ``newest`` (``topic``, ``partition``, ``newest``) has the largest timestamp before the feed begins, if there is one.
    """
    recs = feedlib.dedupe_records(feed).select("topic", "partition", "offset", "timestamp")
    recs = with_running_max_before(recs, ["topic", "partition"], "offset", "timestamp", "_newest",
                                   bucket_size=bucket_size)
    if newest is not None:
        recs = recs.join(newest, ["topic", "partition"], "left").withColumn("_newest", F.greatest("_newest", "newest"))
    lag = (F.unix_micros("_newest") - F.unix_micros("timestamp")) / 1000
    return recs.where(F.col("timestamp") < F.col("_newest")).select(
        "topic", "partition", "offset", "timestamp", F.floor(lag).cast("bigint").alias("lag_ms")
    )


def late_feed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_records(load_feed(spark, data_dir))


def capture_latency_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: decodable records and approximate p50/p95/p99 of capture minus commit time.

    ``percentile_approx`` keeps a mergeable sketch per topic, so the
    aggregate combines map-side like any other; ``accuracy`` bounds the
    rank error by 1/accuracy.
    """
    env = feedlib.parse_envelopes(feed).where(~F.col("status").isin("tombstone", "malformed_json"))
    env = feedlib.dedupe_records(env.select(*feedlib.RECORD_ID, "capture_ms", "commit_ms"))
    latency = F.col("capture_ms") - F.col("commit_ms")
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return env.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def capture_latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_latency_quantiles(load_feed(spark, data_dir))


# ---------------------------------------------------------------- retraction

def link_additions(bridge: DataFrame) -> DataFrame:
    """Every exported bridge row as an addition of its ingredient to its dish."""
    return bridge.where(F.col("dish_id").isNotNull()).select(
        "dish_id", "ingredient_id", F.lit(-1).cast("long").alias("_seq"), F.lit(1).alias("_sign"))


def link_changes(feed: DataFrame) -> DataFrame:
    """The feed's additions and retractions of ingredients: u retracts the before image and adds the after image, d retracts."""
    changes = feedlib.decode_changes(feedlib.relation_for(feed, "dish_ingredient")).select(
        F.get_json_object("row", "$.dish_id").try_cast("bigint").alias("dish_id"),
        F.get_json_object("row", "$.ingredient_id").try_cast("bigint").alias("ingredient_id"),
        (F.col("offset") * 2 + F.col("image")).alias("_seq"),
        F.col("sign").alias("_sign"),
    )
    return changes.where(F.col("dish_id").isNotNull())


def ingredient_multiset(bridge: DataFrame, feed: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Each dish's linked ingredient ids over the bridge table's change log.

    The log is the exported table, then the feed in offset order.  A retraction removes one equal element or nothing.
    """
    log = link_additions(bridge).unionByName(link_changes(feed))
    out = array_aggr_retract(log, ["dish_id"], "ingredient_id", "_seq", "_sign", bucket_size)
    return out.select("dish_id", F.col("values").alias("ingredient_ids"))


def ingredient_multiset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_multiset(load_table(spark, data_dir, "dish_ingredient"), load_feed(spark, data_dir))


# ---------------------------------------------------------------- consistency of the history

def _wire_struct(df: DataFrame, spec) -> F.Column:
    fields = []
    for c, t in spec.columns:
        v = F.col(c)
        if isinstance(t, T.DateType):
            v = F.unix_date(v)
        fields.append(v.cast(spec.wire_schema[c].dataType).alias(c))
    return F.struct(*fields)


def sequence_problems(export: DataFrame | None, feed: DataFrame, name: str,
                      bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Changes of one table that break its history.

    ``missing_row``: u or d with no current row; ``before_mismatch``: u or d
    whose before image differs from the current row; ``exists``: c or r
    while a row is current.
    """
    spec = TABLES[name]
    recs = feedlib.relation_for(feed, spec.db_name)
    env = feedlib.parse_envelopes(feedlib.dedupe_records(recs)).where(F.col("status") == "ok")
    key_field = "restaurant_id" if spec.name in feedlib.RESTAURANT_KEYED else "id"
    wire = spec.wire_schema
    steps = env.select(
        F.get_json_object(F.coalesce("after", "before"), f"$.{key_field}").try_cast("bigint").alias("pk"),
        "topic", "partition", "offset", "op",
        F.from_json("before", wire).alias("_before"),
        F.struct((F.col("op") != "d").alias("exists"), F.from_json("after", wire).alias("row")).alias("_state"),
    )
    if export is not None:
        start = export.select(
            F.col(spec.key).alias("pk"), F.lit(spec.topic).alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.lit(-1).cast("long").alias("offset"), F.lit(None).cast("string").alias("op"),
            F.lit(None).cast(wire).alias("_before"),
            F.struct(F.lit(True).alias("exists"), _wire_struct(export, spec).alias("row")).alias("_state"),
        )
        steps = start.unionByName(steps)
    steps = with_previous(steps, ["pk"], "offset", F.col("_state"), "_prev", bucket_size=bucket_size)
    current = F.col("_prev").isNotNull() & F.col("_prev.exists")
    problem = (
        F.when(F.col("op").isin("u", "d") & ~current, F.lit("missing_row"))
        .when(F.col("op").isin("u", "d") & ~F.col("_before").eqNullSafe(F.col("_prev.row")),
              F.lit("before_mismatch"))
        .when(F.col("op").isin("c", "r") & current, F.lit("exists"))
    )
    return steps.where(F.col("op").isNotNull()).select(
        "topic", "partition", "offset", "pk", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def feed_sequence_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = load_feed_by_topic(spark, data_dir)
    parts = [sequence_problems(_export_or_none(spark, data_dir, n), feed, n) for n in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_method_mix(feed: DataFrame) -> DataFrame:
    """Current payment methods per normalised name, with distinct customers."""
    pm = apply_changes(None, feedlib.record_changes(feed, TABLES["payment_method"]), TABLES["payment_method"])
    method = F.lower(F.trim(F.col("name")))
    per_pair = pm.groupBy(method.alias("method"), "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("method").agg(
        F.sum("n").alias("methods"), F.count("customer_id").alias("customers")
    )


def payment_method_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_mix(load_feed(spark, data_dir))
