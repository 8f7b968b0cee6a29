"""Incremental maintenance of the single views from the change-feed stream.

A streaming aggregate joined back to a stream cannot express inserts,
updates and deletes of nested documents, so maintenance runs in
``foreachBatch`` with ordinary batch DataFrames:

1. quarantine the batch's records that carry no applicable change, each once;
2. apply each table's last change per key, which drops redelivered ones, to the stored rows (``streaming/rows.py``),
   which gives every changed row as it was stored before and as it is now;
3. find each view's affected root keys from these rows: changed roots, the old and new
   parents of changed children, and the embedders of lookup rows whose visible columns
   changed, found through the copy of the embedding table that is laid out by the lookup's key;
4. read the rows of those documents from their partitions and run the ordinary view definition;
5. write the rebuilt documents, and delete markers for affected keys that
   no longer have a root, to ``store/<view>/batch=<id>``.

A batch thus reads the partitions that it touches, not whole tables.  Every write
overwrites its own batch folder, so a replayed batch leaves the store as it was; progress
lives in the stream's checkpoint under the same work folder, so a restarted query resumes
after the last committed batch.  Readers take, per key, the document of the latest batch.
Folding puts one folder in place of many while the stream goes on.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.documents import JSON_OPTIONS
from docweave.operators.state import current_tables
from docweave.plans.checks import compare_stores
from docweave.plans.views import (
    CUSTOMER_VIEW_TABLES,
    DISH_VIEW_TABLES,
    ORDER_CUSTOMER_FIELDS,
    ORDER_RESTAURANT_FIELDS,
    ORDER_VIEW_TABLES,
    RESTAURANT_VIEW_TABLES,
    VIEW_COLUMNS,
    customer_orders_view,
    current_state,
    customer_view,
    dish_view,
    order_view,
    restaurant_view,
)
from docweave.schema import TABLES, Tables
from docweave.session import new_work_dir
from docweave.sinks import FOLD, KeyedStore, RecordLog, append_rows, batch_ids, delete_folder, set_down, store_rows
from docweave.sources import feed as feedlib
from docweave.sources.tables import feed_stream, load_feed, load_feed_by_topic, load_tables
from docweave.streaming.archive import archive_feed, archive_stream
from docweave.streaming.rows import RowLog, whole_table


def _semi(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    k = keys.select(F.col(keys.columns[0]).alias("_key"))
    return df.join(k, df[col] == k["_key"], "left_semi")


@dataclass(frozen=True)
class ViewDeps:
    """How a view depends on its tables.

    ``children``: (table, column naming the root).  ``lookups``: (changed
    table, current table embedding it, column pointing at it, column naming
    the root).
    """

    name: str
    root: str
    build: Callable[[Tables], DataFrame]
    tables: tuple[str, ...]
    children: tuple[tuple[str, str], ...]
    lookups: tuple[tuple[str, str, str, str], ...]


CUSTOMER = ViewDeps(
    "customer", "customer_info", customer_view, tuple(CUSTOMER_VIEW_TABLES),
    (("food_order", "customer_id"), ("customer_address", "customer_id"), ("payment_method", "customer_id"),
     ("reviews_dish", "customer_id"), ("restaurant_review", "customer_id")),
    (("dish", "reviews_dish", "dish_id", "customer_id"),
     ("restaurant_info", "restaurant_review", "restaurant_id", "customer_id")),
)
CUSTOMER_ORDERS = ViewDeps(
    "customer_orders", "customer_info", customer_orders_view, ("customer_info", "food_order"),
    (("food_order", "customer_id"),), (),
)
DISH = ViewDeps(
    "dish", "dish", dish_view, tuple(DISH_VIEW_TABLES),
    (("dish_ingredient", "dish_id"), ("reviews_dish", "dish_id")),
    (("ingredient", "dish_ingredient", "ingredient_id", "dish_id"),
     ("restaurant_info", "dish", "restaurant_id", "id")),
)
RESTAURANT = ViewDeps(
    "restaurant", "restaurant_info", restaurant_view, tuple(RESTAURANT_VIEW_TABLES),
    (("restaurant_service", "restaurant_id"), ("restaurant_address", "restaurant_id"),
     ("restaurant_review", "restaurant_id"), ("dish", "restaurant_id")),
    (),
)
ORDER = ViewDeps(
    "order", "food_order", order_view, tuple(ORDER_VIEW_TABLES), (),
    (("customer_info", "food_order", "customer_id", "id"),
     ("restaurant_info", "food_order", "restaurant_id", "id")),
)
VIEW_DEPS = {v.name: v for v in (CUSTOMER, CUSTOMER_ORDERS, DISH, RESTAURANT, ORDER)}


# What a view shows of a changed lookup row, where that is not the whole row.
EMBEDDED = {
    ("customer", "dish"): ("name",), ("customer", "restaurant_info"): ("name",),
    ("order", "customer_info"): tuple(ORDER_CUSTOMER_FIELDS), ("order", "restaurant_info"): tuple(ORDER_RESTAURANT_FIELDS),
}


def affected_keys(deps: ViewDeps, changes: dict[str, DataFrame], current: Tables) -> DataFrame:
    """Root keys (column ``id``) that a batch of changes names: changed roots, the parents in
    both images of changed children, and the embedders of changed lookup rows."""
    parts = [changes[deps.root].select(F.col("pk").alias("id"))]
    for child, fk in deps.children:
        c = changes[child]
        parts.append(c.select(F.get_json_object("_before", f"$.{fk}").try_cast("bigint").alias("id")))
        parts.append(c.select(F.get_json_object("_after", f"$.{fk}").try_cast("bigint").alias("id")))
    for lookup, via, via_col, out_col in deps.lookups:
        parts.append(_semi(current[via], via_col, changes[lookup].select("pk")).select(F.col(out_col).alias("id")))
    return reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull()).distinct()


def copied_columns(views: list[ViewDeps]) -> dict[str, dict[str, set[str]]]:
    """For every table of ``views`` the columns that its rows are looked up by, the primary key first, and what is read there."""
    copies = {t: {TABLES[t].key: set()} for v in views for t in v.tables}
    for v in views:
        shown = VIEW_COLUMNS[v.name]
        copies[v.root][TABLES[v.root].key] |= {*shown[v.root]}
        for table, column in v.children:
            copies[table].setdefault(column, set()).update(shown[table])
        for lookup, via, via_col, out_col in v.lookups:
            copies[lookup][TABLES[lookup].key] |= {*shown[lookup], *EMBEDDED.get((v.name, lookup), TABLES[lookup].column_names)}
            copies[via].setdefault(via_col, set()).add(out_col)
    for by in copies.values():
        next(iter(by.values())).update(by)  # a changed row names the documents that it leaves
    return copies


def in_parallel(tasks: list[Callable]) -> list:
    """Run independent Spark jobs at the same time: many of them are too small to fill a cluster."""
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


BOOTSTRAP_BATCH = -1


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


PARTITION_BYTES = 128 << 20
RECORD = (("topic", T.StringType()), ("partition", T.IntegerType()), ("offset", T.LongType()))
QUARANTINE = T.StructType([T.StructField(n, t) for n, t in (*RECORD, ("reason", T.StringType()), ("raw", T.StringType()))])
LATENCY = T.StructType([T.StructField(n, t) for n, t in (
    *RECORD, ("view", T.StringType()), *((n, T.LongType()) for n in ("batch", "commit_ms", "rewritten_ms", "latency_ms")))])


class ViewMaintenance:
    """Keeps a set of views current from micro-batches of the change feed.

    Rows and documents are split into ``partitions`` by key, by default one for each 128 MB of the
    exports; the number is fixed when the work folder is first used.  With
    ``fold_every``, the folders of that many batches are folded into one.  With ``measure``, every change
    is logged with the time at which each view's documents were stored.
    """

    def __init__(self, spark: SparkSession, root: str, exports: Tables, views: list[ViewDeps],
                 partitions: int | None = None, fold_every: int | None = None, measure: bool = False):
        self.spark, self.root, self.views, self.exports, self.fold_every = spark, root, views, exports, fold_every
        self.latency = RecordLog(spark, os.path.join(root, "latency"), LATENCY, ["view"]) if measure else None
        self.partitions = self._layout(partitions)
        self.tables = {n: RowLog(spark, root, n, copies, self.partitions) for n, copies in sorted(copied_columns(views).items())}
        self.rebuilt = path_exists(spark, os.path.join(root, "position", "_SUCCESS"))
        empty = Tables({n: spark.createDataFrame([], TABLES[n].schema) for n in self.tables})
        self.stores = {v.name: KeyedStore(spark, os.path.join(root, "store", v.name), partitions=self.partitions, schema=v.build(empty).schema)
                       for v in views}

    def _layout(self, partitions: int | None) -> int:
        path = os.path.join(self.root, "layout")
        if not path_exists(self.spark, os.path.join(path, "_SUCCESS")):
            size = sum(int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in self.exports.frames.values())
            partitions = partitions or min(4096, max(8, size // PARTITION_BYTES))
            self.spark.range(partitions, partitions + 1).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).first()[0]

    def bootstrap(self, changes: dict[str, DataFrame] | None = None) -> None:
        """Store every table as of the exports, with ``changes`` applied, and every view; once per work folder."""

        def start(name: str) -> None:
            log = self.tables[name]
            if BOOTSTRAP_BATCH not in batch_ids(self.spark, log.folder) and not batch_ids(self.spark, log.folder, FOLD):
                export = self.exports[name] if name in self.exports else None
                if export is not None or changes is not None:
                    log.start(whole_table(export, log.spec, changes and changes[name]), BOOTSTRAP_BATCH)

        def build(view: ViewDeps) -> None:
            store = self.stores[view.name]
            if BOOTSTRAP_BATCH not in batch_ids(self.spark, store.folder) and not batch_ids(self.spark, store.folder, FOLD):
                by = {n: None for n in view.tables} | dict(view.children)
                store.write(view.build(Tables({n: self.tables[n].rows(k) for n, k in by.items()})), BOOTSTRAP_BATCH)

        in_parallel([partial(start, n) for n in self.tables])
        in_parallel([partial(build, v) for v in self.views])

    def unread(self, records: DataFrame) -> DataFrame:
        """Records from the position on that a rebuild has reached; all records without a rebuild."""
        if not self.rebuilt:
            return records
        position = self.spark.read.parquet(os.path.join(self.root, "position"))
        joined = records.join(position, ["topic", "partition"], "left")
        return joined.where(F.coalesce(F.col("offset") >= F.col("position"), F.lit(True))).select(*records.columns)

    def quarantine(self, records: DataFrame, batch_id: int) -> None:
        """Keep records without an applicable change, each once: undecodable ones, and changes whose key is no number."""
        env = feedlib.parse_envelopes(records)
        declared = F.col("topic").isin(*[s.topic for s in TABLES.values()])
        key = feedlib.pk_of(feedlib.table_of_topic(F.col("topic")), F.coalesce("after", "before"))
        reason = F.when(F.col("status") != "ok", F.col("status")).when(declared & key.isNull(), F.lit("bad_key"))
        bad = env.withColumn("reason", reason).where("reason is not null and reason != 'tombstone'")
        RecordLog(self.spark, os.path.join(self.root, "quarantine"), QUARANTINE).append(bad, batch_id)

    def affected(self, view: ViewDeps, changed: dict[str, DataFrame]) -> DataFrame | None:
        """(``table``, ``pk``, ``id``): the view's documents that each changed row can alter; None if no table of the view changed."""
        parts = []

        def add(table: str, ids: DataFrame) -> None:
            parts.append(ids.select(F.lit(table).alias("table"), "pk", "id"))

        if view.root in changed:
            add(view.root, changed[view.root].select("pk", F.col("pk").alias("id")))
        for child, fk in view.children:
            if child in changed:
                add(child, changed[child].select("pk", F.explode(F.array(f"old.{fk}", f"new.{fk}")).alias("id")))
        for lookup, via, via_col, out_col in view.lookups:
            if lookup in changed:
                shown = EMBEDDED.get((view.name, lookup), TABLES[lookup].column_names)
                same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in shown]
                altered = changed[lookup].where(~reduce(lambda a, b: a & b, same) | F.col("old").isNull() | F.col("new").isNull())
                embedders = self.tables[via].rows(via_col, self.tables[via].find(altered.select("pk")))
                add(lookup, embedders.select(F.col(via_col).alias("pk"), F.col(out_col).alias("id")))
        return reduce(DataFrame.unionByName, parts).where("id is not null") if parts else None

    def cut(self, view: ViewDeps, keys: DataFrame) -> Tables:
        """The rows that make up the documents ``keys``, read from their partitions."""
        found = self.tables[view.root].find(keys)
        t = {view.root: self.tables[view.root].rows(keys=found)}
        for child, fk in view.children:
            t[child] = self.tables[child].rows(fk, found)

        def embedded(lookup: str, via: str, column: str) -> DataFrame:
            """What the documents embed, with other rows of the same partitions: the view takes those that it needs."""
            return self.tables[lookup].rows(parts=self.tables[lookup].find(t[via].select(column)).parts)

        rows = in_parallel([partial(embedded, *lookup[:3]) for lookup in view.lookups])
        return Tables(t | {lookup: r for (lookup, *_), r in zip(view.lookups, rows)})

    def refresh(self, view: ViewDeps, changed: dict[str, DataFrame], records: DataFrame, batch_id: int, work: str) -> DataFrame | None:
        """Rebuild and store the documents of ``view`` that the changed rows can alter; returns the changes' latency if it is measured."""
        affected = self.affected(view, changed)
        if affected is not None:
            if self.latency is not None:
                affected = set_down(affected, os.path.join(work, f"affected-{view.name}"))
            keys = set_down(affected.select("id").distinct(), os.path.join(work, f"keys-{view.name}"))
            cut = self.cut(view, keys)
            self.stores[view.name].write(view.build(cut), batch_id, keys, present=cut[view.root].select("id"))
        if self.latency is None:
            return None
        stored = None
        if affected is not None:  # documents that are there now or were there before
            stored = cut[view.root].select("id")
            if view.root in changed:
                stored = stored.unionByName(changed[view.root].where("old is not null").select(F.col("pk").alias("id")))
            stored = affected.join(stored, "id", "left_semi").select("table", "pk").distinct()
        return self.latencies(view, records, stored, batch_id)

    def latencies(self, view: ViewDeps, records: DataFrame, stored: DataFrame | None, batch_id: int) -> DataFrame:
        """One row per change of a table that ``view`` reads; ``stored`` are the changed rows whose documents have just been stored."""
        now = time.time_ns() // 1_000_000
        names = {TABLES[t].topic: t for t in view.tables}
        env = feedlib.parse_envelopes(records.where(F.col("topic").isin(*names))).where("status = 'ok'")
        table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("topic")]
        changes = env.select("topic", "partition", "offset", "commit_ms", table.alias("table"),
                             feedlib.pk_of(feedlib.table_of_topic(F.col("topic")), F.coalesce("after", "before")).alias("pk"))
        if stored is None:
            changes = changes.withColumn("rewritten_ms", F.lit(None).cast("bigint"))
        else:
            changes = changes.join(stored.withColumn("rewritten_ms", F.lit(now)), ["table", "pk"], "left")
        changes = changes.withColumns({"view": F.lit(view.name), "batch": F.lit(batch_id).cast("bigint"), "latency_ms": F.col("rewritten_ms") - F.col("commit_ms")})
        return changes.select(*LATENCY.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.fold_every and batch_id and batch_id % self.fold_every == 0:
            self.fold(batch_id - 1)  # the stream has committed all batches before this one
        work = os.path.join(self.root, "work", uuid.uuid4().hex)
        batch = self.unread(batch)
        # Redelivered records stay in here: each key's last change is the same with them, and the logs hold every record once.
        read = batch.where(F.col("topic").isin(*[TABLES[n].topic for n in self.tables]))
        records = set_down(read, os.path.join(work, "records"), ["topic"])

        def apply(name: str) -> DataFrame | None:
            return self.tables[name].apply(feedlib.record_changes(records, TABLES[name], deduped=True), batch_id, work)

        applied = in_parallel([*[partial(apply, n) for n in self.tables], partial(self.quarantine, batch, batch_id)])
        changed = dict(zip(self.tables, applied))
        changed = {n: df for n, df in changed.items() if df is not None}
        measured = in_parallel([partial(self.refresh, v, changed, records, batch_id, work) for v in self.views])
        if self.latency is not None:
            self.latency.append(reduce(DataFrame.unionByName, measured), batch_id)
        delete_folder(self.spark, work)

    def fold(self, upto: int) -> None:
        """Put one folder in place of all batch folders up to the committed batch ``upto``, in every store and table."""
        in_parallel([partial(s.fold, upto) for s in (*self.stores.values(), *self.tables.values())])

    def run(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the maintenance query; with ``available_now`` it stops after the current input."""
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", os.path.join(self.root, "checkpoint")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def maintain_views(spark: SparkSession, data_dir: str, views: list[str], root: str | None = None,
                   max_files_per_trigger: int | None = None, feed: DataFrame | None = None,
                   partitions: int | None = None, fold_every: int | None = None, measure: bool = False) -> dict[str, DataFrame]:
    """Run view maintenance over a feed until caught up; return the stores.

    ``feed`` is a stream of broker records, by default the feed files of ``data_dir``.
    Running it again with the same ``root`` resumes from the saved progress.
    """
    root = root or new_work_dir(spark, "views")
    deps = [VIEW_DEPS[v] for v in views]
    needed = sorted({t for d in deps for t in d.tables if TABLES[t].exported})
    m = ViewMaintenance(spark, root, load_tables(spark, data_dir, needed), deps, partitions, fold_every, measure)
    m.bootstrap()
    if feed is None:
        feed = feed_stream(spark, data_dir, **({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
    q = m.run(feed)
    q.awaitTermination()
    if fold_every:
        m.fold(max(i for s in m.stores.values() for i in batch_ids(spark, s.folder)))
    return {v: m.stores[v].read() for v in views}


def customer_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer view kept current by the feed stream."""
    return maintain_views(spark, data_dir, ["customer"])["customer"]


def customer_orders_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-orders view kept current by the feed stream."""
    return maintain_views(spark, data_dir, ["customer_orders"])["customer_orders"]


def dish_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dish view kept current by the feed stream."""
    return maintain_views(spark, data_dir, ["dish"])["dish"]


def restaurant_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant view kept current by the feed stream."""
    return maintain_views(spark, data_dir, ["restaurant"])["restaurant"]


def audit_customer_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whether each document of the maintained customer store equals the one built anew from the current tables."""
    root = root or new_work_dir(spark, "audit")
    maintained = maintain_views(spark, data_dir, ["customer"], os.path.join(root, "maintained"))["customer"]
    rebuilt = store_rows(customer_view(current_state(spark, data_dir, CUSTOMER_VIEW_TABLES)), "customer", root=os.path.join(root, "rebuilt"))
    return compare_stores(maintained, rebuilt)


def order_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per order, with its customer and restaurant, kept current by the feed stream."""
    return maintain_views(spark, data_dir, ["order"])["order"]


def as_json_documents(view: str, df: DataFrame) -> DataFrame:
    """(view, id, doc) with the document as JSON text, NULLs written as null."""
    return df.select(F.lit(view).alias("view"), "id",
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("doc"))


def all_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer, dish and restaurant views maintained together from one reading of the feed."""
    stores = maintain_views(spark, data_dir, ["customer", "dish", "restaurant"])
    out = None
    for name, df in stores.items():
        part = as_json_documents(name, df)
        out = part if out is None else out.unionByName(part)
    return out


FILES_PER_BATCH = 8


def view_store_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the three views over several micro-batches, folding the stores as they grow.

    The feed is archived first and replayed from there.  Returns the documents of the last folds, read from these alone.
    """
    root = root or new_work_dir(spark, "compaction")
    log = archive_feed(spark, feed_stream(spark, data_dir), root)
    views = ["customer", "dish", "restaurant"]
    maintain_views(spark, data_dir, views, root, feed=archive_stream(log, FILES_PER_BATCH), fold_every=1)
    parts = []
    for name in views:
        folder = os.path.join(root, "store", name)
        last = batch_ids(spark, folder, FOLD)[-1]
        folded = spark.read.parquet(os.path.join(folder, f"{FOLD}{last}")).drop("_deleted", "_batch", "_part")
        parts.append(as_json_documents(name, folded))
    return reduce(DataFrame.unionByName, parts)


def view_refresh_latency(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per change and view that reads its table: when the last document it affects was stored, and how long after the commit.

    The number of changes and the largest latency of each micro-batch and view go to the table ``latency-summary``.
    """
    root = root or new_work_dir(spark, "latency")
    maintain_views(spark, data_dir, ["customer", "dish", "restaurant"], root, measure=True)
    found = RecordLog(spark, os.path.join(root, "latency"), LATENCY, ["view"]).read()
    summary = found.groupBy("batch", "view").agg(F.count("*").alias("changes"), F.max("latency_ms").alias("largest_latency_ms"))
    append_rows(summary, "latency-summary", ["batch", "view"], root)
    return found


# ---------------------------------------------------------------- batch counterparts

def batch_changes(feed: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """Each table's valid change records of a whole feed, redeliveries once."""
    return {n: feedlib.record_changes(feed, TABLES[n]) for n in names}


def affected_view_keys(exports: Tables, feed: DataFrame) -> DataFrame:
    """(view, id) of every document the feed, taken as one batch, requires to rebuild."""
    names = list(TABLES)
    changes = batch_changes(feed, names)
    current = current_tables(exports, feed, names)
    out = None
    for v in (CUSTOMER, DISH, RESTAURANT):
        part = affected_keys(v, changes, current).select(F.lit(v.name).alias("view"), "id")
        out = part if out is None else out.unionByName(part)
    return out


def affected_view_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return affected_view_keys(load_tables(spark, data_dir), load_feed_by_topic(spark, data_dir))


def view_changelog(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Row changes between two versions of a view: +I, -D, and -U/+U pairs for changed documents."""
    cols = new.columns
    o = old.select(F.col(key).alias("_ok"), F.struct(*cols).alias("_o"))
    n = new.select(F.col(key).alias("_nk"), F.struct(*cols).alias("_n"))
    j = o.join(n, o["_ok"] == n["_nk"], "full_outer").where(~F.col("_o").eqNullSafe(F.col("_n")))
    kinds = F.when(F.col("_ok").isNull(), F.array(F.struct(F.lit("+I").alias("kind"), F.col("_n").alias("d")))) \
        .when(F.col("_nk").isNull(), F.array(F.struct(F.lit("-D").alias("kind"), F.col("_o").alias("d")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("kind"), F.col("_o").alias("d")),
                           F.struct(F.lit("+U").alias("kind"), F.col("_n").alias("d"))))
    rows = j.select(F.coalesce("_ok", "_nk").alias(key), F.inline(kinds))
    return rows.select(key, "kind", F.to_json("d", JSON_OPTIONS).alias("doc"))


def view_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the restaurant view changed between the snapshot and the current state."""
    exports = load_tables(spark, data_dir, RESTAURANT_VIEW_TABLES)
    feed = load_feed(spark, data_dir)
    return view_changelog(restaurant_view(exports),
                          restaurant_view(current_tables(exports, feed, RESTAURANT_VIEW_TABLES)))


def view_statistics(view: str, df: DataFrame) -> DataFrame:
    """Per array column: documents, NULL arrays and total elements, in one pass over the view."""
    arrays = [f.name for f in df.schema.fields if f.dataType.typeName() == "array"]
    aggs = [F.count(F.lit(1)).alias("documents")]
    for a in arrays:
        aggs += [F.count(F.when(F.col(a).isNull(), 1)).alias(f"{a}__nulls"),
                 F.coalesce(F.sum(F.array_size(a)).cast("bigint"), F.lit(0)).alias(f"{a}__elements")]
    totals = df.agg(*aggs)
    per = F.array(*[F.struct(F.lit(a).alias("array_column"), F.col(f"{a}__nulls").alias("null_arrays"),
                             F.col(f"{a}__elements").alias("elements")) for a in arrays])
    return totals.select(F.lit(view).alias("view"), "documents", F.inline(per)).select(
        "view", "array_column", "documents", "null_arrays", "elements")


def feed_position(feed: DataFrame, cut: dt.datetime | None) -> DataFrame:
    """(topic, partition, position): the first offset captured at or after ``cut``, or the end."""
    first = F.min(F.when(F.col("timestamp") >= F.lit(cut), F.col("offset"))) if cut else F.lit(None)
    return feed.groupBy("topic", "partition").agg(F.coalesce(first, F.max("offset") + 1).alias("position"))


def rebuild_views(spark: SparkSession, data_dir: str, root: str | None = None,
                  cut: dt.datetime | None = None) -> ViewMaintenance:
    """Cold start: table state and the three view stores from the exports and the feed up to a position.

    Everything is written in the stream's own layout under ``root``, a folder that
    holds no store yet, and the position last: it marks the rebuild as complete.
    ``maintain_views`` with the same ``root`` then continues from there.
    """
    root = root or new_work_dir(spark, "rebuild")
    if path_exists(spark, os.path.join(root, "store")):
        raise ValueError(f"{root} already holds view stores; rebuild into a new folder and switch over to it")
    maintenance = ViewMaintenance(spark, root, load_tables(spark, data_dir), [CUSTOMER, DISH, RESTAURANT])
    feed = load_feed_by_topic(spark, data_dir)
    work = os.path.join(root, "work", uuid.uuid4().hex)
    position = set_down(feed_position(feed, cut), work)  # few rows, found once for all tables
    before = feed.join(position, ["topic", "partition"]).where("offset < position").select(*feed.columns)
    maintenance.bootstrap({n: feedlib.record_changes(before, TABLES[n], deduped=True) for n in maintenance.tables})
    position.write.parquet(os.path.join(root, "position"))
    delete_folder(spark, work)
    return maintenance


def rebuild_all_views(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the three stores from the exports plus the whole feed; returns per-array statistics."""
    stores = rebuild_views(spark, data_dir, root).stores
    parts = [view_statistics(name, store.read()) for name, store in stores.items()]
    return reduce(DataFrame.unionByName, parts)


def rebuild_all_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild_all_views(spark, data_dir)


HANDOVER_CUT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def cold_start_handover(spark: SparkSession, data_dir: str, root: str | None = None,
                        cut: dt.datetime = HANDOVER_CUT) -> DataFrame:
    """Rebuild the stores up to ``cut`` and let the stream continue from there.

    One row per document (view, id, doc); ``changed`` tells whether the stream
    made the document or altered it after the rebuild.
    """
    root = root or new_work_dir(spark, "handover")
    rebuild_views(spark, data_dir, root, cut)
    stores = maintain_views(spark, data_dir, ["customer", "dish", "restaurant"], root)
    parts = []
    for name, df in stores.items():
        rebuilt = spark.read.parquet(os.path.join(root, "store", name, f"batch={BOOTSTRAP_BATCH}")).select(*df.columns)
        old = as_json_documents(name, rebuilt).select("id", F.col("doc").alias("old"))
        joined = as_json_documents(name, df).join(old, "id", "left")
        parts.append(joined.select("view", "id", "doc", (~F.col("doc").eqNullSafe(F.col("old"))).alias("changed")))
    return reduce(DataFrame.unionByName, parts)


def cold_start_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cold_start_handover(spark, data_dir)
