"""Applying a change log to a keyed table.

The state after a log is the table's export with, per primary key, the
last change in offset order applied: c, r and u set the row to the after
image, d removes it.  The last change per key is found with
``max_by(row, offset)`` grouped by key; Spark aggregates that partially
on the map side, so a key rewritten far more often than others is reduced
to one row per task before the shuffle.  The export then only loses the
changed keys (anti join) and gains their live last rows (union), which
shuffles the export once and never groups it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.schema import TABLES, TableSpec, Tables
from docweave.sources.feed import record_changes

SNAPSHOT_TIME = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def last_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per ``pk``: the last change (``last``: _deleted plus the row) and the number of changes."""
    row = F.struct(F.col("_deleted"), *[F.col(c) for c in spec.column_names])
    return changes.where(F.col("pk").isNotNull()).groupBy("pk").agg(
        F.max_by(row, F.col("_offset")).alias("last"),
        F.count(F.lit(1)).alias("changes"),
    )


def apply_last_changes(export: DataFrame | None, last: DataFrame, spec: TableSpec,
                       with_counts: bool = False) -> DataFrame:
    """The table after its last changes: unchanged export rows plus live changed rows."""
    live = last.where(~F.col("last._deleted")).select(
        *[F.col("last")[c].alias(c) for c in spec.column_names],
        *([F.col("changes")] if with_counts else []),
    )
    if export is None:
        return live
    kept = export.join(last.select(F.col("pk").alias(spec.key)), spec.key, "left_anti")
    if with_counts:
        kept = kept.withColumn("changes", F.lit(0).cast("bigint"))
    return kept.unionByName(live)


def apply_changes(export: DataFrame | None, changes: DataFrame, spec: TableSpec,
                  with_counts: bool = False) -> DataFrame:
    """The current table: ``export`` (or no rows) with ``changes`` applied per key in offset order."""
    return apply_last_changes(export, last_changes(changes, spec), spec, with_counts)


def current_table(export: DataFrame | None, feed: DataFrame, name: str,
                  with_counts: bool = False) -> DataFrame:
    """One table's current rows after the whole feed."""
    spec = TABLES[name]
    # Redelivered copies matter only where changes are counted: the last change is the same with them.
    return apply_changes(export, record_changes(feed, spec, deduped=not with_counts), spec, with_counts)


def current_tables(exports: Tables, feed: DataFrame, names=None) -> Tables:
    """Every table's current rows; payment_method starts from no rows."""
    names = names or list(TABLES)
    out = {}
    for n in names:
        export = exports[n] if n in exports else None
        out[n] = current_table(export, feed, n)
    return Tables(out)


def state_as_of(export: DataFrame | None, feed: DataFrame, name: str, at_ms: int) -> DataFrame:
    """The table as it stood at commit time ``at_ms`` (changes committed at or before it).

    A table without an export begins with the feed's snapshot reads, whenever these were made.
    """
    spec = TABLES[name]
    applied = F.col("_commit_ms") <= F.lit(at_ms)
    if export is None:
        applied |= F.col("_op") == "r"
    return apply_changes(export, record_changes(feed, spec).where(applied), spec)


def snapshot_reads(feed: DataFrame, name: str) -> DataFrame:
    """Rows captured by the feed's snapshot reads (op r), one per key, the last read winning."""
    spec = TABLES[name]
    reads = record_changes(feed, spec).where(F.col("_op") == "r")
    return apply_changes(None, reads, spec)


def net_effects(export: DataFrame | None, feed: DataFrame, name: str) -> DataFrame:
    """Per changed key: insert, delete, update or none, and the number of changes."""
    spec = TABLES[name]
    last = last_changes(record_changes(feed, spec), spec)
    cols = spec.column_names
    end = last.select(
        "pk", "changes",
        F.when(~F.col("last._deleted"), F.struct(*[F.col("last")[c].alias(c) for c in cols])).alias("end"),
    )
    if export is None:
        joined = end.withColumn("start", F.lit(None))
    else:
        start = export.select(F.col(spec.key).alias("_k"), F.struct(*cols).alias("start"))
        joined = end.join(start, end["pk"] == start["_k"], "left").drop("_k")
    effect = (
        F.when(F.col("start").isNull() & F.col("end").isNotNull(), F.lit("insert"))
        .when(F.col("start").isNotNull() & F.col("end").isNull(), F.lit("delete"))
        .when(F.col("start").isNotNull() & ~F.col("start").eqNullSafe(F.col("end")), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    return joined.select(F.lit(spec.db_name).alias("table"), "pk", effect.alias("effect"), "changes")


def table_counts(export: DataFrame | None, feed: DataFrame, name: str) -> DataFrame:
    """Snapshot rows, current rows, inserted keys and deleted keys of one table.

    One full outer join of the export's keys with the last change per key,
    then a single global aggregate.
    """
    spec = TABLES[name]
    last = last_changes(record_changes(feed, spec), spec)
    flags = last.select("pk", (~F.col("last._deleted")).alias("_live"))
    if export is None:
        keyed = flags.withColumn("_in_export", F.lit(False))
    else:
        export_keys = export.select(F.col(spec.key).alias("pk"), F.lit(True).alias("_in_export"))
        keyed = export_keys.join(flags, "pk", "full_outer").withColumn(
            "_in_export", F.coalesce(F.col("_in_export"), F.lit(False)))
    live_now = F.coalesce(F.col("_live"), F.col("_in_export"))
    return keyed.agg(
        F.count(F.when(F.col("_in_export"), 1)).alias("snapshot_rows"),
        F.count(F.when(live_now, 1)).alias("current_rows"),
        F.count(F.when(live_now & ~F.col("_in_export"), 1)).alias("inserted"),
        F.count(F.when(~live_now & F.col("_in_export"), 1)).alias("deleted"),
    ).select(F.lit(spec.db_name).alias("table"), "snapshot_rows", "current_rows", "inserted", "deleted")


# ---------------------------------------------------------------- all tables in one pass

def canonical_row(raw: F.Column, table: F.Column) -> F.Column:
    """A row image re-encoded through its table's declared schema, so equal rows give equal text."""
    from docweave.functions.documents import JSON_OPTIONS

    out = F.lit(None).cast("string")
    for spec in TABLES.values():
        out = F.when(table == spec.db_name,
                     F.to_json(F.from_json(raw, spec.wire_schema), JSON_OPTIONS)).otherwise(out)
    return out


def export_row_text(df: DataFrame, spec: TableSpec) -> F.Column:
    """An exported row in the same canonical text as ``canonical_row`` (dates as day numbers)."""
    from docweave.functions.documents import JSON_OPTIONS
    from pyspark.sql import types as T

    fields = [(F.unix_date(F.col(c)) if isinstance(t, T.DateType) else F.col(c)).alias(c) for c, t in spec.columns]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def last_changes_all(feed: DataFrame) -> DataFrame:
    """Per (table, pk) of every declared table: changes applied, whether the last one deletes, and the last row.

    One decode of the feed and one aggregation keyed by (table, pk), reduced
    map-side, for all tables together.
    """
    from docweave.sources import feed as feedlib

    env = feedlib.parse_envelopes(feedlib.dedupe_records(feed)).where(
        (F.col("status") == "ok") & F.col("topic").isin(*[s.topic for s in TABLES.values()]))
    table = feedlib.table_of_topic(F.col("topic"))
    keyed = env.select(
        table.alias("table"), feedlib.pk_of(table, F.coalesce("after", "before")).alias("pk"), "offset",
        F.struct((F.col("op") == "d").alias("deleted"), F.col("after").alias("after")).alias("r"),
    ).where(F.col("pk").isNotNull())
    last = keyed.groupBy("table", "pk").agg(
        F.max_by("r", "offset").alias("last"), F.count(F.lit(1)).alias("changes"))
    return last.select("table", "pk", "changes", F.col("last.deleted").alias("deleted"),
                       F.when(~F.col("last.deleted"), canonical_row(F.col("last.after"), F.col("table"))).alias("row"))


def export_rows_all(exports: Tables) -> DataFrame:
    """(table, pk, row) of every exported table, rows in canonical text."""
    parts = [df.select(F.lit(TABLES[n].db_name).alias("table"), F.col(TABLES[n].key).alias("pk"),
                       export_row_text(df, TABLES[n]).alias("start"))
             for n, df in exports.frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_effects_all(exports: Tables, feed: DataFrame) -> DataFrame:
    """Per changed (table, pk): insert, delete, update or none, and the number of changes."""
    last = last_changes_all(feed)
    start = export_rows_all(exports)
    j = last.join(start, ["table", "pk"], "left")
    effect = (
        F.when(F.col("start").isNull() & F.col("row").isNotNull(), F.lit("insert"))
        .when(F.col("start").isNotNull() & F.col("row").isNull(), F.lit("delete"))
        .when(F.col("start").isNotNull() & (F.col("start") != F.col("row")), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    return j.select("table", "pk", effect.alias("effect"), "changes")


def table_counts_all(exports: Tables, feed: DataFrame) -> DataFrame:
    """Per declared table: snapshot rows, current rows, inserted keys and deleted keys."""
    spark = feed.sparkSession
    last = last_changes_all(feed).select("table", "pk", (~F.col("deleted")).alias("_live"))
    keys = export_rows_all(exports).select("table", "pk", F.lit(True).alias("_in_export"))
    j = keys.join(last, ["table", "pk"], "full_outer").withColumn(
        "_in_export", F.coalesce(F.col("_in_export"), F.lit(False)))
    live_now = F.coalesce(F.col("_live"), F.col("_in_export"))
    per = j.groupBy("table").agg(
        F.count(F.when(F.col("_in_export"), 1)).alias("snapshot_rows"),
        F.count(F.when(live_now, 1)).alias("current_rows"),
        F.count(F.when(live_now & ~F.col("_in_export"), 1)).alias("inserted"),
        F.count(F.when(~live_now & F.col("_in_export"), 1)).alias("deleted"),
    )
    names = spark.createDataFrame([(s.db_name,) for s in TABLES.values()], "table string")
    return names.join(per, "table", "left").select(
        "table", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("snapshot_rows", "current_rows", "inserted", "deleted")])
