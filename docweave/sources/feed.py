"""Decoding of change-data-capture envelopes carried by broker records.

A record's ``value`` is UTF-8 JSON ``{before, after, source, op, ts_ms}``.
Decoding is one ``from_json`` pass with a generic envelope schema in which
``before`` and ``after`` are kept as raw JSON text; each table's typed row
is parsed from that text later, only for the table and rows a job needs.

Record classes (``status``):

* ``ok``             a change that can be applied
* ``tombstone``      NULL value, written after a delete for log compaction
* ``malformed_json`` not a JSON object (cut-off text, empty, an array ...)
* ``bad_op``         ``op`` is not one of r, c, u, d
* ``missing_image``  u/d without a ``before`` object, or r/c/u without ``after``

Nothing in this module raises on bad records: rejects are routed to a
quarantine relation instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.schema import TABLES, TOPIC_PREFIX, TableSpec

RECORD_ID = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("before", T.StringType(), True),
        T.StructField("after", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType(), True)]), True),
        T.StructField("_corrupt", T.StringType(), True),
    ]
)

VALID_OPS = ("r", "c", "u", "d")
# Tables whose primary key is the restaurant they describe.
RESTAURANT_KEYED = ("restaurant_service", "restaurant_address")


def dedupe_records(feed: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in (topic, partition, offset) are identical."""
    return feed.dropDuplicates(RECORD_ID)


def dedupe_decoded(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one of the identical copies that share ``keys``; only columns in use are shuffled."""
    others = [F.first(c).alias(c) for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(*others) if others else rows.distinct()).select(*rows.columns)


def _is_object(raw: Column) -> Column:
    return raw.isNotNull() & raw.startswith("{")


def value_text(value: Column) -> Column:
    """The record value as text, invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(value.cast("string"))


def table_of_topic(topic: Column) -> Column:
    """The topic's last dot-separated part: the database table name."""
    return F.substring_index(topic, ".", -1)


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """One row per record with its envelope fields and a ``status``.

    Columns: the record id, ``key``, ``timestamp``, ``raw`` (value text),
    ``before``/``after`` (raw JSON text of the images), ``op``,
    ``commit_ms`` (source.ts_ms), ``capture_ms`` (ts_ms) and ``status``.
    """
    raw = value_text(F.col("value"))
    env = F.from_json(raw, ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    # As a lambda's argument each value is parsed once, however often a plan repeats the fields in its filters.
    parsed = feed.select("topic", "partition", "offset", "key", "timestamp", raw.alias("raw"),
                         F.transform(F.array(env), lambda e: _checked(raw, e))[0].alias("e"))
    return parsed.select("topic", "partition", "offset", "key", "timestamp", "raw", "e.*")


def _checked(raw: Column, e: Column) -> Column:
    """The fields of a parsed envelope with its ``status``."""
    op, before, after = e["op"], e["before"], e["after"]
    status = (
        F.when(raw.isNull(), F.lit("tombstone"))
        .when(e.isNull() | e["_corrupt"].isNotNull(), F.lit("malformed_json"))
        .when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("bad_op"))
        .when(op.isin("u", "d") & ~_is_object(before), F.lit("missing_image"))
        .when(op.isin("r", "c", "u") & ~_is_object(after), F.lit("missing_image"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(before.alias("before"), after.alias("after"), op.alias("op"), e["source"]["ts_ms"].alias("commit_ms"),
                    e["ts_ms"].alias("capture_ms"), status.alias("status"))


def route_topics(feed: DataFrame, tables=None) -> DataFrame:
    """Records of declared tables only, each (topic, partition, offset) once.

    ``table`` is the declared database table name; topics are matched exactly.
    Tombstones and undecodable values are kept: routing does not decode.
    """
    names = list(tables) if tables is not None else [s.db_name for s in TABLES.values()]
    topics = {TOPIC_PREFIX + n: n for n in names}
    mapping = F.create_map(*[F.lit(x) for kv in topics.items() for x in kv])
    return (
        feed.where(F.col("topic").isin(*topics))
        .select(mapping[F.col("topic")].alias("table"), "partition", "offset", F.col("value").isNull().alias("is_tombstone"))
        .distinct()
    )


def relation_for(feed: DataFrame, table: str) -> DataFrame:
    """The broker records of one declared table, as its own relation."""
    return feed.where(F.col("topic") == TOPIC_PREFIX + table)


def rejected_records(feed: DataFrame) -> DataFrame:
    """The quarantine relation: records that carry no applicable change but are not tombstones."""
    bad = parse_envelopes(feed).where(~F.col("status").isin("ok", "tombstone"))
    return dedupe_decoded(bad.select(*RECORD_ID, F.col("status").alias("reason"), "raw"), RECORD_ID)


def duplicate_records(feed: DataFrame) -> DataFrame:
    """Records delivered more than once, with the number of copies."""
    return (
        feed.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def pk_of(table: Column, image: Column) -> Column:
    """The primary key field of a row image of ``table``."""
    return (
        F.when(table.isin(*RESTAURANT_KEYED), F.get_json_object(image, "$.restaurant_id"))
        .otherwise(F.get_json_object(image, "$.id"))
        .try_cast("bigint")
    )


def decode_changes(feed: DataFrame, deduped: bool = False) -> DataFrame:
    """Signed row changes, one per before or after image of each valid record.

    r/c give ``+I`` (after), u gives ``-U`` (before) then ``+U`` (after), d
    gives ``-D`` (before).  ``row`` holds the image as raw JSON text.
    """
    env = parse_envelopes(feed).where(F.col("status") == "ok")

    def img(i, kind, sign, col):
        return F.struct(F.lit(i).alias("image"), F.lit(kind).alias("kind"),
                        F.lit(sign).alias("sign"), col.alias("row"))

    images = (
        F.when(F.col("op").isin("r", "c"), F.array(img(1, "+I", 1, F.col("after"))))
        .when(F.col("op") == "u", F.array(img(0, "-U", -1, F.col("before")), img(1, "+U", 1, F.col("after"))))
        .otherwise(F.array(img(0, "-D", -1, F.col("before"))))
    )
    table = table_of_topic(F.col("topic"))
    decoded = (
        env.select("topic", "partition", "offset", "op", "commit_ms", "capture_ms", "timestamp",
                   F.inline(images))
        .withColumn("table", table)
        .withColumn("pk", pk_of(F.col("table"), F.col("row")))
    )
    # Copies go after decoding, so that only the columns in use are shuffled.
    return decoded if deduped else dedupe_decoded(decoded, [*RECORD_ID, "image"])


def cdc_decode(feed: DataFrame) -> DataFrame:
    """The decoded change rows with the public column set."""
    return decode_changes(feed).select(
        "topic", "partition", "offset", F.col("image").cast("int").alias("image"), "kind",
        F.col("sign").cast("int").alias("sign"), "table", "pk", "op", "commit_ms", "capture_ms",
    )


def typed_row(raw: Column, spec: TableSpec) -> Column:
    """Parse a row image into the table's declared types (day numbers become dates)."""
    # With any option set, Spark keeps this one expression instead of one that parses the text anew for each field.
    parsed = F.from_json(raw, spec.wire_schema, {"mode": "PERMISSIVE"})
    fields = []
    for c, t in spec.columns:
        f = parsed[c]
        if isinstance(t, T.DateType):
            f = F.date_from_unix_date(f)
        fields.append(f.alias(c))
    return F.struct(*fields)


def record_changes(feed: DataFrame, spec: TableSpec, deduped: bool = False) -> DataFrame:
    """One row per valid change record of one table, with its typed row.

    Columns: ``pk``, ``_partition``, ``_offset``, ``_op``, ``_deleted``,
    ``_commit_ms``, ``_capture_ms``, ``_timestamp``, ``_before`` and
    ``_after`` (raw JSON) and the table's columns from the after image
    (NULL for deletes).
    """
    records = relation_for(feed, spec.db_name)
    env = parse_envelopes(records).where(F.col("status") == "ok")
    key_field = "restaurant_id" if spec.name in RESTAURANT_KEYED else "id"
    image = F.coalesce(F.col("after"), F.col("before"))
    row = typed_row(F.col("after"), spec)
    changes = env.select(
        F.get_json_object(image, f"$.{key_field}").try_cast("bigint").alias("pk"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("op").alias("_op"),
        (F.col("op") == "d").alias("_deleted"),
        F.col("commit_ms").alias("_commit_ms"),
        F.col("capture_ms").alias("_capture_ms"),
        F.col("timestamp").alias("_timestamp"),
        F.col("before").alias("_before"),
        F.col("after").alias("_after"),
        *[row[c].alias(c) for c in spec.column_names],
    )
    return changes if deduped else dedupe_decoded(changes, ["_partition", "_offset"])
