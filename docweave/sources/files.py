"""Readers for exported files: CSV bound by position, flat JSON bound by name, strict JSON.

Each is a Spark reader over whole files, splittable where the format
allows (JSON lines); multi-line CSV needs whole-file parsing per file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.schema import TableSpec


# Marks a quoted empty field while parsing, so that it can become "" while an unquoted empty field is NULL.
QUOTED_EMPTY = "\u0000quoted-empty\u0000"


def csv_load(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True) -> DataFrame:
    """``COPY table FROM file CSV HEADER``: typed columns bound by position.

    The header line is skipped whatever its names; an unquoted empty field
    is NULL and a quoted empty field ``""`` is the empty string; quotes
    inside text are doubled.  A line that does not fit the declared types
    fails the load.
    """
    raw = (
        spark.read.schema(spec.schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", QUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", str(multiline).lower())
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return raw.select(*[
        (F.when(F.col(c) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)) if isinstance(t, T.StringType)
         else F.col(c)).alias(c)
        for c, t in spec.columns
    ])


def json_source(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Flat JSON records, one object per line, bound by field name.

    Omitted fields are NULL and unknown fields are ignored.
    """
    return spark.read.schema(spec.schema).option("mode", "FAILFAST").json(path)


# Flat prototype records (no time field; event time is the transport timestamp).
PROTOTYPE_RECORDS: dict[str, T.StructType] = {
    "customer": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()), T.StructField("age", T.IntegerType()),
    ]),
    "address": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("customer_id", T.IntegerType()),
        T.StructField("street", T.StringType()), T.StructField("street_number", T.IntegerType()),
        T.StructField("zipcode", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("isdelivery", T.BooleanType()), T.StructField("ispayment", T.BooleanType()),
    ]),
    "order": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("customer_id", T.IntegerType()),
        T.StructField("total_amount", T.IntegerType()), T.StructField("order_id", T.StringType()),
        T.StructField("title", T.StringType()), T.StructField("restaurant", T.StringType()),
        T.StructField("paid", T.BooleanType()),
    ]),
}


def _default(field: T.StructField, value: Column) -> Column:
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
        return F.coalesce(value, F.lit(0).cast(field.dataType))
    if isinstance(field.dataType, T.BooleanType):
        return F.coalesce(value, F.lit(False))
    return value


def strict_decode(text: Column, schema: T.StructType) -> Column:
    """Decode one flat JSON record strictly into ``struct<accepted, reason, unknown_fields, record>``.

    A record is rejected when it is not a JSON object (``malformed``), holds a
    field the schema does not declare (``unknown_field``; names are matched
    exactly, case included) or gives a declared field a value of the wrong
    type (``bad_value``).  Absent numbers default to 0 and absent flags to
    false; absent text stays NULL.
    """
    return _judge(text, F.json_object_keys(text), F.from_json(text, schema), schema)


def _judge(text: Column, keys: Column, parsed: Column, schema: T.StructType) -> Column:
    """The verdict of ``strict_decode`` on a record whose field names and values have been read."""
    unknown = F.array_except(keys, F.array(*[F.lit(f.name) for f in schema.fields]))
    # The text is searched again only for declared fields that are there without a value.
    wrong = reduce(lambda a, b: a | b, [
        parsed[f.name].isNull() & F.array_contains(keys, f.name) & F.get_json_object(text, f"$.{f.name}").isNotNull()
        for f in schema.fields])
    record = F.struct(*[_default(f, parsed[f.name]).alias(f.name) for f in schema.fields])
    reason = (
        F.when(keys.isNull(), F.lit("malformed"))
        .when(F.size(unknown) > 0, F.lit("unknown_field"))
        .when(wrong, F.lit("bad_value"))
    )
    return F.struct(
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        unknown.alias("unknown_fields"),
        F.when(reason.isNull(), record).alias("record"),
    )


def decode_prototype_records(records: DataFrame) -> DataFrame:
    """Verdict on each flat JSON record (``type``, ``id``, ``value``), by its type's declared fields.

    Accepted records carry all declared fields as JSON text; rejected ones name the reason.
    """
    # Names, values and reason are columns of their own, so that each record is parsed once.
    read = records.select("type", "id", "value", F.json_object_keys("value").alias("keys"), *[
        F.when(F.col("type") == name, F.from_json("value", schema)).alias(f"as_{name}") for name, schema in PROTOTYPE_RECORDS.items()])
    reason, unknown, record = (F.lit(None).cast(t) for t in ("string", "array<string>", "string"))
    for name, schema in PROTOTYPE_RECORDS.items():
        d = _judge(F.col("value"), F.col("keys"), F.col(f"as_{name}"), schema)
        own = F.col("type") == name
        reason = F.when(own, d["reason"]).otherwise(reason)
        unknown = F.when(own, d["unknown_fields"]).otherwise(unknown)
        fields = F.struct(*[_default(f, F.col(f"as_{name}")[f.name]).alias(f.name) for f in schema.fields])
        record = F.when(own, F.to_json(fields, {"ignoreNullFields": "false"})).otherwise(record)
    judged = read.withColumns({"reason": reason, "unknown_fields": unknown})
    declared = F.col("type").isin(*PROTOTYPE_RECORDS)
    return judged.select(
        "type", "id",
        F.when(declared, F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")).alias("verdict"),
        "reason",
        F.when(F.size("unknown_fields") > 0, F.col("unknown_fields")).alias("unknown_fields"),
        F.when(F.col("reason").isNull(), record).alias("record"),
    )
