"""Document-shaped output: structs, regrouping, schema conformance and JSON encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# to_json writes NULL fields as explicit nulls with this option, never omits them.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give columns and nested fields the target's names and types, by position.

    A cast to a struct or array-of-struct type renames nested fields by
    position, as an ``INSERT INTO view SELECT ...`` does.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not fit {len(schema.fields)} target fields")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def group_columns(df: DataFrame, top: Sequence[tuple[str, str]],
                  groups: Sequence[tuple[str, Sequence[tuple[str, str]]]],
                  empty_arrays: dict[str, T.DataType] | None = None) -> DataFrame:
    """Regroup flat columns: ``top`` stay on top, each group becomes a sub-document.

    Pairs are (source column, output name).  ``empty_arrays`` adds typed
    empty array columns (such as a review list that starts empty).
    """
    cols = [F.col(src).alias(name) for src, name in top]
    for group, fields in groups:
        cols.append(F.struct(*[F.col(src).alias(name) for src, name in fields]).alias(group))
    for name, dtype in (empty_arrays or {}).items():
        cols.append(F.array().cast(dtype).alias(name))
    return df.select(*cols)


def encode_documents(df: DataFrame, key: str) -> DataFrame:
    """Rows as JSON documents with ``_id`` equal to ``key``; NULLs written as explicit nulls."""
    body = F.struct(F.col(key).alias("_id"), *[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.col(key).alias("_id"), F.to_json(body, JSON_OPTIONS).alias("doc"))


def pair_documents(left: Column, right: Column, left_name: str = "customer",
                   right_name: str = "addresses", pretty: bool = True) -> Column:
    """A joined pair rendered as indented JSON ``{left_name: {...}, right_name: {...}}``."""
    options = dict(JSON_OPTIONS)
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(left.alias(left_name), right.alias(right_name)), options)
