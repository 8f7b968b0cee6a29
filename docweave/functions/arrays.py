"""The array aggregate of the single views, with and without retraction.

``array_aggr`` collects child rows into an array that skips NULL inputs,
keeps duplicates, is ordered by a key (the element id by default), and is
NULL, never empty, when nothing is left.  It is built on ``collect_list``,
which Spark aggregates partially on the map side, so a root with very many
children is merged from per-task partial lists rather than shipped row by
row to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.sequence import DEFAULT_BUCKET, clamped_counts


def empty_to_null(arr: Column) -> Column:
    """NULL in place of an empty array."""
    return F.when(F.size(arr) > 0, arr)


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether a bitmap made by ``bitmap_construct_agg`` has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def array_aggr(element: Column, order_key: Column | None = None) -> Column:
    """Aggregate ``element`` into an array ordered by ``order_key``.

    Without ``order_key`` the elements themselves are sorted; for row structs
    whose first field is the element id that is id order.
    """
    if order_key is None:
        return empty_to_null(F.sort_array(F.collect_list(element)))
    pairs = F.sort_array(F.collect_list(F.struct(order_key.alias("k"), element.alias("v"))))
    return empty_to_null(F.transform(pairs, lambda p: p["v"]))


def retraction_counts(log: DataFrame, keys: list[str], value: str, seq: str, sign: str,
                      bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Final multiplicity of each (keys, value) after a signed, ordered log.

    An addition adds one; a retraction removes one equal element and does
    nothing when none is left.  NULL values are skipped.
    """
    return clamped_counts(log.where(F.col(value).isNotNull()), [*keys, value], seq, sign, bucket_size)


def array_aggr_retract(log: DataFrame, keys: list[str], value: str, seq: str, sign: str,
                       bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """The array aggregate over a change log with retractions.

    Returns one row per key group seen in ``log`` with ``values``: each
    value repeated by its final count, ascending, NULL when none is left.
    """
    counts = retraction_counts(log, keys, value, seq, sign, bucket_size)
    seen = log.select(*keys).distinct()
    return seen.join(repeated_values(counts, keys, value), keys, "left")


def repeated_values(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``values`` per key group: each value repeated by its ``count``, ascending, NULL when none is left."""
    repeated = F.flatten(F.collect_list(F.array_repeat(F.col(value), F.col("count").cast("int"))))
    return counts.groupBy(*keys).agg(empty_to_null(F.sort_array(repeated)).alias("values"))
