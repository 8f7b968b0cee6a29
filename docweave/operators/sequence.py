"""Order-dependent operators over long, possibly skewed, keyed sequences.

A window partitioned only by key sends a hot key's whole history to one
task.  These helpers split each key's sequence into fixed ranges of the
ordering column ("buckets"), run the window inside each (key, bucket),
and stitch the buckets together through a small per-bucket summary that
is itself ordered by a window over buckets.  The result equals the plain
per-key window; the largest task holds one bucket, not one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 20


def _bucket(order: str, bucket_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(bucket_size)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str,
                  bucket_size: int = DEFAULT_BUCKET, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order``.

    With ``following=True`` it is the next row's value instead.  ``order``
    must be unique within a key.
    """
    keys = list(keys)
    sign = -1 if following else 1
    ordered = df.withColumn("_sq_ord", F.col(order) * F.lit(sign)).withColumn("_sq_bkt", _bucket("_sq_ord", bucket_size))
    ordered = ordered.withColumn("_sq_val", value)
    w = Window.partitionBy(*keys, "_sq_bkt").orderBy("_sq_ord")
    inner = ordered.withColumn("_prev_in", F.lag("_sq_val").over(w)).withColumn("_rn", F.row_number().over(w))
    tails = ordered.groupBy(*keys, "_sq_bkt").agg(F.max_by("_sq_val", "_sq_ord").alias("_tail"))
    tails = tails.withColumn(
        "_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_sq_bkt"))
    ).drop("_tail")
    joined = inner.join(tails, [*keys, "_sq_bkt"], "left")
    return joined.withColumn(
        name, F.when(F.col("_rn") == 1, F.col("_prev_tail")).otherwise(F.col("_prev_in"))
    ).drop("_sq_ord", "_sq_bkt", "_sq_val", "_prev_in", "_rn", "_prev_tail")


def with_running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str,
                            bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows of the same key (NULL for the first)."""
    keys = list(keys)
    b = df.withColumn("_bkt", _bucket(order, bucket_size))
    w = (Window.partitionBy(*keys, "_bkt").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = b.withColumn("_max_in", F.max(value).over(w))
    per_bucket = b.groupBy(*keys, "_bkt").agg(F.max(value).alias("_bmax"))
    per_bucket = per_bucket.withColumn(
        "_max_prev",
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy("_bkt")
                            .rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_bmax")
    joined = inner.join(per_bucket, [*keys, "_bkt"], "left")
    return joined.withColumn(name, F.greatest("_max_in", "_max_prev")).drop("_bkt", "_max_in", "_max_prev")


def walk_summary(log: DataFrame, keys: Sequence[str], order: str, sign: str,
                 bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per key the ``total`` of ``sign`` and the ``lowest`` running sum, at most 0.

    The lowest sum is assembled from per-bucket totals and in-bucket minimum prefixes.
    These two numbers are all that a later part of the log needs to know of this one.
    """
    keys = list(keys)
    b = log.withColumn("_bkt", _bucket(order, bucket_size))
    w = (Window.partitionBy(*keys, "_bkt").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.withColumn("_pre", F.sum(sign).over(w))
    per_bucket = inner.groupBy(*keys, "_bkt").agg(
        F.sum(sign).alias("_tot"), F.min("_pre").alias("_minpre")
    )
    before = F.coalesce(
        F.sum("_tot").over(Window.partitionBy(*keys).orderBy("_bkt")
                           .rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    per_bucket = per_bucket.withColumn("_low", before + F.col("_minpre"))
    return per_bucket.groupBy(*keys).agg(
        F.sum("_tot").alias("total"), F.least(F.lit(0), F.min("_low")).alias("lowest")
    )


def clamped_counts(log: DataFrame, keys: Sequence[str], order: str, sign: str,
                   bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Final count per key of a walk that adds ``sign`` and never drops below zero.

    With prefix sums ``S_k`` (``S_0 = 0``) the clamped end value is ``S_n - min(0, min_k S_k)``.
    """
    summary = walk_summary(log, keys, order, sign, bucket_size)
    return summary.select(*keys, (F.col("total") - F.col("lowest")).alias("count"))


def clamped_end(parts: Column) -> Column:
    """The final count of a clamped walk from the ordered array ``parts`` of its summaries (``total``, ``lowest``)."""
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda count, part: part["total"] + F.greatest(count, -part["lowest"]))


def with_rank(df: DataFrame, keys: Sequence[str], order: str, name: str,
              bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``name``: the row's 1-based position within its key in ``order``."""
    keys = list(keys)
    b = df.withColumn("_bkt", _bucket(order, bucket_size))
    inner = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(order)))
    sizes = b.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bkt")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    joined = inner.join(sizes, [*keys, "_bkt"], "left")
    return joined.withColumn(name, F.col("_rn") + F.col("_before")).drop("_bkt", "_rn", "_before")
