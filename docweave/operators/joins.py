"""Flat inner joins and the event-time interval join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inner_join_flat(root: DataFrame, *details: tuple[DataFrame, str], root_key: str = "id") -> DataFrame:
    """Inner equi-join of a root with detail tables keyed by the root's id.

    A root lacking any detail row is dropped.  Detail key columns are not
    repeated in the output.
    """
    out = root
    for i, (detail, key) in enumerate(details):
        alias = f"_d{i}"
        d = detail.withColumnRenamed(key, alias)
        out = out.join(d, out[root_key] == d[alias], "inner").drop(alias)
    return out


def interval_join(left: DataFrame, right: DataFrame, on: tuple[str, str], times: tuple[str, str],
                  lower: dt.timedelta, upper: dt.timedelta, closed: bool = False) -> DataFrame:
    """Equi-join with a time band: ``l.t - lower < r.t < l.t + upper`` (bounds exclusive).

    The equality on the key drives a hash-partitioned join; the band is a
    residual condition, so no pair outside one key is ever produced.  On
    streams, watermarks on both sides let Spark drop state once a row can
    no longer match.
    """
    lk, rk = on
    lt, rt = times
    lo = F.col(lt) - F.expr(f"INTERVAL {int(lower.total_seconds() * 1000)} MILLISECONDS")
    hi = F.col(lt) + F.expr(f"INTERVAL {int(upper.total_seconds() * 1000)} MILLISECONDS")
    if closed:
        band = (F.col(rt) >= lo) & (F.col(rt) <= hi)
    else:
        band = (F.col(rt) > lo) & (F.col(rt) < hi)
    return left.join(right, (F.col(lk) == F.col(rk)) & band, "inner")
