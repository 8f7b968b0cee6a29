"""Fingerprints of texts that can be added, subtracted and compared.

Every paragraph (line) hashes to a wide vector of 32-bit numbers, and a text's fingerprint is
the sum of its paragraphs' vectors modulo 2**32.  So the order of paragraphs does not
matter, and a paragraph put in or taken out is one addition or subtraction.

The first numbers are hashes of the whole paragraph: they tell whether two texts have
equal paragraphs.  The others are signed counts of its pairs of neighbouring words,
each pair on the number its hash chooses.  The squared length of the difference of two
fingerprints thus estimates how many pairs the texts do not share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 4
COUNTS = 128
MASK = 0xFFFFFFFF
SIGN = 0x80000000
WHITE = r"[ \t\r\x0B\f]+"


def _signed(x: Column) -> Column:
    return x.bitwiseAND(F.lit(MASK)).bitwiseXOR(F.lit(SIGN)) - F.lit(SIGN)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``keys`` and the fingerprint (array of bigint) of each key's ``text``.

    A null text counts as empty, and an empty text has one empty paragraph.  Texts of rows with
    equal keys are added up, so a table of paragraphs gives the same fingerprints as one of
    whole texts.  Texts are grouped by ``keys``: where the rows are already partitioned by some of
    them, nothing is shuffled.  An empty table gives an empty result.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_p"))
    words = paragraphs.select(*keys, "_p", F.split("_p", WHITE).alias("_w"))
    following = F.slice("_w", F.lit(2), F.size("_w"))
    pairs = words.select(*keys, "_p", F.posexplode(F.arrays_zip(F.col("_w").alias("a"), following.alias("b"))).alias("_at", "_pair"))
    hashed = pairs.select(*keys, "_p", "_at", F.xxhash64("_pair.a", "_pair.b").alias("_h"))
    # Two counts share one 64-bit sum; texts are too short for either to reach 2**31.
    half = F.when(F.col("_h").bitwiseAND(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(1 << 32))
    counted = hashed.select(
        *keys,
        *[F.when(F.col("_at") == 0, F.xxhash64("_p", F.lit(i)).bitwiseAND(F.lit(MASK))).otherwise(F.lit(0)).alias(f"_e{i}") for i in range(EXACT)],
        F.shiftright("_h", 2).bitwiseAND(F.lit(COUNTS // 2 - 1)).alias("_lane"),
        F.when(F.col("_h").bitwiseAND(F.lit(2)) == 0, half).otherwise(-half).alias("_one"),
    )
    sums = counted.groupBy(*keys).agg(
        F.array(*[F.sum(f"_e{i}") for i in range(EXACT)]).alias("_exact"),
        F.array(*[F.sum(F.when(F.col("_lane") == i, F.col("_one")).otherwise(F.lit(0))) for i in range(COUNTS // 2)]).alias("_counts"),
    )
    counts = F.concat(F.transform("_counts", _signed), F.transform("_counts", lambda s: F.shiftright(s - _signed(s), 32)))
    return sums.select(*keys, F.transform(F.concat("_exact", counts), lambda x: x.bitwiseAND(F.lit(MASK))).alias(name))


def add(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both texts together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MASK)))


def subtract(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of a text without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MASK)))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (no word pairs in common) to 1 (all), estimated from two fingerprints."""

    def squares(x: Column) -> Column:
        counts = F.slice(x, EXACT + 1, COUNTS)
        return F.aggregate(counts, F.lit(0.0), lambda s, v: s + F.pow(_signed(v).cast("double"), F.lit(2.0)))

    apart = F.try_divide(squares(subtract(a, b)), squares(a) + squares(b))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - F.coalesce(apart, F.lit(1.0))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, eight for each number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))
