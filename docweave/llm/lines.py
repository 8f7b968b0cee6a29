"""Boilerplate lines: removed from every document once they are spread over many sites.

The spread of a line is the number of distinct sites that hold it.  Each line's
sites go into a HyperLogLog sketch, which has a fixed size however common the
line is and is merged by aggregation.  A sketch is only an estimate, so lines
near the threshold get an exact distinct count before anything is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.tables import corpus_table, map_batches, stored

MIN_SITES = 10
SKETCH_BITS = 10
MOST_KEYS = 4_000_000  # 32 MB on every executor
# Five standard errors of a sketch: a line outside this band is surely on its side.
BAND = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)
# A copied text consists of spread lines too, but they follow each other as in the
# other copies.  It is left whole for document deduplication.  A short page with a
# large frame is no copy: its own text stands between the lines of the frame.
MIN_COPIED_SHARE = 0.8
MIN_SAME_ORDER_SHARE = 0.5


def line_key(line: Column) -> Column:
    """Lines are compared without case and surrounding white space; a blank line has no key."""
    plain = F.lower(F.btrim(line, F.lit(" \t\r\x0b\x0c\xa0")))
    return F.when(plain != "", F.xxhash64(plain))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` keys held by at least ``min_sites`` distinct sites; a null site counts for none.

    ``lines`` has the columns ``site`` and ``line``, one row per line of a document.
    """
    lines = lines.where("site is not null").select("site", "line")
    sketched = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= int(min_sites * (1 - BAND)))
    )
    near = F.col("sites") <= min_sites * (1 + BAND) + 1
    exact = (
        lines.join(sketched.where(near).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return stored(sketched.where(~near).select("line").unionByName(exact.select("line")))


def line_pairs(lines: DataFrame) -> DataFrame:
    """(``row``, ``pair``, ``chars``): each line of a text together with the next, and its length.

    ``lines`` has the columns ``row``, ``at``, ``line`` and ``chars``.  The last line
    counts only if it is the only one.
    """
    texts = lines.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("at", "line", "chars"))).alias("lines"))
    first = F.slice("lines", 1, F.greatest(F.size("lines") - 1, F.lit(1)))
    following = F.slice("lines", 2, F.size("lines"))
    key = lambda a, b: F.shiftleft(a["line"], 1).bitwiseXOR(F.coalesce(b["line"], F.lit(0)))
    return texts.select("row", F.inline(F.zip_with(first, following, lambda a, b: F.struct(key(a, b).alias("pair"), a["chars"].alias("chars")))))


def clean_text(text: str, keys: np.ndarray, spread: np.ndarray, repeated: np.ndarray) -> str | None:
    """``text`` without its ``spread`` lines, or None if it is a copy and stays whole.

    ``keys`` has the key of every line, 0 for a blank one; ``repeated`` holds the sorted
    pairs of lines that more than one text in question has.
    """
    lines = text.split("\n")
    chars = np.array([len(x) for x in lines])
    cleaned = "\n".join(x for x, gone in zip(lines, spread.tolist()) if not gone)
    if (chars[spread] + 1).sum() >= MIN_COPIED_SHARE * len(text) and len(cleaned) <= (1 - MIN_COPIED_SHARE) * len(text):
        keys, chars = keys[keys != 0], chars[keys != 0]
        pairs = keys << 1
        pairs[:-1] ^= keys[1:]
        if len(pairs) > 1:
            pairs, chars = pairs[:-1], chars[:-1]
        if chars[held(pairs, repeated)].sum() >= MIN_SAME_ORDER_SHARE * chars.sum():
            return None
    return cleaned


def held(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value stands in the sorted ``table``."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def clean_in_place(docs: DataFrame, text: str, spread: DataFrame, repeated: DataFrame, removed: str) -> DataFrame:
    """``docs`` with cleaned texts and the number of ``removed`` lines; the two small tables go to every executor."""
    tables = [np.sort(t.toArrow().column(0).to_numpy().astype(np.int64)) for t in (spread, repeated)]
    tables = docs.sparkSession.sparkContext.broadcast(tables)
    names = [*docs.columns, removed]
    at = names.index(text)

    def clean(rows: pa.RecordBatch) -> pa.RecordBatch:
        spread, repeated = tables.value
        keys = rows.column(len(rows.columns) - 1)
        flat = keys.flatten().to_numpy()
        gone, ends = held(flat, spread) & (flat != 0), np.cumsum(keys.value_lengths().fill_null(0).to_numpy())
        texts, counts, start = [], [], 0
        for value, end in zip(rows.column(at), ends.tolist()):
            here = gone[start:end]
            cleaned = clean_text(value.as_py(), flat[start:end], here, repeated) if here.any() else None
            texts.append(value.as_py() if cleaned is None else cleaned)
            counts.append(0 if cleaned is None else int(here.sum()))
            start = end
        columns = [*rows.columns[:-1], pa.array(counts, pa.int64())]
        columns[at] = pa.array(texts, rows.column(at).type)
        return pa.RecordBatch.from_arrays(columns, names=names)

    keys = F.transform(F.split(text, "\n"), lambda x: F.coalesce(line_key(x), F.lit(0)))
    schema = T.StructType([*docs.schema, T.StructField(removed, T.LongType())])
    return map_batches(docs.select(*docs.columns, keys.alias("_keys")), clean, schema)


def clean_by_join(
    docs: DataFrame, text: str, row: Column, lines: DataFrame, spread: DataFrame, pairs: DataFrame, repeated: DataFrame, removed: str
) -> DataFrame:
    """The same where the spread lines are too many for an executor: each text gets its own lines from a join."""
    share = F.sum(F.when(F.col("repeated"), F.col("chars")).otherwise(0)) / F.sum("chars")
    same_order = (
        pairs.join(repeated.withColumn("repeated", F.lit(True)), "pair", "left")
        .groupBy("row").agg(share.alias("share")).where(F.col("share") >= MIN_SAME_ORDER_SHARE)
        .select("row", F.lit(True).alias("same_order"))
    )
    own = lines.join(spread, "line").groupBy("row").agg(F.collect_set("line").alias("spread")).join(same_order, "row", "left")
    parts = F.split(text, "\n")
    kept = F.filter(parts, lambda x: ~F.coalesce(F.array_contains("_own.spread", line_key(x)), F.lit(False)))
    cleaned = F.array_join(kept, "\n")
    copied = F.col("_own.same_order") & (F.length(cleaned) <= (1 - MIN_COPIED_SHARE) * F.length(text))
    others = [F.col(f"_docs.`{c}`") for c in docs.columns if c != text]
    joined = docs.alias("_docs").join(own.alias("_own"), row == F.col("_own.row"), "left")
    whole = F.col("_own.row").isNull() | F.coalesce(copied, F.lit(False))
    new = F.when(whole, F.col(f"_docs.`{text}`")).otherwise(cleaned)
    count = F.when(whole, 0).otherwise(F.size(parts) - F.size(kept)).cast("long")
    return joined.select(*others, new.alias(text), count.alias(removed)).select(*docs.columns, removed)


def remove_spread_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = MIN_SITES,
    removed: str | None = None, most: int = MOST_KEYS,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; rows, order of lines and other columns stay.

    A document keeps its whole text if it is a copy: nearly all of it consists of
    spread lines, and most of these follow each other in another document as well.
    Null and empty texts stay as they are, repeated rows are treated alike, and an empty table
    stays empty.  Very long texts are read whole.  With ``removed``, a last column of that name counts the lines taken out.

    Up to ``most`` keys of spread lines and of pairs go to every executor, and the texts are cleaned
    where they are read.  Beyond that, texts and lines are joined.
    """
    # Equal texts lose equal lines, so rows are matched by a hash of key and text:
    # nulls and repeated keys do no harm, and copies of one text are dealt evenly.
    row = F.xxhash64(F.col(key), F.col(text))
    texts = docs.select(
        row.alias("row"),
        F.col(site).cast("string").alias("site"),
        F.length(text).alias("whole"),
        F.posexplode(F.split(text, "\n")).alias("at", "line"),
    )
    lines = stored(  # the texts are split once; sketches and exact counts read the keys
        texts.select("row", "site", "whole", "at", F.length("line").alias("chars"), line_key(F.col("line")).alias("line"))
        .where("line is not null")
    )
    spread = spread_lines(lines, min_sites)
    nearly_all = F.sum(F.col("chars") + 1) >= MIN_COPIED_SHARE * F.max("whole")
    in_question = lines.join(spread, "line").groupBy("row").agg(nearly_all.alias("nearly_all")).where("nearly_all")
    pairs = stored(line_pairs(lines.join(in_question, "row", "left_semi")))
    repeated = stored(pairs.groupBy("pair").agg((F.min("row") != F.max("row")).alias("repeated")).where("repeated").select("pair"))
    count = removed or "_removed"
    if spread.count() + repeated.count() <= most:
        cleaned = clean_in_place(docs, text, spread, repeated, count)
    else:
        cleaned = clean_by_join(docs, text, row, lines, spread, pairs, repeated, count)
    return cleaned if removed else cleaned.drop(count)


def line_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines went."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return remove_spread_lines(docs, removed="n_removed_lines").select("doc_id", "n_removed_lines", "text")
