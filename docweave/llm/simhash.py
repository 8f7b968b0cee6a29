"""SimHash near-duplicates, found through anchor points that cover the space of fingerprints.

Fingerprints of 64 bits that differ in at most three bits differ in at most one
bit of their first or of their second half.  Each half is therefore searched for
pairs at distance one.  The anchors are the words of the perfect Hamming code of
31 bits: every point lies within distance 1 of exactly one anchor, so of two
points at distance one, the anchor of the first lies within distance 2 of the
second.  A fingerprint goes to all anchors within distance 2 of it (at most 16 in
each half), and the fingerprints that meet at an anchor are compared over all 64
bits.  The 32nd bit of a half takes no part in the choice of anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.components import components
from docweave.llm.tables import corpus_table, map_batches, stored

SHINGLE = 3
MAX_DISTANCE = 3
BLOCK = 20_000  # fingerprints of one anchor that a task compares with one another
PAIRWISE = 8  # up to so many fingerprints at an anchor, each link is returned

# Positions 1..31 of the code; a word's syndrome is the exclusive or of its set positions.
POSITIONS = np.arange(1, 32)


def fingerprint(text: str | None, width: int = SHINGLE) -> int:
    """Majority of the hashes' bits over the text's shingles; no word gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(width, len(words)) - 1 :] - 1
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], np.uint64
    )
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE) -> DataFrame:
    """``key`` and ``fingerprint`` (a long) of every row."""

    def rate(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t.as_py(), width) for t in rows.column(1)], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(found)], names=[key, "fingerprint"])

    return map_batches(docs.select(key, text), rate, f"{key} {dict(docs.dtypes)[key]}, fingerprint long")


def syndromes(points: np.ndarray) -> np.ndarray:
    """Distance to the nearest anchor: 0, or the position of the bit to flip."""
    s = np.zeros(len(points), np.int64)
    for i in POSITIONS:
        s ^= ((points >> (i - 1)) & 1) * i
    return s


def near_anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, anchor) with an anchor within distance 2 of the row's 31-bit point."""
    s = syndromes(points)
    home = np.where(s > 0, points ^ (1 << np.maximum(s - 1, 0)), points)
    rows, anchors = [np.arange(len(points))], [home]
    for i in POSITIONS:  # two flips i and j lead to an anchor when i xor j is the syndrome
        j = s ^ i
        pick = np.flatnonzero((s > 0) & (j > i))
        rows.append(pick)
        anchors.append(points[pick] ^ (1 << (i - 1)) ^ (1 << (j[pick] - 1)))
    return np.concatenate(rows), np.concatenate(anchors)


def forest(points: np.ndarray, ids: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that connect all points within ``distance`` of one another: at most one per point.

    Points are taken from the unvisited ones as they are reached, so a dense
    group costs few comparisons and memory stays linear.
    """
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    left, a, b = np.arange(len(points)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(points[left] ^ points[at]) <= distance
            found, left = left[near], left[~near]
            queue.extend(found.tolist())
            a.extend(ids[found].tolist())
            b.extend([int(ids[at])] * len(found))
    return a, b


def group_links(groups: np.ndarray, points: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each run of equal ``groups``."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(groups)])
    a, b = [], []
    small = np.repeat(sizes <= PAIRWISE, sizes)
    for gap in range(1, PAIRWISE):
        same = (groups[gap:] == groups[:-gap]) & small[gap:]
        pick = np.flatnonzero(same & (np.bitwise_count(points[gap:] ^ points[:-gap]) <= distance))
        a.append(ids[pick])
        b.append(ids[pick + gap])
    for start, size in zip(starts[sizes > PAIRWISE].tolist(), sizes[sizes > PAIRWISE].tolist()):
        found = forest(points[start : start + size], ids[start : start + size], distance)
        a.append(np.array(found[0], np.int64))
        b.append(np.array(found[1], np.int64))
    return np.concatenate(a), np.concatenate(b)


def near_links(points: DataFrame, distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (``node``, ``other``) that connect all ids whose fingerprints are within ``distance``.

    ``points`` has one row per distinct fingerprint: ``fingerprint`` and a long
    ``id``.  An anchor with over ``block`` fingerprints is split: its rows are dealt
    to parts, and each pair of parts is compared in a task of its own.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the two halves cover at most three differing bits")

    def spread(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, prints = (rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        row, anchor = [], []
        for half in (0, 1):
            picked, at = near_anchors((prints >> (32 * half)) & 0x7FFFFFFF)
            row.append(picked)
            anchor.append(at << 1 | half)
        row = np.concatenate(row)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(anchor)), pa.array(ids[row]), pa.array(prints[row])],
            names=["anchor", "id", "fingerprint"],
        )

    placed = map_batches(points.select("id", "fingerprint"), spread, "anchor long, id long, fingerprint long")
    large = stored(
        placed.groupBy("anchor").count().where(F.col("count") > block)
        .select("anchor", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = (
        placed.join(large, "anchor", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("anchor", F.least("part", "other_part"), F.greatest("part", "other_part")).alias("tile"),
            "id",
            "fingerprint",
        )
    )

    def compare(batches):
        carried = None
        for rows in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in rows.columns]
            if carried is not None:
                columns = [np.concatenate(c) for c in zip(carried, columns)]
            if not len(columns[0]):
                continue
            whole = int(np.searchsorted(columns[0], columns[0][-1]))  # the last tile may go on in the next batch
            carried = [c[whole:] for c in columns]
            if whole:
                yield links(*(c[:whole] for c in columns))
        if carried is not None:
            yield links(*carried)

    def links(tile, ids, prints) -> pa.RecordBatch:
        a, b = group_links(tile, prints.view(np.uint64), ids, distance)  # signed numbers would be counted by magnitude
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["node", "other"])

    dealt = tiles.repartition("tile").sortWithinPartitions("tile")
    return dealt.mapInArrow(compare, "node long, other long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``key`` is a whole number.  Rows are linked when their fingerprints differ in
    at most ``distance`` bits, and ``component_id`` is the least key that a row can
    reach over links, itself included.  Texts without a word have fingerprint zero
    and are linked like any other.  Rows with a null key are fingerprinted and take
    the component of their fingerprint, which is null if no other row shares it.
    """
    found = stored(fingerprints(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), "id", "text", width))
    distinct = stored(found.groupBy("fingerprint").agg(F.min("id").alias("least")))
    points = distinct.where("least is not null").select(F.col("least").alias("id"), "fingerprint")
    linked = components(near_links(points, distance))
    classes = stored(
        distinct.join(linked.withColumnRenamed("node", "least"), "least", "left").select(
            "fingerprint", F.coalesce("component", "least").alias("component_id")
        )
    )
    return found.join(classes, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that represent their group: those whose key is the component's.

    Of rows that repeat a key, all stay if the key stays.  Rows without a key stay.
    """
    groups = near_duplicates(docs.where(F.col(key).isNotNull()), key, text)
    gone = stored(groups.where(F.col("component_id") != F.col(key)).select(F.col(key).alias("gone")).distinct())
    return docs.join(gone, docs[key] == gone["gone"], "left_anti")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(corpus_table(spark, sf_dir, "documents"))
