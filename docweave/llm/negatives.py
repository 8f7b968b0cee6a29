"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Anchors and candidates are dealt into blocks of bounded size, and every block of anchors
meets every block of candidates in a task of its own.  There the scores are products of
whole-number matrices.  Each anchor keeps a bounded heap of its best positives and, in
a second pass, one heap per positive of the best negatives inside that positive's score
window.  Heaps of different tiles and tasks are merged by keeping the best of both.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.strassen import multiply
from docweave.llm.tables import stored

SCALE = 256
ANCHORS, CANDIDATES = 2_048, 16_384  # rows of a task's two blocks
ANCHOR_TILE, CANDIDATE_TILE = 512, 4_096  # rows multiplied at a time
LARGEST = 1 << 26  # of a scaled component: scores of up to 2,048 components fit into 64 bits
NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of an int64 matrix; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Heaps:
    """For each slot the ``size`` best (score, id) pairs; higher scores come first, then smaller ids."""

    def __init__(self, slots: tuple[int, ...], size: int):
        self.size = size
        self.scores = np.full((*slots, size), NONE)
        self.ids = np.zeros((*slots, size), np.int64)

    def merge(self, slots, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[slots], scores], axis=-1)
        ids = np.concatenate([self.ids[slots], ids], axis=-1)
        best = np.lexsort((ids, -(scores + 1)))[..., : self.size]  # one is added as NONE has no negative
        self.scores[slots] = np.take_along_axis(scores, best, -1)
        self.ids[slots] = np.take_along_axis(ids, best, -1)


def best_between(scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, size: int):
    """Per row and window the best ``size`` (scores, ids) with low <= score <= high; ``ids`` ascend."""
    order = np.argsort(-(scores + 1), axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, 1)
    first = np.stack([(scores > high[:, [w]]).sum(1) for w in range(high.shape[1])], 1)
    at = first[..., None] + np.arange(size)
    inside = at < scores.shape[1]
    at = np.where(inside, at, 0).reshape(len(scores), -1)
    found = np.take_along_axis(ranked, at, 1).reshape(*first.shape, size)
    found_ids = ids[np.take_along_axis(order, at, 1)].reshape(*first.shape, size)
    return np.where(inside & (found >= low[..., None]), found, NONE), found_ids


def tiles(anchors: pa.Table, candidates: pa.Table):
    """(anchor slice, candidate ids, labels, vectors) of each pair of tiles, with the anchors' vectors."""
    candidates = candidates.sort_by("id")
    width = max((max(t["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), default=0) for t in (anchors, candidates)), default=0)
    a = matrix(anchors["v"], width)
    for start in range(0, len(candidates), CANDIDATE_TILE):
        tile = candidates.slice(start, CANDIDATE_TILE)
        ids, labels, c = tile["id"].to_numpy(), tile["label"].to_numpy(), matrix(tile["v"], width)
        for first in range(0, len(a), ANCHOR_TILE):
            yield slice(first, first + ANCHOR_TILE), a[first : first + ANCHOR_TILE], ids, labels, c


def best_positives(size: int, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
    """The best other rows of each anchor's label."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    heaps = Heaps((len(ids),), size)
    for part, a, c_ids, c_labels, c in tiles(anchors, candidates):
        for label in np.unique(labels[part]):
            rows, same = np.flatnonzero(labels[part] == label), c_labels == label
            scores = multiply(a[rows], c[same].T)
            scores[ids[part][rows][:, None] == c_ids[same]] = NONE
            if same.any():
                lowest = np.full((len(rows), 1), NONE + 1)
                found, found_ids = best_between(scores, c_ids[same], lowest, ~lowest, size)
                heaps.merge(part.start + rows, found[:, 0], found_ids[:, 0])
    anchor, k = np.nonzero(heaps.scores > NONE)
    return pa.table({"anchor_id": ids[anchor], "positive_id": heaps.ids[anchor, k], "positive_score": heaps.scores[anchor, k]})


def best_negatives(size: int, low: int, high: int, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
    """The best rows of other labels inside the window of each of the anchors' positives."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    positives = anchors["positives"].to_pylist()
    most = max(map(len, positives), default=0)
    score = np.full((len(ids), most), -1)  # a negative score leaves an empty window
    for i, ps in enumerate(positives):
        score[i, : len(ps)] = [p["positive_score"] for p in ps]
    least, greatest = -(-low * score // 100), high * score // 100
    greatest = np.where(score < 0, least - 1, greatest)
    heaps = Heaps(score.shape, size)
    for part, a, c_ids, c_labels, c in tiles(anchors, candidates):
        scores = multiply(a, c.T)
        scores[labels[part][:, None] == c_labels] = NONE
        heaps.merge(part, *best_between(scores, c_ids, least[part], greatest[part], size))
    anchor, p, k = np.nonzero(heaps.scores > NONE)
    positive = np.array([[x["positive_id"] for x in ps] + [0] * (most - len(ps)) for ps in positives], np.int64).reshape(score.shape)
    return pa.table({
        "anchor_id": ids[anchor], "positive_id": positive[anchor, p], "positive_score": score[anchor, p],
        "negative_id": heaps.ids[anchor, p, k], "negative_score": heaps.scores[anchor, p, k],
    })


def block_by_block(anchors: DataFrame, candidates: DataFrame, find: Callable, schema: str) -> DataFrame:
    """``find`` applied to every pair of a block of anchors and a block of candidates."""
    n_anchors = -(-anchors.count() // ANCHORS) or 1
    n_candidates = -(-candidates.count() // CANDIDATES) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    a = dealt(anchors, "_a", n_anchors, "_c", n_candidates).groupBy("_a", "_c")
    c = dealt(candidates, "_c", n_candidates, "_a", n_anchors).groupBy("_a", "_c")
    names = [part.split()[0] for part in schema.split(", ")]
    return a.cogroup(c).applyInArrow(lambda x, y: find(x, y).select(names), schema)


def best_rows(found: DataFrame, keys: list[str], score: str, key: str, size: int) -> DataFrame:
    """Merge the heaps of all tasks: per ``keys`` the ``size`` best rows, numbered from 1 in ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.col(score).desc(), key)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def whole_vectors(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """(id, label, v) of the rows that can be scored, each component x as floor(256 x)."""
    scaled = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)) & ~F.isnan(x))
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), scaled.cast("array<int>").alias("v")).alias("r"))
    return rows.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """Per anchor and positive the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``is_anchor`` is a condition on the column ``id``, which holds ``key``.  A score is the
    inner product of the vectors, with each component x taken as floor(256 x); ties go to the smaller key.  Rows with a
    null key, label, vector or component take no part, nor do those with a component
    that is not finite or is 262,144 or more.  Of rows with equal keys, the one with the
    smallest label and vector counts.  Shorter vectors are extended by zeros.  An anchor without a positive, or a positive
    without a negative in its window, gives no row, as does an empty table.
    """
    vectors = stored(whole_vectors(rows, key, label, vector))
    anchors = vectors.where(is_anchor)
    found = block_by_block(anchors, vectors, partial(best_positives, positives), "anchor_id long, positive_id long, positive_score long")
    chosen = best_rows(found, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(chosen, "id"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = block_by_block(anchors, vectors, partial(best_negatives, negatives, low, high), schema)
    return best_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
