"""Periodic runs: stretches of words that repeat one phrase many times in a row.

Every maximal run holds a Lyndon word as long as its period, in one of the two
orders of the alphabet (Bannai et al., "The runs theorem", 2017).  So the longest
Lyndon word at each position is the only candidate there; it is extended to both
sides with longest-common-extension queries on the suffix trees of the words and
of their reversal.

Only runs of four periods or more are sought.  Each word of such a run occurs in it
at least four times, so words that are rarer cut the text into stretches which can be
searched by themselves.  Little of a natural text is left after that.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docweave.llm.suffix_tree import SuffixTree
from docweave.llm.tables import map_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_PERIODS = 4
MIN_WORDS = 6
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def frequent_stretches(ids: np.ndarray) -> list[np.ndarray]:
    """Positions that a run can cover, as stretches of neighbours in which every word is frequent."""
    kept = np.flatnonzero(np.bincount(ids)[ids] >= MIN_PERIODS) if len(ids) else np.empty(0, np.int64)
    while len(kept):
        stretch = np.cumsum(np.diff(kept, prepend=kept[0]) > 1)
        _, word, count = np.unique(stretch * (int(ids.max()) + 1) + ids[kept], return_inverse=True, return_counts=True)
        stays = (count[word] >= MIN_PERIODS) & (np.bincount(stretch)[stretch] >= MIN_WORDS)
        before, kept = len(kept), kept[stays]
        if len(kept) > 0.9 * before:  # further rounds would cost more than they save
            break
    return np.split(kept, np.flatnonzero(np.diff(kept) > 1) + 1) if len(kept) else []


def lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """End of the longest Lyndon word that begins at each position: where the next smaller suffix begins."""
    ranks, ends, waiting = rank.tolist(), [len(rank)] * len(rank), []
    for i, r in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > r:
            ends[waiting.pop()] = i
        waiting.append(i)
    return np.array(ends, np.int64)


def runs_of(symbols: list[int]) -> np.ndarray:
    """(start, length, period) of every run in ``symbols``, whose last symbol occurs nowhere else."""
    n = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[-2::-1] + [symbols[-1]])
    found = []
    for reverse in (False, True):
        start = np.arange(n)
        period = lyndon_ends(forward.ranks(reverse)) - start
        fits = start + period < n - 1
        start, period = start[fits], period[fits]
        after = forward.common_prefix(start, start + period)
        before = np.zeros(len(start), np.int64)
        inner = start > 0  # the reversal of the first i symbols begins at n - 1 - i
        before[inner] = backward.common_prefix(n - 1 - start[inner], n - 1 - start[inner] - period[inner])
        found.append(np.stack([start - before, before + period + after, period], axis=1))
    runs = np.concatenate(found)
    return np.unique(runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])], axis=0)


def periodic_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least four periods and six words, by start, then period."""
    seen: dict[str, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    stretches = frequent_stretches(ids)
    if not stretches:
        return []
    symbols, places = [], []
    for k, stretch in enumerate(stretches):  # one tree for all, with an end of its own after each
        symbols += [*ids[stretch].tolist(), -1 - k]
        places += [*stretch.tolist(), -1]
    runs = runs_of(symbols)
    runs[:, 0] = np.array(places, np.int64)[runs[:, 0]]
    return [tuple(r) for r in runs[np.lexsort((runs[:, 2], runs[:, 0]))].tolist()]


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed`` in place of ``text``.

    ``runs`` lists every run's first word (from 0), length in words and period;
    ``collapsed`` is the text with each run cut down to its first period.  A null or
    empty text has no runs and an empty ``collapsed``; repeated rows are searched each by
    itself, and an empty table gives an empty result.  A text is searched whole, in
    memory that grows with its repeated part (about 1 KB a word).
    """
    others = [c for c in docs.columns if c not in (text, runs, collapsed)]

    def search(rows: pa.RecordBatch) -> pa.RecordBatch:
        found, texts = [], []
        for value in rows.column(len(others)):
            words = WORD.findall(value.as_py() or "")
            found.append(periodic_runs(words))
            texts.append(collapse(words, found[-1]))
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        named = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found]
        return pa.RecordBatch.from_arrays(
            [*rows.columns[: len(others)], pa.array(named, kind), pa.array(texts, pa.string())],
            names=[*others, runs, collapsed],
        )

    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(runs, RUNS), T.StructField(collapsed, T.StringType())])
    return map_batches(docs.select(*others, text), search, schema)
