"""Benchmark passages in documents, found by counting shared q-grams in diagonal bands.

If a benchmark item of m characters stands in a document with at most k edits,
the two share at least m - q + 1 - k*q of the item's q-grams, all on diagonals at
most k apart (a diagonal is the document position minus the item position).
Bands of 2k+1 or more diagonals overlap by half, so one of them holds all shared
q-grams of a match.  Bands that reach the bound are verified by an alignment
that stays inside the band.

Items too short for that are found as exact copies that fill whole lines or sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docweave.llm.tables import corpus_table, map_batches

Q = 10
MAX_EDIT_SHARE = 0.08
MIN_CHARS = 25  # shorter items also stand in clean texts, so they must fill whole lines or sentences
BLOCK_CHARS = 2_000_000  # of items searched for in one pass over the documents
PIECE_CHARS = 2_000_000  # of documents compared at a time
NOT_WORD = re.compile(r"[\W_]+")
SENTENCE_END = re.compile(r"[\r\n。！？｡]|[.!?…][\"'”’»)\]]*(?=\s|$)")
MIX = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 22


def plain(text: str | None) -> str:
    """Lower case, with one space for every run of white space and punctuation."""
    return NOT_WORD.sub(" ", (text or "").lower()).strip()


def grams(text: str) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    x = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(x) < Q:
        return np.empty(0, np.uint64)
    # Characters beyond 16 bits may share a value; the alignment compares the real ones.
    x = x.astype(np.uint16).astype(np.uint64)
    two = x[:-1] | x[1:] << np.uint64(16)
    four = two[:-2] | two[2:] << np.uint64(32)
    n = len(x) - Q + 1
    h = four[:n] * MIX
    h ^= h >> np.uint64(31)
    h += four[4 : 4 + n]
    h *= MIX
    h ^= h >> np.uint64(29)
    return (h + two[8 : 8 + n]) * MIX


def edit_budget(length: int) -> int:
    """Edits allowed in an item: a share of its length, and few enough for two shared q-grams to be left."""
    return max(0, min(int(MAX_EDIT_SHARE * length), (length - Q - 1) // Q))


def alignment_cost(item: str, passage: str, budget: int) -> int:
    """Least edits that turn ``item`` into some part of ``passage``, or ``budget`` + 1 if more are needed.

    ``passage`` begins ``band`` characters before the item's expected place and
    ends as many after it, so only cells inside that band are computed.
    """
    if item in passage:
        return 0
    width = len(passage) - len(item) + 1
    if width <= 0:
        passage, width = passage.ljust(len(item) + 1, "\0"), 2
    a = np.frombuffer(item.encode("utf-32-le", "surrogatepass"), np.uint32)
    b = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # cell d of row i: item[:i] against a part ending at i + d
    for i in range(len(a)):
        swap = row + (b[i : i + width] != a[i])
        drop = np.r_[row[1:] + 1, budget + 1]
        best = np.minimum(swap, drop)
        row = np.minimum.accumulate(best - steps) + steps  # extra characters of the passage
        if row.min() > budget:
            return budget + 1
    return int(row.min())


PAIRS = 10_000  # of places that share one gram, listed for a text and a block of items


@dataclass
class BenchmarkBlock:
    """The q-grams of a bounded number of benchmark items, ready for lookups."""

    ids: list
    texts: list[str]

    def __post_init__(self):
        hashes = [grams(t) for t in self.texts]
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[(self.grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
        lengths = np.array([len(t) for t in self.texts])
        self.budget = np.array([edit_budget(n) for n in lengths])
        self.bound = lengths - Q + 1 - self.budget * Q
        self.stride = self.budget * 2 + 1  # bands are two strides wide

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """(item, first diagonal) of every band with enough shared q-grams."""
        found = grams(text)
        at = np.flatnonzero(self.table[(found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
        entry = np.minimum(np.searchsorted(self.grams, found[at]), len(self.grams) - 1)
        true = self.grams[entry] == found[at]
        at, entry = at[true], entry[true]
        if not len(at):
            return
        # A gram that is frequent on both sides has too many pairs to list; its shares are counted band by band.
        often = np.bincount(entry, minlength=len(self.grams))[entry] * self.count[entry] > PAIRS
        keys, shares = [], []
        for e in np.unique(entry[often]).tolist():
            for found_keys, found_shares in self.shares(e, at[entry == e]):
                keys.append(found_keys)
                shares.append(found_shares)
        at, entry = at[~often], entry[~often]
        count = self.count[entry]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        row = np.repeat(self.first[entry], count) + within
        item, diagonal = self.item[row], np.repeat(at, count) - self.place[row] + (1 << 20)
        keys.append(item << 40 | diagonal // self.stride[item])
        shares.append(np.ones(len(item), np.int64))
        keys, shares = np.concatenate(keys), np.concatenate(shares)
        # a shared q-gram counts in the band that begins with its stride and in the one before
        keys, group = np.unique(np.r_[keys, keys - 1], return_inverse=True)
        shared = np.bincount(group, weights=np.r_[shares, shares])
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = shared >= self.bound[item]
        for i, start in zip(item[enough].tolist(), (band * self.stride[item] - (1 << 20))[enough].tolist()):
            yield i, start

    def shares(self, entry: int, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each item with the gram ``entry``: its (item and stride) keys, and how many pairs with the sorted places ``at`` fall into each."""
        rows = slice(self.first[entry], self.first[entry] + self.count[entry])
        for i in np.unique(self.item[rows]).tolist():
            places, stride = self.place[rows][self.item[rows] == i], int(self.stride[i])
            low = (int(at[0] - places.max()) + (1 << 20)) // stride
            high = (int(at[-1] - places.min()) + (1 << 20)) // stride + 1
            bands = np.arange(low, high + 1)
            total = np.zeros(len(bands), np.int64)
            for place in places.tolist():
                total += np.searchsorted(at, bands * stride - (1 << 20) + place)
            yield i << 40 | bands[:-1], np.diff(total)

    def search(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text the (item id, edits) found in it, the fewest edits of each item."""
        texts = [plain(t) for t in texts]
        found: list[dict] = [{} for _ in texts]
        start = 0
        while start < len(texts):  # texts are searched together, but never cut
            stop, size = start, 0
            while stop < len(texts) and (size == 0 or size + len(texts[stop]) <= PIECE_CHARS):
                size += len(texts[stop]) + 1
                stop += 1
            joined = "\n".join(texts[start:stop])
            begins = np.cumsum([0, *(len(t) + 1 for t in texts[start:stop])])
            for i, diagonal in self.candidates(joined):
                item, budget = self.texts[i], int(self.budget[i])
                low, high = diagonal - budget, diagonal + 2 * int(self.stride[i]) + budget + len(item)
                middle = min(max(diagonal + int(self.stride[i]) + len(item) // 2, 0), len(joined) - 1)
                first = int(np.searchsorted(begins, middle, "right")) - 1
                for doc in {first, max(first - 1, 0), min(first + 1, stop - start - 1)}:
                    part = joined[max(low, begins[doc], 0) : max(0, min(high, begins[doc + 1] - 1))]
                    if len(part) + budget < len(item):
                        continue
                    edits = alignment_cost(item, part, budget)
                    if edits <= min(budget, found[start + doc].get(i, budget)):
                        found[start + doc][i] = edits
            start = stop
        return [[(self.ids[i], e) for i, e in sorted(hits.items())] for hits in found]


@dataclass
class ShortItems:
    """Ids of benchmark items of less than ``MIN_CHARS`` characters by their text."""

    ids: dict[str, list]

    def search(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text the (item id, 0) of the items that fill one or more whole lines or sentences."""
        found = []
        for text in texts:
            parts = [p for p in map(plain, SENTENCE_END.split(text or "")) if p]
            hits = set()
            for i, run in enumerate(parts):
                following = i + 1
                while len(run) < MIN_CHARS:
                    if run in self.ids:
                        hits.add(run)
                    if following == len(parts):
                        break
                    run = f"{run} {parts[following]}"
                    following += 1
            found.append([(x, 0) for hit in sorted(hits) for x in self.ids[hit]])
        return found


def benchmark_blocks(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[BenchmarkBlock | ShortItems]:
    """Blocks of at most ``BLOCK_CHARS`` characters (or one item); null items and those without a word are left out."""
    ids, texts, size = [], [], 0
    short: dict[str, list] = {}
    short_size = 0
    for row in items.select(key, text).toLocalIterator():
        item = plain(row[1])
        if len(item) < MIN_CHARS:
            if item:
                short.setdefault(item, []).append(row[0])
                short_size += len(item)
            if short_size > BLOCK_CHARS:
                yield ShortItems(short)
                short, short_size = {}, 0
            continue
        if texts and size + len(item) > BLOCK_CHARS:
            yield BenchmarkBlock(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(item)
        size += len(item)
    if texts:
        yield BenchmarkBlock(ids, texts)
    if short:
        yield ShortItems(short)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``item_id``, ``edits``) for every benchmark item found in a document.

    Null and empty texts hold none; repeated rows are reported each; an empty
    benchmark or document table gives an empty result.
    """
    item_type = dict(items.dtypes)["item_id"]
    schema = f"{key} {dict(docs.dtypes)[key]}, item_id {item_type}, edits int"
    spark, out = docs.sparkSession, None
    for block in benchmark_blocks(items):
        shared = spark.sparkContext.broadcast(block)

        def search(rows: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            hits = shared.value.search(rows.column(1).to_pylist())
            row = pa.array([i for i, h in enumerate(hits) for _ in h], pa.int64())
            flat = [x for h in hits for x in h]
            return pa.RecordBatch.from_arrays(
                [rows.column(0).take(row), pa.array([x[0] for x in flat]), pa.array([x[1] for x in flat], pa.int32())]
                if flat
                else [rows.column(0).slice(0, 0), pa.array([], pa.int64()), pa.array([], pa.int32())],
                names=[key, "item_id", "edits"],
            )

        part = map_batches(docs.select(key, text), search, schema)
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], schema)


def drop_leaked_documents(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for block in benchmark_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(rows: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            texts = rows.column(rows.schema.get_field_index(text))
            hits = shared.value.search(texts.to_pylist())
            return rows.filter(pa.array([not h for h in hits], pa.bool_()))

        docs = map_batches(docs, keep, docs.schema)
    return docs


def leaks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the edits between item and passage."""
    return find_leaks(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))
