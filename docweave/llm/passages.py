"""Passages that stand more than once in a corpus, removed to the byte.

A string of 400 bytes is repeated if it also starts anywhere else.  Strings can
only be equal if they hold the same anchor: the 24-byte gram with the least hash
among all grams of the string.  So the work is dealt out by anchor:

1. Every text is cut into fragments, one per anchor, that hold all 400-byte strings
   of that anchor.  Equal fragments are counted instead of compared.
2. One text of each different fragment whose anchor occurs at least twice goes to
   the anchor's task.  There the fragments are sorted by a suffix array, and runs
   of suffixes with 400 common bytes show which strings are repeated.
3. The repeated stretches go back to every place that holds the fragment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.suffixes import common_prefixes, suffix_array
from docweave.llm.tables import corpus_table, stored

LENGTH = 400
GRAM = 24
RUN_BYTES = 3_000_000  # fragments of several anchors are sorted together up to this size
ROWS = 500  # documents cut at a time
END = b"\xff"  # never part of UTF-8, so no repeated string runs over a fragment's end


def gram_hashes(data: np.ndarray) -> np.ndarray:
    x = data.astype(np.uint64)
    for shift in (1, 2, 4):  # pack each run of eight bytes into one number
        x = x[:-shift] | (x[shift:] << np.uint64(8 * shift))
    n = len(data) - GRAM + 1
    h = x[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, GRAM, 8):
        h ^= h >> np.uint64(29)
        h += x[at : at + n]
        h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours, from the running minima of fixed blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): strings that start at ``first`` to ``last`` have that anchor.

    Of equal hashes in a string the first counts, so equal strings agree on its place.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    placed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_least(placed, length - GRAM + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1
    return hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64), first, last


def repeated_starts(fragments: list[bytes], counts: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each fragment the ranges [from, to) of string starts that are repeated.

    A fragment that stands in several places counts as often, so its own strings are repeated.
    """
    text = np.frombuffer(END.join(fragments) + END, np.uint8)
    sizes = np.array([len(f) for f in fragments])
    begins = np.r_[0, np.cumsum(sizes + 1)]
    order = suffix_array(text)
    # A fragment's strings share an anchor, so it is shorter than two of them.
    group = np.cumsum(common_prefixes(text, order, 2 * length, END[0]) < length)
    owner = np.repeat(np.arange(len(fragments)), sizes + 1)
    place = np.arange(len(text)) - begins[owner]
    weight = np.where(place + length <= sizes[owner], counts[owner], 0)
    total = np.bincount(group, weights=weight[order])
    repeated = np.zeros(len(text), bool)
    repeated[order] = total[group] > 1
    repeated &= weight > 0
    edges = np.flatnonzero(np.diff(np.r_[0, repeated.astype(np.int8), 0]))
    found: list[list[tuple[int, int]]] = [[] for _ in fragments]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        at = int(owner[a])
        found[at].append((a - int(begins[at]), b - int(begins[at])))
    return found


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(``row``, ``spans``) for every row of ``docs`` (``row``, ``data``) that holds a repeated string.

    Spans are the [from, to) byte ranges covered by repeated strings of one anchor; they may overlap.
    """

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, data in zip(rows.column(0).to_pylist(), rows.column(1)):
                data = data.as_py()
                anchor, first, last = anchors(data, length)
                ends = (last + length).tolist()
                content = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends)]
                columns = (np.full(len(first), row), anchor, np.array(content, np.uint64).view(np.int64), first, last)
                for column, values in zip(out, columns):
                    column.append(values)
            joined = [np.concatenate([np.empty(0, np.int64), *c]) for c in out]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, joined[:3]), pa.array(joined[3].astype(np.int32)), pa.array(joined[4].astype(np.int32))],
                names=["row", "anchor", "content", "first", "last"],
            )

    placed = stored(docs.mapInArrow(cut, "row long, anchor long, content long, first int, last int"))
    # Only anchors that occur at least twice matter from here on; their places are brought together once.
    frequent = stored(placed.groupBy("anchor").count().where("count > 1").select("anchor"))
    placed = stored(placed.join(frequent, "anchor"))
    different = placed.groupBy("anchor", "content").agg(
        F.count("*").alias("places"), F.min(F.struct("row", "first", "last")).alias("one")
    )
    wanted = different.select(
        F.col("one.row").alias("row"),
        F.struct("anchor", "content", F.least("places", F.lit(2)).cast("int").alias("places"), "one.first", "one.last").alias("want"),
    )
    by_row = wanted.groupBy("row").agg(F.collect_list("want").alias("wants"))

    def fetch(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                rows = whole.slice(start, ROWS)
                flat = rows.column(1).flatten()
                anchor, content, places, first, last = flat.flatten()
                data = np.repeat(np.array([d.as_py() for d in rows.column(0)], object), rows.column(1).value_lengths())
                ends = (last.to_numpy() + length).tolist()
                texts = [d[a:b] for d, a, b in zip(data, first.to_pylist(), ends)]
                yield pa.RecordBatch.from_arrays(
                    [anchor, content, places, pa.array(texts, pa.binary())], names=["anchor", "content", "places", "data"]
                )

    fragments = docs.join(by_row, "row").select("data", "wants").mapInArrow(
        fetch, "anchor long, content long, places int, data binary"
    )

    def sort(batches) -> Iterator[pa.RecordBatch]:
        """Sort whole anchors, several at a time."""
        held: list[tuple] = []
        size, last = 0, None
        for rows in batches:
            for item in zip(*(c.to_pylist() for c in rows.columns)):
                if size >= RUN_BYTES and item[0] != last:
                    yield ranges(held)
                    held, size = [], 0
                held.append(item)
                size += len(item[3])
                last = item[0]
        if held:
            yield ranges(held)

    def ranges(held: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([h[3] for h in held], np.array([h[2] for h in held]), length)
        rows = [(h[0], h[1], a, b) for h, parts in zip(held, found) for a, b in parts]
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names=["anchor", "content", "start", "stop"])

    dealt = fragments.repartition("anchor").sortWithinPartitions("anchor")
    repeated = stored(
        dealt.mapInArrow(sort, "anchor long, content long, start int, stop int")
        .groupBy("anchor", "content")
        .agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    )
    spans = placed.join(repeated, ["anchor", "content"]).select(
        "row",
        F.transform(
            "ranges",
            lambda r: F.struct((F.col("first") + r["start"]).alias("start"), (F.col("first") + r["stop"] + (length - 1)).alias("stop")),
        ).alias("spans"),
    )
    return spans.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``key``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that is covered by a string of ``length`` bytes which also starts
    elsewhere in the table, in the same text or another; all copies go, the first
    included.  Null counts as an empty text.  Texts shorter than ``length`` stay whole.
    ``n_spans`` counts the maximal removed stretches.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # The stretches of a text depend only on its content, so rows that are equal in key and text may share a number.
    row = F.xxhash64(F.col(key), F.col(text)).alias("row")
    rows = docs.select(row, F.col(key).alias("key"), data.alias("data"))
    spans = repeated_spans(rows.select("row", "data"), length)

    def remove(batches) -> Iterator[pa.RecordBatch]:
        for found in batches:
            out = []
            for data, stretches in zip(found.column(1), found.column(2)):
                data, kept, end, n = data.as_py(), [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in stretches.as_py() or ()):
                    if start > end or not n:  # touching stretches are one
                        kept.append(data[end:start])
                        n += 1
                    end = max(end, stop)
                kept.append(data[end:])
                left = b"".join(kept)
                out.append((left, len(data), len(data) - len(left), n))
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [found.column(0), *map(pa.array, zip(*out), types)] if out else [found.column(0), *(pa.array([], t) for t in types)],
                names=[key, "kept", "n_bytes", "n_removed", "n_spans"],
            )

    schema = f"{key} {dict(docs.dtypes)[key]}, kept binary, n_bytes long, n_removed long, n_spans long"
    return rows.join(spans, "row", "left").select("key", "data", "spans").mapInArrow(remove, schema)


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes, removed bytes and stretches of every document, with a digest of what is left."""
    left = remove_repeats(corpus_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
