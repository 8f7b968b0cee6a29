"""Quality rules: word and line measures, and compression ratios held to bands by length.

A natural text shrinks by a factor that depends mostly on its length.  Text
that shrinks far more repeats itself; text that hardly shrinks is noise, such
as encoded binary data.  The ratio is taken over the whole document and over
fixed chunks, so that a bad stretch inside a long document is seen as well.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from docweave.llm.tables import corpus_table, map_batches

# From so many bytes on, a natural text's ratio lies between the first and the last limit.
# Below 200 bytes the format's own header hides the signal, so nothing is rejected.
# The middle limit replaces the first where most bytes are ASCII: it lies between base64
# (1.20, 1.25, 1.30 and 1.33 at the end of each band from 400 bytes on) and prose in Latin
# letters (1.32, 1.47, 1.65 and 1.99 at its start).  Chinese shrinks as little as base64 does.
RATIO_BANDS = (
    (10_000, 1.5, 1.5, 6.0),
    (3_000, 1.4, 1.5, 5.0),
    (1_000, 1.2, 1.4, 4.0),
    (600, 1.1, 1.28, 3.4),
    (400, 1.1, 1.22, 3.4),
    (200, 1.0, 1.0, 3.0),
)
NOT_ASCII = bytes(range(128, 256))
CHUNK_BYTES = 2_048
MAX_BAD_CHUNK_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)
KEPT = 6  # place of the verdict


def repeated_words(words: list[bytes]) -> int:
    """Words covered by runs of five words that occur at least twice, overlaps included."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, end = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def in_band(data: bytes, ratio: float) -> bool:
    for least, low, low_ascii, high in RATIO_BANDS:
        if len(data) >= least:
            if low <= ratio < low_ascii:
                return 2 * len(data.translate(None, NOT_ASCII)) <= len(data)
            return low <= ratio <= high
    return True


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text; null counts as empty and fails the word minimum."""
    text = text or ""
    data = text.encode()
    words = data.split()  # on ASCII white space only
    seen, dup_lines = set(), 0
    for line in data.split(b"\n"):
        if line in seen and line.split():
            dup_lines += 1
        seen.add(line)
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    ratio = len(data) / len(compressor.compress(data)) if data else 0.0
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    bad = sum(len(c) for c in chunks if not in_band(c, len(c) / len(compressor.compress(c))))
    share = bad / len(data) if data else 0.0
    return (
        len(words),
        len(text) - sum(text.count(c) for c in " \t\n\r\x0b\x0c"),
        sum(text.count(c) for c in SYMBOLS),
        dup_lines,
        repeats,
        failed,
        not failed and in_band(data, ratio) and share <= MAX_BAD_CHUNK_SHARE,
        ratio,
        share,
    )


def rate_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and its measures.

    Repeated rows are rated each by itself, a null text as an empty one, and an
    empty table gives an empty result.  Other columns are not read.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def rate(rows: pa.RecordBatch) -> pa.RecordBatch:
        compressor = zstandard.ZstdCompressor(level=3)
        found = list(zip(*(measure(t.as_py(), compressor) for t in rows.column(1)))) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found)], names=[key, *names])

    return map_batches(docs.select(key, text), rate, f"{key} {dict(docs.dtypes)[key]}, {MEASURES}")


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""

    def keep(rows: pa.RecordBatch) -> pa.RecordBatch:
        compressor = zstandard.ZstdCompressor(level=3)
        texts = rows.column(rows.schema.get_field_index(text))
        return rows.filter(pa.array([measure(t.as_py(), compressor)[KEPT] for t in texts], pa.bool_()))

    return map_batches(docs, keep, docs.schema)


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rate_documents(corpus_table(spark, sf_dir, "documents"))
