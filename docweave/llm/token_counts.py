"""Token counts under a unigram language model over a public piece vocabulary.

A word's best segmentation is found by the forward recursion: the best score of
a prefix is the best over its last piece.  Words that share a prefix share those
scores, so the distinct words of a task are kept in a trie whose nodes hold the
score and piece count of their prefix; each node is computed once.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docweave.llm.tables import corpus_table

WORD_START = "▁"
MAX_NODES = 600_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces, by Zipf's law over their rank.

    The files list pieces by falling frequency but hold no probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usable = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / (r + 1) for r in range(len(usable))))
    return {piece: -math.log(r + 1) - total for r, piece in enumerate(usable)}


class WordCounts(dict):
    """Piece count by word (UTF-8 bytes), filled on demand through the trie.

    A character outside the vocabulary costs one token per byte and scores below
    every piece.  Between equal scores the longest last piece wins.  When the
    trie reaches ``max_nodes`` it is begun anew: a bound on memory, not on input.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = MAX_NODES):
        super().__init__()
        self.scores, self.max_nodes = scores, max_nodes
        lengths: dict[str, set[int]] = {}  # of the longer pieces by their last three characters
        for piece in (p for p in scores if len(p) > 2):
            lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.begin()

    def begin(self) -> None:
        self.clear()
        self.child: dict[int, int] = {}
        self.best, self.count = [0.0], [0]

    def __missing__(self, word: bytes) -> int:
        if len(self.best) > self.max_nodes:
            self.begin()
        text = WORD_START + word.decode(errors="replace")
        path, node = [0], 0
        for end in range(1, len(text) + 1):
            step = node << 21 | ord(text[end - 1])
            node = self.child.get(step, 0)
            if not node:
                node = self.child[step] = self.extend(text, end, path)
            path.append(node)
        self[word] = self.count[node]
        return self.count[node]

    def extend(self, text: str, end: int, path: list[int]) -> int:
        """Add the node of ``text[:end]``; ``path`` holds the nodes of the shorter prefixes."""
        before = path[end - 1]
        best = self.best[before] + self.unknown
        count = self.count[before] + len(text[end - 1].encode())
        for length in (*self.lengths.get(text[max(0, end - 3) : end], ()), 2, 1):
            if length > end:
                continue
            score = self.scores.get(text[end - length : end])
            if score is not None and self.best[path[end - length]] + score > best:
                best = self.best[path[end - length]] + score
                count = self.count[path[end - length]] + 1
        self.best.append(best)
        self.count.append(count)
        return len(self.best) - 1


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words`` and ``n_tokens``; null and empty texts have none."""

    def count(batches):
        counts = WordCounts(piece_scores(model_file))
        for rows in batches:
            words = [(t.as_py() or "").encode().split() for t in rows.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64()),
                ],
                names=[key, "n_words", "n_tokens"],
            )

    return docs.select(key, text).mapInArrow(count, f"{key} {dict(docs.dtypes)[key]}, n_words long, n_tokens long")


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    return count_tokens(
        corpus_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
