"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of the vectors of its hashed byte trigrams and four-grams,
taken inside words and over their edges.  Vectors and classifier are trained
together by stochastic gradient descent.  As the classifier is linear, each
bucket's class scores are computed once after training, and a prediction is a
mean over one small table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.tables import chosen_rows, corpus_table, map_batches

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
TRAINING_ROWS = 2_000  # the bound on labelled rows that reach the trainer
CALIBRATION_SHARE = 0.25
TARGET_PRECISION = 0.99
PIECE = 1 << 20  # bytes hashed at a time
UNKNOWN = "und"

# Lower case for A-Z; every other ASCII character that is not a letter becomes a space.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def subwords(text: str):
    """Buckets of the text's subwords, in arrays of bounded length."""
    data = np.frombuffer(b" " + text.encode().translate(LETTERS) + b" ", np.uint8)
    for start in range(0, max(1, len(data) - 2), PIECE):
        b = data[start : start + PIECE + 3].astype(np.uint32)
        three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        inside = b[1:-1] != 32
        four = (three[:-1] | b[3:] << 24)[inside[:-1] & inside[1:]]
        for grams in (three[inside], four):
            yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """Class scores by bucket, and a temperature and threshold fitted on rows kept from training."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for grams in subwords(text):
            total += self.scores[grams].sum(0, dtype=np.float64)
            n += len(grams)
        return total / max(n, 1) + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        e = np.exp((logits - logits.max(-1, keepdims=True)) / self.temperature)
        return e / e.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the score clears the threshold.

        A null text and one without a letter are ``und`` with score 0.
        """
        if text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        p = self.probabilities(self.logits(text))
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.threshold)


def train(rows: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit the model on (text, language) rows; the last quarter of them calibrates it."""
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1))
    languages = sorted({lang for _, lang in rows})
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    held = int(len(rows) * CALIBRATION_SHARE)
    fitted, kept = rows[: len(rows) - held], rows[len(rows) - held :]
    bags = []
    for text, lang in fitted:
        grams, counts = np.unique(np.concatenate(list(subwords(text))), return_counts=True)
        if len(grams):
            bags.append((grams, counts / counts.sum(), languages.index(lang)))
    steps = EPOCHS * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        grams, shares, lang = bags[order[step % len(bags)]]
        mean = shares @ vectors[grams]
        logits = mean @ weights + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[lang] -= 1
        rate = RATE * (1 - step / steps)
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        # scaled by the bag's size, so that long texts move their many vectors as far as short ones
        vectors[grams] -= rate * np.outer(shares * len(grams), back)
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), bias)
    calibrate(model, kept or fitted)
    return model


def calibrate(model: LanguageModel, rows: list[tuple[str, str]]) -> None:
    """Choose the temperature of least log loss, then the lowest threshold of the wanted precision."""
    logits = np.array([model.logits(text) for text, _ in rows])
    truth = np.array([model.languages.index(lang) for _, lang in rows])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    p = model.probabilities(logits)
    order = np.argsort(-p.max(1), kind="stable")
    right = (p.argmax(1) == truth)[order]
    precise = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= TARGET_PRECISION)
    model.threshold = float(p.max(1)[order[precise[-1]]]) if len(precise) else 1.0


def training_rows(labelled: DataFrame, key: str, text: str, lang: str, limit: int = TRAINING_ROWS):
    """At most ``limit`` labelled rows, chosen by a hash of their key: the same ones in every run."""
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    return [(r[text], r[lang]) for r in chosen_rows(labelled.select(key, text, lang), key, limit)]


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``lang_pred``, ``score`` and ``accepted``.

    Only the text is read.  Repeated rows are predicted each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, fixed by BUCKET_BITS

    def predict(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = list(zip(*(shared.value.predict(t.as_py()) for t in rows.column(1)))) or [[], [], []]
        types = (pa.string(), pa.float64(), pa.bool_())
        return pa.RecordBatch.from_arrays(
            [rows.column(0), *map(pa.array, found, types)], names=[key, "lang_pred", "score", "accepted"]
        )

    schema = f"{key} {dict(docs.dtypes)[key]}, lang_pred string, score double, accepted boolean"
    return map_batches(docs.select(key, text), predict, schema)


def held_out(key: str):
    """True for the quarter of the keys that are kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter."""
    docs = corpus_table(spark, sf_dir, "documents")
    model = train(training_rows(docs.where(~held_out("doc_id")), "doc_id", "text", "lang"))
    return identify(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted"
    )
