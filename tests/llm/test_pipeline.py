"""The corpus pipeline: each stage's decisions take effect, and good documents reach the end."""

import os
import random

import corpus_pipeline
from tests.llm.rows import ODD, documents, sentence


def write_corpus(spark, folder, docs, items):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    items = spark.createDataFrame([(i, t, None) for i, t in enumerate(items)], "item_id long, text string, source string")
    items.write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(11)
    good = [sentence(rng, 150 + 10 * i) for i in range(14)] + [sentence(rng, 3000)]
    menu = "Home | About us | Contact"  # made up: the same line on every site
    question = sentence(rng, 30)
    leaked = f"{sentence(rng, 100)} {question} {sentence(rng, 100)}"
    texts = [*(f"{menu}\n{t}" for t in good), good[3], good[-1] + " end", leaked, *ODD]
    docs = documents(spark, texts)
    found = corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), docs, [question, "short", None])).collect()
    assert {r.doc_id for r in found} == set(range(len(good)))
    assert {r.text for r in found} == set(good)
    assert all(r.n_chars == len(r.text) and len(r.ids) > 100 and r.decoded for r in found)


def test_empty_and_null_tables(spark, tmp_path):
    empty = documents(spark, ["x"]).limit(0)
    assert corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path / "a"), empty, [])).count() == 0
    text = sentence(random.Random(12), 60)
    # Nulls in every column but the text, and one row twice.
    rows = [(None, text, None, None, None, None, None), (7, text, None, None, None, None, None)]
    docs = spark.createDataFrame([*rows, rows[1]], empty.schema)
    found = corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path / "b"), docs, [])).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 7, 7]
