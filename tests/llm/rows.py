"""Small document tables, made up for the tests, with the odd rows that every operator must bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, fingerprint string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts, sources=None, ids=None):
    """One row per text, with columns whose names the operators use for themselves."""
    rows = [
        (ids[i] if ids else i, t, "en", sources[i] if sources else f"s{i}", len(t or ""), "x", "y")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "ünï çödé 日本語 🙂", "a" * 50_000, "same words here " * 4_000, "x\x00y ​ z"]
