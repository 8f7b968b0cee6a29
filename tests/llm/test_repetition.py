"""Periodic runs against a search of all periods; fingerprints against sums over paragraphs."""

import random

from pyspark.sql import functions as F

from docweave.llm.fingerprints import add, as_text, fingerprints, likeness, subtract
from docweave.llm.periodic import WORD, find_runs, periodic_runs
from tests.llm.rows import ODD, documents, sentence


def all_runs(words):
    """(start, length, period) of every run, found by trying every period at every word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start : start + length]
            if length >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(3000):
        words = rng.choices("abcde"[: rng.choice([1, 2, 3, 5])], k=rng.randrange(60))
        if words and rng.random() < 0.6:  # let the end repeat itself
            a = rng.randrange(len(words))
            p = 1 + rng.randrange(1 + (len(words) - a) // 3)
            words[a:] = [words[a + i % p] for i in range(len(words) - a)]
        assert periodic_runs(words) == all_runs(words), words


def test_runs_of_odd_texts(spark):
    rng = random.Random(4)
    phrase = sentence(rng, 700)
    texts = [*ODD, "a a a a a", "a a a a a a", "x a b a b a b a b y", " ".join([phrase] * 5), "x a b a b a b a b y"]
    docs = documents(spark, texts).withColumn("runs", F.lit(1)).withColumn("stretch", F.lit("kept"))
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(got) == len(texts) and got[0].stretch == "kept"
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        if len(words) < 1000:
            assert [tuple(r) for r in got[i].runs] == all_runs(words)
    assert [tuple(r) for r in got[ODD.index("same words here " * 4_000)].runs] == [(0, 12_000, 3)]
    last = len(ODD)
    assert [got[last + k].collapsed for k in range(3)] == ["a a a a a", "a", "x a b y"]
    assert got[last + 3].collapsed == phrase and got[last + 4][-2:] == got[last + 2][-2:]
    assert got[0].collapsed == "" and got[0].runs == []
    assert find_runs(docs.limit(0)).count() == 0


def prints(spark, texts, **kw):
    return {r.doc_id: r.fingerprint for r in fingerprints(documents(spark, texts), ["doc_id"], **kw).collect()}


def test_fingerprints_ignore_the_order_of_paragraphs(spark):
    rng = random.Random(5)
    lines = [sentence(rng, rng.randint(1, 40)) for _ in range(30)]
    mixed = rng.sample(lines, len(lines))
    got = prints(spark, ["\n".join(lines), "\n".join(mixed), "\n".join(lines[1:]), "\n".join([*lines, lines[0]]), *ODD, *ODD])
    assert got[0] == got[1] and len({tuple(got[i]) for i in (0, 2, 3)}) == 3
    odd = [tuple(got[4 + i]) for i in range(len(ODD))]
    assert odd == [tuple(got[4 + len(ODD) + i]) for i in range(len(ODD))]  # repeated rows
    assert odd[0] == odd[1] and len(set(odd)) == len(ODD) - 1  # null counts as empty
    assert prints(spark, []) == {}


def test_paragraphs_can_be_put_in_and_taken_out(spark):
    rng = random.Random(6)
    base, extra = (["\n".join(sentence(rng, 12) for _ in range(n)) for _ in range(20)] for n in (8, 3))
    both = fingerprints(documents(spark, [f"{b}\n{e}" for b, e in zip(base, extra)]), ["doc_id"], name="both")
    one = fingerprints(documents(spark, base), ["doc_id"], name="base")
    other = fingerprints(documents(spark, extra), ["doc_id"], name="extra")
    df = both.join(one, "doc_id").join(other, "doc_id")
    assert df.where((F.col("both") == add("base", "extra")) & (F.col("base") == subtract("both", "extra"))).count() == 20
    row = df.select(F.length(as_text(F.col("both"))).alias("n"), likeness(F.col("base"), F.col("base")).alias("same")).first()
    assert row.n == 132 * 8 and row.same == 1.0


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(7)
    texts = [[sentence(rng, 10) for _ in range(40)] for _ in range(30)]
    for kept, low, high in ((36, 0.75, 1.0), (20, 0.3, 0.7), (0, 0.0, 0.35)):
        a = fingerprints(documents(spark, ["\n".join(t) for t in texts]), ["doc_id"], name="a")
        b = ["\n".join(t[:kept] + [sentence(rng, 10) for _ in range(40 - kept)]) for t in texts]
        joined = a.join(fingerprints(documents(spark, b), ["doc_id"], name="b"), "doc_id")
        found = [r[0] for r in joined.select(likeness(F.col("a"), F.col("b"))).collect()]
        assert len(found) == 30 and low <= min(found) and max(found) <= high
