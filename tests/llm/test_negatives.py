"""Hard negatives against a ranking of all rows, with blocks of every size."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm import negatives
from docweave.llm.strassen import multiply

SCHEMA = "vec_id long, label int, embedding array<float>, id string, v int"


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for m, k, n in ((1, 1, 1), (5, 7, 3), (33, 64, 100), (70, 65, 99), (0, 8, 5), (129, 3, 64)):
        a, b = rng.integers(-(2**26), 2**26, (m, k)), rng.integers(-(2**26), 2**26, (k, n))
        for leaf in (1, 4, 32):
            assert (multiply(a, b, leaf) == a @ b).all()


def expected(rows, positives=5, size=10):
    usable = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            found = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(found, usable.get(i, found))
    out = set()
    for a, (label, vector) in usable.items():
        if a % 5:
            continue
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in usable.items()}
        ranked = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][0] == label and i != a][:positives]:
            near = [i for i in ranked if usable[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(near[:size], 1)}
    return out


@pytest.mark.parametrize("anchors, candidates", [(2_048, 16_384), (7, 60)])
def test_negatives_equal_a_ranking_of_all_rows(spark, monkeypatch, anchors, candidates):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    monkeypatch.setattr(negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(negatives, "CANDIDATE_TILE", 50)
    rng = random.Random(2)
    # Few values, so that many scores tie; half of the rows share one label, a tenth one vector.
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3]), [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(8)], "x", 1) for i in range(300)]
    rows = [(*r[:2], [0.5] * 8, "x", 1) if r[0] % 10 == 0 else r for r in rows]
    odd = [(300, None, [0.5] * 8), (305, 1, None), (310, 1, [0.5, None]), (315, 1, [math.nan]), (320, 1, [math.inf]), (325, 2, []),
           (330, 2, [0.5, 0.5]), (None, 1, [0.5] * 8), (5, 2, [0.25] * 8), (10, 0, [0.5] * 8)]
    rows += [(*r, "x", 1) for r in odd]
    got = [tuple(r) for r in negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows) and len(got) > 1000


def test_tables_without_pairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_hard_negatives(empty, F.col("id") % 5 == 0).count() == 0
    one = spark.createDataFrame([(0, 1, [0.5], "x", 1)], SCHEMA)
    assert negatives.mine_hard_negatives(one, F.col("id") % 5 == 0).count() == 0
