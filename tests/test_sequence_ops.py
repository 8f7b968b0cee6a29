"""Bucketed sequence operators equal their plain per-key definitions (small buckets force stitching)."""

import random

from docweave.functions.arrays import retraction_counts
from docweave.operators.sequence import with_previous, with_rank, with_running_max_before


def make_rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        k, o = rnd.choice(["a", "b", "c"]), rnd.randrange(0, 400)
        if (k, o) in used:
            continue
        used.add((k, o))
        rows.append((k, o, rnd.randrange(-50, 50), rnd.choice([1, -1])))
    return rows


def test_previous_next_max_rank(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "k string, o long, v int, s int")
    by_key = {}
    for k, o, v, s in sorted(rows):
        by_key.setdefault(k, []).append((o, v, s))
    prev, nxt, best, rank = {}, {}, {}, {}
    for k, seq in by_key.items():
        top = None
        for i, (o, v, s) in enumerate(seq):
            prev[(k, o)] = seq[i - 1][1] if i else None
            nxt[(k, o)] = seq[i + 1][1] if i + 1 < len(seq) else None
            best[(k, o)] = top
            top = v if top is None else max(top, v)
            rank[(k, o)] = i + 1
    from pyspark.sql import functions as F

    out = with_previous(df, ["k"], "o", F.col("v"), "p", bucket_size=16)
    out = with_previous(out, ["k"], "o", F.col("v"), "n", bucket_size=16, following=True)
    out = with_running_max_before(out, ["k"], "o", "v", "m", bucket_size=16)
    out = with_rank(out, ["k"], "o", "r", bucket_size=16)
    for r in out.collect():
        key = (r.k, r.o)
        assert (r.p, r.n, r.m, r.r) == (prev[key], nxt[key], best[key], rank[key]), key


def test_clamped_counts_match_walk(spark):
    rows = make_rows(seed=11)
    df = spark.createDataFrame(rows, "k string, o long, v int, s int").withColumnRenamed("k", "g")
    expect = {}
    for g, o, v, s in sorted(rows):
        expect[g] = max(0, expect.get(g, 0) + s)
    got = {r.v: r["count"] for r in
           retraction_counts(df.selectExpr("'x' as key", "g as v", "o", "s"), ["key"], "v", "o", "s",
                             bucket_size=8).collect()}
    assert got == expect
