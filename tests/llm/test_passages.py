"""Suffix arrays against sorting, and repeated passages against a count of all strings."""

import random
from collections import Counter
from itertools import permutations

import numpy as np

from docweave.llm.passages import remove_repeats, repeated_starts
from docweave.llm.suffixes import common_prefixes, suffix_array
from tests.llm.rows import ODD, documents, sentence


def shared(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(1500):
        text = bytes(rng.choices(b"abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(1, 40)))
        text = (text[:5] * 20)[: len(text) + 9] if rng.random() < 0.3 else text
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, limit=rng.choice([5, 1_000_000]))  # the low limit sends queues to disk
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        lengths = [0] + [shared(text[a:], text[b:]) for a, b in zip(expected, expected[1:])]
        assert common_prefixes(data, order, 1_000).tolist() == lengths


def test_near_copies_are_found_in_every_order():
    text = sentence(random.Random(3), 200).encode()[:640]
    versions = [text[:at] + b"#" + text[at + 1 :] for at in (60, 600)] + [text]
    strings = Counter(v[i : i + 400] for v in versions for i in range(len(v) - 399))
    for fragments in permutations(versions):
        for fragment, found in zip(fragments, repeated_starts(list(fragments), np.ones(3, np.int64))):
            starts = [i for a, b in found for i in range(a, b)]
            assert starts == [i for i in range(len(fragment) - 399) if strings[fragment[i : i + 400]] > 1]


def expected_result(texts, length=400):
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if strings[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield kept, len(d), len(d) - len(kept), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b"")


def test_repeats_equal_a_count_of_all_strings(spark):
    rng = random.Random(2)
    passage, page = sentence(rng, 120), sentence(rng, 400)
    texts = [t if len(t or "") < 4_000 else t[:3_000] for t in ODD]
    texts += [f"{sentence(rng, 30)} {passage[a:b]} {sentence(rng, 30)}" for a, b in [(0, 500), (99, 499), (100, 499), (50, 600)]]
    texts += [page, page, page[:900] + "#" + page[900:], page[5:404] + page[:300], f"{passage}{passage}", "é" * 250 + "x"]
    docs = documents(spark, texts)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()}
    for i, row in enumerate(expected_result(texts)):
        assert got[i] == row, (i, got[i][1:], row[1:])
    twice = remove_repeats(docs.unionByName(docs)).collect()
    assert len(twice) == 2 * len(texts) and all(r.n_removed == r.n_bytes for r in twice if r.n_bytes >= 400)
    assert remove_repeats(docs.limit(0)).count() == 0
