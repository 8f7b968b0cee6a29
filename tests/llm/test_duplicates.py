"""Line dedup, near-duplicates by fingerprint, components and benchmark passages."""

import random

import numpy as np
import pytest
import xxhash

from docweave.llm import decontaminate, simhash
from docweave.llm.components import components
from docweave.llm.decontaminate import drop_leaked_documents, find_leaks
from docweave.llm.lines import remove_spread_lines
from tests.llm.rows import ODD, documents, sentence


def reachable(nodes, links):
    """Least reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_equal_a_plain_search(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 500)] + [(rng.randrange(900, 990), rng.randrange(900, 990)) for _ in range(60)]
    df = spark.createDataFrame([*links, (None, 4)], "node long, other long")
    got = {r.node: r.component for r in components(df).collect()}
    assert got == reachable({n for link in links for n in link}, links)
    assert components(df.limit(0)).count() == 0


def test_fingerprint_follows_its_definition():
    for text in ("One two", "A b\tc d É", "w " * 9 + "end", "x"):
        words = [w for w in text.replace("\t", " ").split(" ") if w]
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_links_connect_all_pairs_within_three_bits(spark):
    rng = random.Random(2)
    points = {0}
    for _ in range(12):  # dense groups, chains and single points
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 60])):
            points.add(at)
            for _ in range(rng.choice([1, 2, 3, 4])):
                at ^= 1 << rng.randrange(64)
    points = sorted(points)
    rng.shuffle(points)
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    true = [(i, j) for i in range(len(points)) for j in range(i) if (points[i] ^ points[j]).bit_count() <= 3]
    expected = reachable(range(len(points)), true)
    for block in (20_000, 10):  # the small block splits large anchors
        links = [(r.node, r.other) for r in simhash.near_links(df, 3, block).collect()]
        assert set(map(frozenset, links)) <= set(map(frozenset, true))
        assert reachable(range(len(points)), links) == expected


def test_groups_of_copies_and_odd_rows(spark):
    rng = random.Random(3)
    text = sentence(rng, 400)
    texts = [*ODD, text, text, text.replace(" ", "\n"), sentence(rng, 400)]
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    n = len(ODD)
    assert got[n] == got[n + 1] == got[n + 2] == n and got[n + 3] == n + 3 and got[0] == got[1] == got[2] == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in got.items() if i == c}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [4_000_000, 0])  # in place, and by a join
def test_lines_on_many_sites_leave(spark, most):
    rng = random.Random(4)
    frame, near, copy = "Share this page", "Nine sites hold this", "\n".join(sentence(rng, 9) for _ in range(8))
    texts, sites = [], []
    for i in range(30):
        body = "\n".join(sentence(rng, 12) for _ in range(3))
        texts.append(f" {frame.upper()} \n{body}\n{near if i < 27 else ''}\n{body.splitlines()[0]}")
        sites.append(f"s{i}" if i % 3 else f"s{i % 9}")
    near_sites = {s for s, t in zip(sites, texts) if near in t}
    texts += [copy] * 12 + ODD
    sites += [f"c{i}" for i in range(12)] + [None] * len(ODD)
    docs = documents(spark, texts, sites)
    got = {r.doc_id: r.text for r in remove_spread_lines(docs, min_sites=len(near_sites) + 1, most=most).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spread = i < 30 and len(set(sites[:30])) > len(near_sites)
        expected = "\n".join(x for x in text.split("\n") if x.strip() != frame.upper()) if spread else text
        assert got[i] == expected, i
    again = {r.doc_id: r.text for r in remove_spread_lines(docs, min_sites=len(near_sites), most=most).collect()}
    assert not any(near in (t or "") for t in again.values())
    assert again[30] == copy  # a copied document is no boilerplate
    assert remove_spread_lines(docs.limit(0), most=most).count() == 0


@pytest.mark.parametrize("most", [4_000_000, 0])
def test_removed_lines_are_counted_where_none_is_left(spark, most):
    rng = random.Random(8)
    frame = [sentence(rng, 12) for _ in range(9)]
    # Each text has two of the frame's lines and nothing else, in an order that no other text has.
    pairs = [(a, b) for a in range(9) for b in range(9) if a != b][:40]
    texts = [f"{frame[a]}\n{frame[b]}" if i % 2 else f"{frame[a]}\n{sentence(rng, 40)}\n{frame[b]}" for i, (a, b) in enumerate(pairs)]
    got = {r.doc_id: (r.text, r.gone) for r in remove_spread_lines(documents(spark, texts), min_sites=3, removed="gone", most=most).collect()}
    assert all(got[i][1] == 2 for i in range(40)) and all(got[i][0] == "" for i in range(1, 40, 2))


@pytest.mark.parametrize("most", [4_000_000, 0])
def test_short_pages_lose_their_frame_and_copies_stay(spark, most):
    rng = random.Random(6)
    top, foot = sentence(rng, 12), sentence(rng, 12)
    pages = [f"{top}\n{sentence(rng, 3)}\n{foot}" for _ in range(12)]
    article = [sentence(rng, 12) for _ in range(10)]
    copies = ["\n".join([*article[:i], sentence(rng, 12), *article[i + 1 :]]) if i < 10 else "\n".join(article) for i in range(14)]
    docs = documents(spark, pages + copies)
    got = {r.doc_id: r.text for r in remove_spread_lines(docs, most=most).collect()}
    assert [got[i] for i in range(12)] == [p.split("\n")[1] for p in pages]
    assert [got[12 + i] for i in range(14)] == copies


def test_benchmark_passages_are_found_with_edits(spark):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (8, 20, 60, 60)]
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, "short one")], "item_id long, text string")
    edited = items[2].split()
    edited[30] = "other"
    texts = [
        *ODD,
        f"{sentence(rng, 50)}. {items[0].upper()}!",
        items[1].replace(" ", ",\n"),
        f"{sentence(rng, 3000)} {' '.join(edited)} {sentence(rng, 10)}",
        f"{items[3]} {items[0]}",
        " ".join(sorted(items[3].split())),  # the same words, but not the passage
        f"{sentence(rng, 100)} short one {items[3][:60]}",
    ]
    docs, n = documents(spark, texts), len(ODD)
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()}
    assert got == {(n, 0), (n + 1, 1), (n + 2, 2), (n + 3, 3), (n + 3, 0)}
    clean = drop_leaked_documents(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in got}
    assert find_leaks(docs, table.limit(0)).count() == 0 and drop_leaked_documents(docs.limit(0), table).count() == 0


def test_frequent_grams_are_counted_like_rare_ones(monkeypatch):
    rng = random.Random(9)
    words = " ".join(rng.choices(["aa", "bb", "cc dd"], k=900))
    items = ["ab" * 40, "1234567890 " * 12, words[100:300].strip(), "0 " * 50]
    texts = ["x " + "ab" * 300, "1234567890 " * 50 + "zz" * 30 + "1234567890 " * 30, words, "0 " * 333]
    block = decontaminate.BenchmarkBlock([0, 1, 2, 3], [decontaminate.plain(x) for x in items])
    found = []
    for pairs in (10**12, 30, 0):  # every pair listed, some, and none
        monkeypatch.setattr(decontaminate, "PAIRS", pairs)
        found.append([sorted(block.candidates(decontaminate.plain(t))) for t in texts])
    assert found[0] == found[1] == found[2] and all(found[0])


def test_short_benchmark_items_must_fill_lines_or_sentences(spark):
    items = ["日本の首都はどこですか？", "Who wrote Emma? Name her.", "Is 3.5 odd?", "...", "Is 3.5 odd?"]
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts = [
        *ODD,
        "次の問い。日本の首都はどこですか？東京です。",
        "Quiz:\nwho wrote Emma?\nName her!\nAnswer",
        'They ask: no. "Is 3.5 odd?" It is not.',
        "I know who wrote Emma. Name her dog. She said is 3.5 odd? 彼は日本の首都はどこですかと聞いた。",
    ]
    docs, n = documents(spark, texts), len(ODD)
    got = sorted((r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, table).collect())
    assert got == [(n, 0, 0), (n + 1, 1, 0), (n + 2, 2, 0), (n + 2, 4, 0)]
    assert {r.doc_id for r in drop_leaked_documents(docs, table).collect()} == {*range(n), n + 3}
