"""Quality rules, token counts, encoding and language identification."""

import base64
import os
import random
from itertools import product

import pytest

from docweave.llm.encoding import ChunkEncoder, encode_documents
from docweave.llm.language import identify, train
from docweave.llm.quality import keep_good_documents, rate_documents
from docweave.llm.token_counts import WordCounts, count_tokens
from tests.llm.rows import ODD, documents, sentence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_measures_equal_their_definition(spark):
    rng = random.Random(1)
    phrase = sentence(rng, 7)
    texts = [*ODD, sentence(rng, 200), f"{phrase} x {phrase}\nb #|\nb #|\n\n\n", " ".join(phrase for _ in range(9))]
    got = {r.doc_id: r for r in rate_documents(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        plain = text or ""
        for c in "\t\n\x0b\x0c\r":
            plain = plain.replace(c, " ")
        words = [w for w in plain.split(" ") if w]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        many = {r for r in set(runs) if runs.count(r) > 1} if len(runs) < 3000 else set(runs)
        covered = {k + j for k, r in enumerate(runs) if r in many for j in range(5)}
        lines = (text or "").split("\n")
        dup = sum(bool(x.split()) and x in lines[:k] for k, x in enumerate(lines))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), dup)
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert got[len(ODD)].kept


def test_noise_and_repetition_leave_and_columns_stay(spark):
    rng = random.Random(2)
    good = [sentence(rng, n) for n in (40, 400, 4000)]
    # Made-up junk: one long line of random characters, and one word list over and over.
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(20)) for _ in range(400))
    docs = documents(spark, [*good, "lorem ipsum " * 500, noise])
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {0, 1, 2} <= {r.doc_id for r in kept.collect()} and 3 not in {r.doc_id for r in kept.collect()}
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_encoded_data_leaves_and_chinese_stays(spark):
    rng = random.Random(5)

    def encoded(size):  # made up: random bytes in base64, in lines of 76 characters
        return base64.encodebytes(rng.randbytes(size * 3 // 4)).decode()

    chinese = (
        "春天来了,公园里的花都开了。早上,很多老人在湖边散步,孩子们在草地上放风筝。我和妹妹坐在长椅上,一边吃面包,一"
        "边看鸭子在水里游来游去。中午的时候,太阳很大,我们就到附近的小饭馆吃面条。老板是四川人,他做的菜很辣,可是味道"
        "非常好。吃完饭以后,我们去书店买了两本小说和一张地图。妹妹喜欢历史,她常常问我古代的人怎么生活、怎么旅行。我告"
        "诉她,那时候没有火车,也没有飞机,人们只能骑马或者坐船。晚上回到家,妈妈已经准备好了晚饭,爸爸在客厅里看新闻。"
        "外面开始下雨,雨点打在窗户上,声音很轻。我打开新买的书,读了几页就睡着了。第二天早上,天气变冷了,我穿上厚外套"
        "去上班。地铁里人很多,大家都低头看手机。公司最近接到一个重要的项目,经理希望我们在月底以前完成设计,所以每个人"
        "都很忙。虽然工作辛苦,但是同事之间互相帮助,气氛一直不错。下班后,我给朋友打了电话,约好周末一起去爬山。"
    )
    junk = [encoded(n) for n in (800, 950, 1_500, 2_704, 2_950, 20_000)]
    junk.append(f"{sentence(rng, 370)}\n{encoded(7_200)}{sentence(rng, 370)}")
    spaced = chinese.replace("。", "。 ").replace(",", ", ")  # white space, as the rules count words
    docs = documents(spark, [*junk, spaced, spaced[:200], sentence(rng, 2_000) + encoded(2_000)])
    assert [r.doc_id for r in keep_good_documents(docs).sort("doc_id").collect()] == [7, 8, 9]


def test_word_counts_equal_the_best_of_all_segmentations():
    rng = random.Random(3)
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))): -rng.random() * 9 for _ in range(25)}
    pieces |= {"a": -8.0, "▁": -5.5}
    counts = WordCounts(pieces, max_nodes=40)
    for word in ("".join(p) for n in (1, 3, 6) for p in product("abé", repeat=n)):
        text, best = "▁" + word, []
        for cuts in product((0, 1), repeat=len(text) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in pieces or len(p) == 1 for p in parts):
                score = sum(pieces.get(p, counts.unknown) for p in parts)
                best.append((score, sum(1 if p in pieces else len(p.encode()) for p in parts)))
        assert counts[word.encode()] == max(best)[1], word


def test_token_counts_of_odd_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in count_tokens(documents(spark, [*ODD, "one one"]), model).collect()}
    assert [got[i].n_tokens for i in range(3)] == [0, 0, 0]
    assert got[len(ODD)].n_tokens == 2 * got[3].n_tokens > 0


@pytest.mark.parametrize("bits", [1, 3, 9])
def test_encoding_equals_the_library_whatever_the_chunks(bits):
    encoder, rng = ChunkEncoder(TOKENIZER, bits), random.Random(4)
    texts = [*ODD, "It's I'LL <|endoftext|>x <|ENDOFTEXT|> é É", sentence(rng, 300), "\x85\xa0a b\x1cc ΑΣ ΑΣ Σ"]
    texts += [" ".join(rng.choices(texts[-2].split() + ["\n", "!?", "Ö"], k=200)) for _ in range(20)]
    import pyarrow as pa

    ids, decoded = encoder.encode_all(pa.array(texts))
    for text, i, d in zip(texts, ids.to_pylist(), decoded.to_pylist()):
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert i == expected
        assert d == encoder.tokenizer.decode(expected, skip_special_tokens=False)


def test_encoded_rows_keep_their_columns(spark):
    docs = documents(spark, ODD)
    encoded = encode_documents(docs, TOKENIZER)
    assert encoded.columns == [*docs.columns, "ids", "decoded"]
    assert encoded.count() == len(ODD) and encode_documents(docs.limit(0), TOKENIZER).count() == 0


def test_language_on_held_out_rows(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").where("text is not null and lang is not null").collect()
    model = train([(r.text, r.lang) for r in rows if r.doc_id % 2])
    other = [r for r in rows if not r.doc_id % 2]
    assert sum(model.predict(r.text)[0] == r.lang for r in other) >= 0.97 * len(other)
    got = {r.doc_id: r for r in identify(documents(spark, [*ODD, "12 %"]), model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, len(ODD))] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
