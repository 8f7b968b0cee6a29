"""Licence scan: passages compared with licence templates by their shared word bigrams.

Similarity is the Dice coefficient of the two sets of word bigrams.  A passage
can reach a threshold t only if it has at least t / (2 - t) of a template's
bigrams, so most texts are never compared with most templates.
Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.license_templates import TEMPLATES
from docweave.llm.tables import corpus_table

MIN_DICE = 0.8
FULL = 500  # bigrams of a long licence
HEAD = 20
COMMON = {"under", "this", "that", "with", "from", "the", "and", "for", "any", "can", "of", "to", "in", "is", "by", "be", "or", "as", "a", "v"}
WORD, GAP = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]"


def template_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def template_bigrams(text: str) -> list[str]:
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(bodies: list[list[str]], share: float) -> list[str]:
    """Words without which a text cannot have ``share`` of any template's bigrams; long words first, as they are rarer."""
    chosen: list[str] = []
    for body in bodies:
        left = [pair for pair in map(str.split, body) if not {*pair} & {*chosen}]
        for word in sorted({w for pair in left for w in pair}, key=lambda w: (w in COMMON, -len(w), w)):
            if len(left) < len(body) * share - 1e-9:
                break
            chosen.append(word)
            left = [pair for pair in left if word not in pair]
    return chosen


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def constant(values: list[str]) -> Column:
    return F.split(F.lit("\n".join(values)), "\n")


def once(value: Column) -> Column:
    """``value`` as a column that is computed once per row, however many later expressions use it."""
    return F.explode(F.array(value))


def with_(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", templates=TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """(``key``, ``license``, ``dice``, ``passage``) for each passage close enough to a template.

    Compared are lines, sentences, blocks between blank lines, and windows of each template's
    length.  Windows start with lines and sentences and wherever a word pair of the text falls on
    one of the template's first pairs; so a notice is found among other words, wrapped or not.
    Case and punctuation don't count.  Of passages that overlap, the one that shares the most
    with its template is reported; of several templates the most similar is named, then
    the last by licence id.  Null and empty texts have no passages, repeated rows
    are reported each, and other columns are not read.
    """
    share, factor = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    known = [template_bigrams(body) for _, body in templates]
    short = constant(sorted({b for found in known if len(found) < FULL for b in found}))

    # Every text with a notice has one of these words or is as long as a full licence; the others need no splitting into words.
    telling = telling_words([body for body in known if len(body) < FULL], share)
    patterns = [F.col("lower").contains(w) if len(w) > 3 else F.col("lower").rlike(rf"(?<![\p{{L}}\p{{N}}]){w}(?![\p{{L}}\p{{N}}])") for w in telling]
    # A word is in two bigrams, so that these have at least half their characters in the text.
    lengths = [sum(sorted(map(len, body))[: int(len(body) * share)]) // 2 for body in known if len(body) >= FULL]
    possible = reduce(Column.__or__, [*patterns, *[F.length("lower") >= min(lengths)] * bool(lengths)])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    likely = source.where("text is not null").select("*", once(F.lower("text")).alias("lower")).where(possible)
    words = F.split(F.trim(F.regexp_replace("lower", f"{GAP}+", " ")), " ")
    pairs = likely.select("key", "text", once(bigrams(words)).alias("pairs"))
    pairs = pairs.select("*", once(F.array_intersect("pairs", short)).alias("common"))

    def near(number: int) -> Column:
        """The template's number if the text has enough of its bigrams."""
        least = len(known[number]) * share - 1e-9
        held = F.col("common" if len(known[number]) < FULL else "pairs")
        enough = F.when(F.size(held) >= least, F.size(F.array_intersect(held, constant(known[number]))) >= least)
        return F.when(enough, F.lit(number + 1))

    found = pairs.select("key", "text", once(F.array_compact(F.array(*map(near, range(len(known)))))).alias("near")).where(F.size("near") > 0)

    # From here on only texts with a likely notice.  A token is a word with what follows it.
    tokens = found.select("key", "near", once(F.regexp_extract_all("text", F.lit(f"{WORD}{GAP}*"), F.lit(0))).alias("tokens"))
    tokens = tokens.select("*", once(bigrams(F.transform("tokens", lambda t: F.lower(F.regexp_replace(t, f"{GAP}+", ""))))).alias("pairs"))
    size = F.size("tokens")

    def pieces(rank: int, end: str) -> Column:
        """The stretches of tokens up to each token that matches ``end``: rank, first token, last token."""
        ends = F.array_compact(F.transform("tokens", lambda t, i: F.when(t.rlike(end) | (i == size - 1), i + 1)))
        return with_(ends, lambda e: F.transform(e, lambda last, i: F.struct(
            F.lit(rank).alias("rank"), F.when(i == 0, 1).otherwise(F.get(e, i - 1) + 1).alias("first"), last.alias("last"))))

    whole = F.concat(pieces(0, r"\n"), pieces(1, r"\n\s*\n"), pieces(2, r"[.!?:;]\s|\n\s*\n"))
    tokens = tokens.select("*", once(whole).alias("whole"))

    words_of = F.array(*[F.lit(len(template_words(body))) for _, body in templates])
    every = F.array(*map(constant, known))
    names = F.array(*[F.lit(name) for name, _ in templates])
    heads = F.array(*[constant([f"{a} {b}" for a, b in zip(w, w[1:HEAD + 1])]) for w in (template_words(body) for _, body in templates)])

    def windows(number: Column) -> Column:
        head, length = F.element_at(heads, number), F.element_at(words_of, number)
        hits = F.transform("pairs", lambda p, i: i + 2 - F.array_position(head, p).cast("int"))
        hits = F.zip_with(hits, "pairs", lambda start, p: F.when(F.array_contains(head, p), F.greatest(start, F.lit(1))))
        starts = F.array_distinct(F.concat(F.array_compact(hits), F.transform("whole", lambda w: w["first"])))
        return F.transform(starts, lambda s: F.struct(F.lit(3).alias("rank"), s.alias("first"), F.least(s + length - 1, size).alias("last")))

    def compared(passage: Column) -> Column:
        """The passage with its most similar template; null if none is similar enough."""

        def dice(own: Column, number: Column) -> Column:
            body = F.element_at(every, number)
            shared = F.size(F.array_intersect(own, body))
            value = with_(shared, lambda s: F.struct((2.0 * s / (F.size(own) + F.size(body))).alias("dice"), F.element_at(names, number).alias("license"), s.alias("shared")))
            return F.when(F.size(own).between(F.size(body) / factor - 1e-9, F.size(body) * factor + 1e-9), value)

        own = F.array_distinct(F.slice("pairs", passage["first"], passage["last"] - passage["first"]))
        best = with_(own, lambda o: F.array_max(F.transform("near", lambda n: dice(o, n))))
        return with_(best, lambda b: F.when(b["dice"] >= min_dice, F.struct(
            (-b["shared"]).alias("order"), passage["rank"].alias("rank"), (-b["dice"]).alias("unlike"),
            passage["first"].alias("first"), passage["last"].alias("last"), b["license"].alias("license"))))

    passages = F.concat("whole", F.flatten(F.transform("near", windows)))
    similar = tokens.select("key", "tokens", once(F.array_sort(F.array_compact(F.transform(passages, compared)))).alias("similar"))
    apart = F.aggregate("similar", F.slice("similar", 1, 0), lambda kept, s: F.when(
        F.exists(kept, lambda k: (k["first"] <= s["last"]) & (s["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(s))))
    notices = similar.select("key", "tokens", F.explode(apart).alias("n"))
    passage = F.array_join(F.slice("tokens", F.col("n.first"), F.col("n.last") - F.col("n.first") + 1), "")
    return notices.select(F.col("key").alias(key), "n.license", (-F.col("n.unlike")).alias("dice"), F.regexp_replace(passage, r"\s+$", "").alias("passage"))


def licenses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(corpus_table(spark, sf_dir, "documents"))
