"""A recurrent labeller that tells article blocks from the frame around them.

A bidirectional LSTM reads a page's blocks in order and classifies each with the
whole page as context.  A block's input is a hashed vector of the elements that
hold it, a hashed vector of its words, and a few ratios.

Pages come without labels.  Training labels follow from the elements that HTML
defines for the purpose (article, main, nav, footer, aside ...).  As many pages
use plain divisions with class names instead, training pages are varied: the
elements are renamed as site templates name them, at times to names that say
nothing, and further frame blocks (menus, notices, forms, comments ...) are added
with text from other pages.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np

from docweave.llm.html_blocks import Block

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 16, 20
EPOCHS, BATCH, RATE, VARIANTS = 8, 32, 0.01, 3
LONGEST = 120  # blocks of a training page that are read at once

# Names that site templates commonly give to the parts of a page.
CONTENT = "article;main;div content;div article body;div post;div entry content;div story;div main text;section post body;div page content".split(";")
FRAME = {
    "menu": "nav;div menu;ul navigation;div navbar;div breadcrumbs;div topbar;div nav links".split(";"),
    "header": "header;div header;div masthead;div banner;div site header;div logo".split(";"),
    "footer": "footer;div footer;div bottom;div copyright;div site footer;div legal".split(";"),
    "sidebar": "aside;div sidebar;div related;div widget;div recommended;div more stories;aside sidebar;div trending;div tags".split(";"),
    "notice": "div cookie notice;div cookie banner;div consent;div alert;div notice;div gdpr;div popup;div modal;dialog".split(";"),
    "advert": "div ad;div ads;div advert;div advertisement;div sponsored;div promo;ins ad;div banner ad".split(";"),
    "form": "form;form search;form newsletter;div subscribe;div newsletter;div login;form signup;div share".split(";"),
    "comments": "div comments;section comments;div comment;ol comment list;div disqus thread;div responses;div replies;div reader comments".split(";"),
    "head": ["head"],
}
PLAIN = "div;section;div wrapper;div container;div row;div inner".split(";")
FRAME_WORDS = {w for kind in FRAME.values() for name in kind for w in name.split()[-1:]} | {"title", "nav", "header", "footer", "aside", "form"}


def is_content(path: tuple[str, ...]) -> bool:
    """The label that a page's own elements give a block."""
    inside = False
    for name in path:
        words = name.split()
        if words[0] in ("article", "main"):
            inside = True
        elif FRAME_WORDS.intersection(words):
            return False
    return inside


def kind_of(path: tuple[str, ...]) -> str:
    for kind, names in FRAME.items():
        if any(set(name.split()) & {names[0], names[0].split()[-1]} for name in path):
            return kind
    return "sidebar"


class PathVectors(dict):
    """The hashed vector of each path seen so far: three buckets per name."""

    def __missing__(self, path: tuple[str, ...]) -> np.ndarray:
        if len(self) > 20_000:
            self.clear()
        found = self[path] = np.zeros(PATH_SIZE, np.float32)
        for word in " ".join(path).split():
            h = crc32(word.encode())
            for shift in (1, 9, 17):
                found[(h >> shift) % PATH_SIZE] += 1
        return found


PATHS = PathVectors()
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block; words are hashed by the sum of their bytes, over all blocks at once."""
    data = np.frombuffer(("\n".join(b.text for b in blocks) + "\n").encode(), np.uint8)
    row = np.cumsum(data == 10) - (data == 10)
    gap = (data == 10) | (data == 32)
    starts = np.flatnonzero(np.r_[True, gap[:-1]])
    hashes = np.add.reduceat(np.where(gap, 0, data).astype(np.int64), starts) % WORD_SIZE
    counts = np.bincount(row[starts] * WORD_SIZE + hashes, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    words = counts.sum(1)
    return np.column_stack(
        [
            np.stack([PATHS[b.path] for b in blocks]),
            counts / words[:, None],
            np.log1p(words) / 5,
            [b.link_chars / len(b.text) for b in blocks],
            np.bincount(row[PUNCTUATION[data]], minlength=len(blocks)) / words,
            [len(b.path) / 10 for b in blocks],
            np.ones(len(blocks)),
        ]
    ).astype(np.float32)


def vary(blocks: list[Block], texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A page as another site might build it, with labels."""
    pick = lambda names: names[rng.integers(len(names))]
    labels = [is_content(b.path) for b in blocks]
    content = pick(CONTENT)
    wrapper = tuple(pick(PLAIN) for _ in range(rng.integers(3)))
    renamed = {kind: pick(names) for kind, names in FRAME.items()}
    page: list[tuple[Block, bool]] = []
    for block, label in zip(blocks, labels):
        inner = block.path[-1].split()[0] if block.path else "div"
        name = content if label else renamed[kind_of(block.path)]
        page.append((Block(("html", "body", *wrapper, name, inner), block.text, block.link_chars), label))
    inside = [i for i, (_, label) in enumerate(page) if label]
    for kind in rng.permutation([k for k in FRAME if k != "head"])[: rng.integers(1, 7)]:
        within = (content,) if inside and rng.random() < 0.4 else ()
        added = []
        for _ in range(rng.integers(1, 6)):
            text = pick(texts)
            short = kind in ("menu", "header", "form") or rng.random() < 0.4
            text = " ".join(text.split()[: rng.integers(1, 6)]) if short else text
            linked = len(text) if kind == "menu" or rng.random() < 0.2 else 0
            path = ("html", "body", *wrapper, *within, pick(FRAME[kind]), pick(["p", "div", "li", "h3", "label", "span"]))
            added.append((Block(path, text, linked), False))
        first = kind in ("menu", "header", "notice") and rng.random() < 0.8
        inside = [i for i, (_, label) in enumerate(page) if label]
        at = len(page) if not inside else inside[0] if first else inside[-1] + 1
        if within and inside and rng.random() < 0.5:
            at = pick(inside)
        page[at:at] = added
    return [b for b, _ in page], [label for _, label in page]


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 5
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[way] = rng.normal(0, 0.1, (size + HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def run(self, x: np.ndarray, mask: np.ndarray, way: str):
        """States after each step; where ``mask`` is 0 the state does not change."""
        w, n, steps = self.weights[way], x.shape[0], x.shape[1]
        h = c = np.zeros((n, HIDDEN), np.float32)
        inputs = x @ w[:-HIDDEN]
        states, trace = np.zeros((n, steps, HIDDEN), np.float32), []
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            gates = inputs[:, t] + h @ w[-HIDDEN:]
            i, f, o = (1 / (1 + np.exp(-gates[:, : 3 * HIDDEN] - np.repeat([0, 1, 0], HIDDEN).astype(np.float32)))).reshape(n, 3, HIDDEN).transpose(1, 0, 2)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            m = mask[:, t, None]
            new = np.tanh(f * c + i * g)
            trace.append((t, h, c, i, f, o, g, new, m))
            c = m * (f * c + i * g) + (1 - m) * c
            h = m * (o * new) + (1 - m) * h
            states[:, t] = h
        return states, trace

    def logits(self, x: np.ndarray, mask: np.ndarray):
        ahead, back = self.run(x, mask, "ahead"), self.run(x, mask, "back")
        both = np.concatenate([ahead[0], back[0], np.ones((*mask.shape, 1), np.float32)], 2)
        return both @ self.weights["out"], both, ahead[1], back[1]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        z, both, *traces = self.logits(x, mask)
        error = (1 / (1 + np.exp(-z)) - labels) * mask / mask.sum()
        out = {"out": np.einsum("nt,nth->h", error, both)}
        for k, (way, trace) in enumerate(zip(("ahead", "back"), traces)):
            w = self.weights[way]
            from_output = error[..., None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            total, dh, dc = np.zeros_like(w), 0.0, 0.0
            for t, h, c, i, f, o, g, new, m in reversed(trace):
                dh = dh + from_output[:, t]
                inner, passed = m * dh, (1 - m) * dh
                dcell = m * dc + inner * o * (1 - new * new)
                gates = np.concatenate(
                    [dcell * g * i * (1 - i), dcell * c * f * (1 - f), inner * new * o * (1 - o), dcell * i * (1 - g * g)], 1
                )
                total[:-HIDDEN] += x[:, t].T @ gates
                total[-HIDDEN:] += h.T @ gates
                dh = gates @ w[-HIDDEN:].T + passed
                dc = dcell * f + (1 - m) * dc
            out[way] = total
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 5) -> BlockLabeller:
        """Adam over batches of (features, labels)."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(EPOCHS):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), BATCH):
                x, mask, labels = padded([pages[i] for i in order[start : start + BATCH]])
                step += 1
                for k, g in self.gradients(x, mask, labels).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    rate = RATE * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
        return self

    def label(self, pages: list[list[Block]]) -> list[list[bool]]:
        """For each page, which of its blocks belong to the article."""
        out: list[list[bool]] = [[] for _ in pages]
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            take = max(1, min(256, 20_000 // longest))  # pages of similar length, within a bounded size
            group, order = order[-take:], order[:-take]
            x, mask, _ = padded([(features(pages[i]), np.zeros(len(pages[i]))) for i in group])
            z = self.logits(x, mask)[0]
            for i, row in zip(group, z):
                out[i] = (row[: len(pages[i])] > 0).tolist()
        return out


def padded(pages: list[tuple[np.ndarray, np.ndarray]]):
    steps = max(len(y) for _, y in pages)
    x = np.zeros((len(pages), steps, PATH_SIZE + WORD_SIZE + 5), np.float32)
    mask, labels = np.zeros((2, len(pages), steps), np.float32)
    for k, (page, y) in enumerate(pages):
        x[k, : len(y)], mask[k, : len(y)], labels[k, : len(y)] = page, 1, y
    return x, mask, labels


def train_labeller(pages: list[list[Block]], seed: int = 5) -> BlockLabeller:
    """Fit a labeller on varied copies of pages whose own elements mark the article."""
    rng = np.random.default_rng(seed)
    marked = [p for p in pages if any(is_content(b.path) for b in p)]
    texts = [b.text for p in marked for b in p] or ["text"]
    examples = []
    for page in marked:
        examples.append((features(page[:LONGEST]), np.array([is_content(b.path) for b in page[:LONGEST]])))
        for _ in range(VARIANTS):
            blocks, labels = vary(page[:LONGEST], texts, rng)
            examples.append((features(blocks), np.array(labels)))
    return BlockLabeller(seed).fit(examples, seed)
