"""Suffix arrays by induced sorting, with queues that move to disk when they grow large.

A suffix whose first character is larger than the next one (type L), or smaller
(type S), takes its place from the suffix that follows it.  Sorting only the S
suffixes behind an L suffix ("seeds") is therefore enough: one pass from the
smallest suffix up places all L suffixes, one pass down places all S suffixes.
The seeds' own order comes from inducing their substrings first and then ranking
the shorter text made of the substrings' names.

The passes take suffixes in batches.  A batch holds the suffixes waiting under one
character; those it induces under the same character form the next batch, all
others wait in the queue of their character, in order of arrival, which is their
order of rank.
"""

from __future__ import annotations

import tempfile

import numpy as np


class SuffixQueue:
    """Positions waiting under each character; beyond ``limit`` positions they wait on disk."""

    def __init__(self, limit: int = 50_000_000):
        self.limit, self.held = limit, 0
        self.waiting: dict[int, list] = {}
        self.file = None

    def push(self, characters: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(characters, kind="stable")
        characters, positions = characters[order], positions[order]
        starts = np.flatnonzero(np.r_[True, characters[1:] != characters[:-1]]) if len(order) else []
        for a, b in zip(starts, [*starts[1:], len(order)]):
            part = positions[a:b]
            if self.held + len(part) > self.limit:
                self.file = self.file or tempfile.TemporaryFile()
                self.file.seek(0, 2)
                part = (self.file.tell(), len(part), self.file.write(part.astype(np.int64).tobytes()))
            else:
                self.held += len(part)
            self.waiting.setdefault(int(characters[a]), []).append(part)

    def pop(self, character: int) -> np.ndarray:
        parts = []
        for part in self.waiting.pop(character, ()):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[2]), np.int64)
            else:
                self.held -= len(part)
            parts.append(part)
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for type S; the end of the text counts as smaller than any character."""
    ends = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    following = np.r_[text[ends[:-1] + 1].astype(np.int64), -1]
    return np.repeat(text[ends] < following, np.diff(np.r_[-1, ends]))


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, limit: int) -> np.ndarray:
    """All suffixes in order, given the seeds in order."""
    characters = np.unique(text).tolist()
    up, start = SuffixQueue(limit), SuffixQueue(limit)
    start.push(text[seeds], seeds)
    large: dict[int, np.ndarray] = {}

    def before(batch: np.ndarray, kind: bool) -> np.ndarray:
        found = batch[batch > 0] - 1
        return found[small[found] == kind]

    last = np.array([len(text) - 1])
    if not small[last[0]]:  # the end of the text induces the last suffix
        up.push(text[last], last)
    for c in characters:
        placed, batch = [], up.pop(c)
        while len(batch):
            placed.append(batch)
            induced = before(batch, False)
            same = text[induced] == c
            up.push(text[induced[~same]], induced[~same])
            batch = induced[same]
        induced = before(start.pop(c), False)
        up.push(text[induced], induced)
        large[c] = np.concatenate(placed) if placed else np.empty(0, np.int64)
    down, out = SuffixQueue(limit), []
    for c in reversed(characters):
        placed, batch = [], down.pop(c)
        while len(batch):
            placed.append(batch)
            induced = before(batch, True)
            same = text[induced] == c
            down.push(text[induced[~same]], induced[~same])
            batch = induced[same]
        induced = before(large[c][::-1], True)
        down.push(text[induced], induced)
        out += [*placed, large.pop(c)[::-1]]
    return np.concatenate(out)[::-1]


def substring_names(text: np.ndarray, order: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers for the substrings at ``order``: equal neighbours share one."""
    new = np.r_[True, lengths[1:] != lengths[:-1]]
    open_ = np.flatnonzero(~new)
    at = 0
    while len(open_):
        differ = text[order[open_] + at] != text[order[open_ - 1] + at]
        new[open_[differ]] = True
        open_ = open_[~differ & (lengths[open_] > at + 1)]
        at += 1
    return np.cumsum(new) - 1


def rank_order(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of names, by doubling the length that ranks stand for.

    A rank is the place of the first suffix with an equal prefix.  Each step sorts
    only the suffixes that still share their rank with another.
    """
    n = len(names)
    order = np.argsort(names)
    ranks = np.empty(n, np.int64)
    keys, open_, old, step = names[order], order, np.zeros(n, np.int64), 0
    while len(open_):
        begins = np.r_[True, old[1:] != old[:-1]]
        count = np.arange(len(open_))
        place = old + count - np.maximum.accumulate(np.where(begins, count, 0))
        new = np.r_[True, keys[1:] != keys[:-1]]
        ranks[open_] = np.maximum.accumulate(np.where(new, place, 0))
        open_ = open_[~(new & np.r_[new[1:], True])]
        step = max(1, 2 * step)
        following = np.where(open_ + step < n, ranks[np.minimum(open_ + step, n - 1)] + 1, 0)
        keys = ranks[open_] * (n + 1) + following
        order = np.argsort(keys)
        keys, open_ = keys[order], open_[order]
        old = ranks[open_]
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    return order


def suffix_array(text: np.ndarray, limit: int = 50_000_000) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes) in order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = suffix_types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        induced = induce(text, small, seeds, limit)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = induced[is_seed[induced]]
        number = np.zeros(len(text), np.int64)
        number[seeds] = np.arange(len(seeds))
        # A substring ends with the next seed; the last one ends with the text and is like no other.
        lengths = np.r_[np.diff(seeds) + 1, len(text) - seeds[-1]]
        row = number[order]
        ended = lengths.copy()
        ended[-1] = -1
        names = np.empty(len(seeds), np.int64)
        names[row] = substring_names(text, order, ended[row])
        seeds = seeds[rank_order(names)] if names.max() + 1 < len(seeds) else order
    return induce(text, small, seeds, limit)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, end: int = -1) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before it.

    Lengths are exact up to ``most`` where a comparison begins; a suffix whose
    pair is preceded by equal characters takes its length, less one, from there.
    A new comparison begins behind each character ``end``, so between two of them
    that are at most ``most`` apart, every length that doesn't reach over the second is exact.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    carried = (here > 0) & (before > 0)
    previous = text[here[carried] - 1]
    carried[carried] = (previous == text[before[carried] - 1]) & (previous != end)
    shared = np.zeros(n, np.int64)
    open_, at = np.flatnonzero(~carried & (before >= 0)), 0
    while len(open_) and at < most:
        inside = np.maximum(open_, before[open_]) + at < n
        open_ = open_[inside]
        open_ = open_[text[open_ + at] == text[before[open_] + at]]
        shared[open_] += 1
        at += 1
    first = np.maximum.accumulate(np.where(carried, 0, here))
    return np.maximum(shared[first] - (here - first), 0)[order]
