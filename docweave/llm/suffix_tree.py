"""Suffix trees over sequences of whole numbers, for longest-common-extension queries."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols``, whose last symbol must occur nowhere else.

    Negative symbols mark ends: they sort before all others in both orders of
    ``ranks``.  After construction the tree is walked once; of the Euler tour only
    the lowest depth met between one leaf and the next is kept, which is all that a
    query for the lowest common ancestor of two leaves needs.
    """

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self._build(symbols)
        order, lowest = self._walk(reverse=False, depths=True)
        self.rank = self._inverse(order)
        self.minima = [np.array(lowest, np.int32)]  # level k: minima over 2**k neighbours
        while (width := 1 << len(self.minima)) <= self.size:
            last, half = self.minima[-1], width // 2
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _inverse(self, order: list[int]) -> np.ndarray:
        rank = np.empty(self.size, np.int64)
        rank[order] = np.arange(self.size)
        return rank

    def _build(self, s: list[int]) -> None:
        """Inner nodes are 0 (the root), 1, 2, ...; the leaf of the suffix at i is -1 - i."""
        self.kids = kids = [{}]
        begin, length, link = [0], [0], [0]  # of the edge into an inner node
        leaf_begin = [0] * len(s)
        node = at = along = waiting = 0  # the active point: ``along`` symbols below ``node``, as from s[at]
        for i, c in enumerate(s):
            waiting += 1
            last = 0
            while waiting:
                if not along:
                    at = i
                below = kids[node]
                child = below.get(s[at])
                if child is None:
                    start = i - waiting + 1
                    below[c] = -1 - start
                    leaf_begin[start] = i
                    if last:
                        link[last] = node
                        last = 0
                else:
                    if child > 0:
                        if along >= length[child]:
                            along -= length[child]
                            at += length[child]
                            node = child
                            continue
                        first = begin[child]
                    else:
                        first = leaf_begin[-1 - child]
                    other = s[first + along]
                    if other == c:
                        along += 1
                        if last:
                            link[last] = node
                        break
                    new = len(kids)
                    start = i - waiting + 1
                    kids.append({other: child, c: -1 - start})
                    begin.append(first)
                    length.append(along)
                    link.append(0)
                    leaf_begin[start] = i
                    below[s[at]] = new
                    if child > 0:
                        begin[child] += along
                        length[child] -= along
                    else:
                        leaf_begin[-1 - child] += along
                    if last:
                        link[last] = new
                    last = new
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    at = i - waiting + 1
        self.length = length

    def _walk(self, reverse: bool, depths: bool = False) -> tuple[list[int], list[int]]:
        """Suffixes in lexicographic order and, between neighbours, the lowest depth of the tour."""
        order, lowest = [], []
        kids, length = self.kids, self.length
        stack = [(0, 0, 0)]  # node, depth above it, lowest depth since the last leaf
        while stack:
            node, depth, low = stack.pop()
            if node < 0:
                order.append(-1 - node)
                if depths:
                    lowest.append(low)
                continue
            depth += length[node]
            below = kids[node]
            symbols = sorted(below, reverse=reverse)
            if reverse and symbols[-1] < 0:
                ends = [x for x in symbols if x < 0]
                symbols = ends + symbols[: -len(ends)]
            first = symbols[0]
            for x in reversed(symbols):
                stack.append((below[x], depth, low if x == first else depth))
        return order, lowest

    def ranks(self, reverse: bool) -> np.ndarray:
        """The rank of every suffix, by symbols in ascending or, with ``reverse``, descending order."""
        return self._inverse(self._walk(reverse=True)[0]) if reverse else self.rank

    def common_prefix(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``i`` and ``j``, pair by pair (i != j)."""
        a, b = self.rank[i], self.rank[j]
        first, end = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((end - first).astype(np.float64))[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            here = level == k
            table = self.minima[k]
            found[here] = np.minimum(table[first[here]], table[end[here] - (1 << int(k))])
        return found
