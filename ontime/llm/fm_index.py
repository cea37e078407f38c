"""A compressed full-text index over word sequences, searched backward for many sequences at a time."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """A sequence of integers as one bit vector per binary digit, with counts of ones every 64 bits."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = max(1, int(values.max(initial=0)).bit_length())
        self.words: list[np.ndarray] = []
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in reversed(range(self.levels)):
            bits = (values >> level) & 1
            packed = np.packbits(np.append(bits, np.zeros(64 - self.size % 64, bits.dtype)).astype(np.uint8), bitorder="little")
            self.words.append(packed.view(np.uint64))
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[-1]), dtype=np.int64)]))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end; an end may have several rows."""
        starts = np.zeros_like(ends)
        for k, level in enumerate(reversed(range(self.levels))):
            one = ((symbols >> level) & 1).astype(bool)
            first, last = self._ones(k, starts), self._ones(k, ends)
            starts = np.where(one, self.zeros[k] + first, starts - first)
            ends = np.where(one, self.zeros[k] + last, ends - last)
        return ends - starts

    def _ones(self, k: int, ends: np.ndarray) -> np.ndarray:
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        below = self.words[k][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.ones[k][word] + np.bitwise_count(below)


class _Minima:
    """The smallest value of any range, from tables for ranges of 1, 2, 4 ... values."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]
        while 2 << (len(self.tables) - 1) <= len(values):
            last, half = self.tables[-1], 1 << (len(self.tables) - 1)
            self.tables.append(np.minimum(last[:-half], last[half:]))
        width = max(map(len, self.tables))
        self.table = np.stack([np.pad(t, (0, width - len(t)), mode="edge") for t in self.tables])

    def between(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """The minimum of each range from ``lo`` up to, but without, ``hi``; no range may be empty."""
        k = np.frexp((hi - lo).astype(float))[1] - 1
        return np.minimum(self.table[k, lo], self.table[k, hi - (1 << k)])


class SequenceIndex:
    """An FM-index over sequences of words, each with an owner.

    For every position of every sequence, ``matches`` finds the longest run of
    words from there on that a sequence of a smaller owner also has.
    """

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray):
        self.lengths = np.array([len(s) for s in sequences])
        self.owners = owners
        self.begin = np.concatenate([[0], np.cumsum(self.lengths + 1)])[:-1]
        ends = self.begin + self.lengths
        n, count = int((self.lengths + 1).sum()), len(sequences)
        inside = np.ones(n, bool)
        inside[ends] = False
        _, codes = np.unique(np.concatenate(sequences), return_inverse=True)
        self.text = np.zeros(n, np.int64)  # 0 ends a sequence
        self.text[inside] = codes + 1
        order, self.common = _suffix_array(np.where(inside, self.text + count, np.cumsum(~inside)))
        before = self.text[order - 1]
        self.tree = WaveletTree(before)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        owner = np.repeat(owners, self.lengths + 1)[order]
        self.smallest = _Minima(owner)
        self.shortest = _Minima(np.append(self.common, 0))

    def matches(self) -> np.ndarray:
        """Matching statistics of all sequences, one after the other."""
        n = len(self.text)
        found = np.zeros(n, np.int64)
        lanes = np.flatnonzero(self.lengths > 0)
        at = self.begin[lanes] + self.lengths[lanes] - 1  # the word to take next, from the right
        lo, hi, depth = np.zeros(len(lanes), np.int64), np.full(len(lanes), n), np.zeros(len(lanes), np.int64)
        while len(lanes):
            symbol = self.text[at]
            both = self.tree.rank(np.tile(symbol, 2), np.concatenate([lo, hi])) + np.tile(self.first[symbol], 2)
            new_lo, new_hi = np.split(both, 2)
            known = new_hi > new_lo
            known[known] = self.smallest.between(new_lo[known], new_hi[known]) < self.owners[lanes[known]]
            lo, hi = np.where(known, new_lo, lo), np.where(known, new_hi, hi)
            depth += known
            found[at[known]] = depth[known]
            # A run that can't be extended gives up its last words until it also occurs elsewhere.
            stuck = ~known & (depth > 0)
            lo[stuck], hi[stuck], depth[stuck] = self._parent(lo[stuck], hi[stuck])
            at = at - (known | (~known & ~stuck))
            going = at >= self.begin[lanes]
            lanes, at, lo, hi, depth = lanes[going], at[going], lo[going], hi[going], depth[going]
        return found

    def _parent(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The smallest wider range of suffixes that agree in their first words, and in how many."""
        common, n = self.shortest.tables[0], len(self.text)
        depth = np.maximum(common[lo], common[hi])
        lo, hi = lo.copy(), hi.copy()
        for k in reversed(range(len(self.shortest.tables))):
            step = 1 << k
            start = lo - step + 1
            wider = (start >= 1) & (self.shortest.table[k, np.maximum(start, 0)] >= depth)
            lo = np.where(wider, lo - step, lo)
            wider = (hi + step <= n) & (self.shortest.table[k, np.minimum(hi, n)] >= depth)
            hi = np.where(wider, hi + step, hi)
        return lo, hi, depth


def _suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each has in common with the one before it.

    Prefixes of 1, 2, 4 ... words are ranked until all ranks differ.
    """
    n = len(text)
    _, rank = np.unique(text, return_inverse=True)
    ranks, width = [rank.astype(np.int64)], 1
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - width] = ranks[-1][width:] + 1
        _, rank = np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)
        ranks.append(rank.astype(np.int64))
        width *= 2
    order = np.argsort(ranks[-1])
    common = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(ranks))):
        inside = np.maximum(a, b) < n
        same = inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
        common[1:] += same * (1 << k)
        a, b = a + same * (1 << k), b + same * (1 << k)
    return order, common
