"""A compact n-gram trie with smoothed, quantised probabilities.

Level ``k`` holds one node for each n-gram of ``k`` bytes, ordered by context
and last byte. Where a node's successors begin in the next level is a rising
sequence, kept in Elias-Fano form: low bits packed at a fixed width, high bits
as gaps in unary. A node has its last byte, an 8-bit code for its probability
and one for the weight it passes on to shorter contexts. All levels are flat
arrays, searched without being unpacked.
"""

from __future__ import annotations

import pickle

import numpy as np

ONE = np.uint64(1)


class EliasFano:
    """A non-decreasing sequence of integers with random access."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        self.width = max(0, (int(values[-1]) // max(self.size, 1)).bit_length() - 1)
        low = values & np.uint64((1 << self.width) - 1)
        bits = (low[:, None] >> np.arange(self.width, dtype=np.uint64)) & ONE
        self.low = self._words(np.flatnonzero(bits.reshape(-1)), self.size * self.width + 64)
        places = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.size)
        self.high = self._words(places, int(places[-1]) + 1)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high))]).astype(np.uint32)

    @staticmethod
    def _words(ones: np.ndarray, length: int) -> np.ndarray:
        flags = np.zeros(-(-length // 64) * 64, np.uint8)
        flags[ones] = 1
        return np.packbits(flags, bitorder="little").view("<u8")

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at an array of positions."""
        word = np.searchsorted(self.before, index, "right") - 1
        left = index - self.before[word]
        bits, place = self.high[word], np.zeros(len(index), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):  # find the bit with exactly `left` ones below it
            below = np.bitwise_count((bits >> place) & np.uint64((1 << half) - 1))
            beyond = left >= below
            left = left - below * beyond
            place += np.uint64(half) * beyond
        high = word * 64 + place.astype(np.int64) - index
        start = index * self.width
        at, shift = start >> 6, (start & 63).astype(np.uint64)
        low = self.low[at] >> shift
        if self.width:
            over = np.minimum(at + 1, len(self.low) - 1)
            low |= np.where(shift > 0, self.low[over] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        low &= np.uint64((1 << self.width) - 1)
        return (high << self.width) + low.astype(np.int64)


def _quantised(values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes and the table of 256 values they stand for, at equal shares of the values that can be asked for."""
    own = values[asked]
    edges = np.unique(np.quantile(own, np.linspace(0, 1, 257)[1:-1]))
    codes = np.searchsorted(edges, values).astype(np.uint8)
    sums = np.bincount(codes[asked], own, 256)
    return codes, sums / np.maximum(np.bincount(codes[asked], minlength=256), 1)


class NgramTrie:
    """Interpolated byte n-grams; each context gives unseen bytes a share that grows with its variety."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, short: tuple | None = None):
        """``grams`` are distinct n-grams of ``order`` bytes, the first byte highest.

        If they are only those after certain pairs of bytes, ``short`` has the
        distinct endings of two bytes, and their counts, of all n-grams.
        """
        self.order = order
        self.floor = -np.log10(257)  # 256 bytes and room for none of them
        keys, sums = {}, {}
        for k in range(order, 0, -1):
            whole, n = (grams, counts) if k > 2 or short is None else short
            found, place = np.unique(whole & np.uint64((1 << 8 * k) - 1), return_inverse=True)
            keys[k], sums[k] = found, np.bincount(place, n, len(found))
            if k < order:  # contexts that only open a text have no count of their own
                extra = np.setdiff1d(keys[k + 1] >> np.uint64(8), found)
                merged = np.concatenate([found, extra])
                sort = np.argsort(merged)
                keys[k], sums[k] = merged[sort], np.concatenate([sums[k], np.zeros(len(extra))])[sort]
        pairs = np.zeros(1 << 16, bool)
        pairs[grams >> np.uint64(8) & np.uint64(0xFFFF)] = True

        def asked(contexts: np.ndarray, k: int) -> np.ndarray:
            """Whether this trie has n-grams of ``k`` bytes after these contexts, so that lookups can ask for them."""
            return pairs[contexts & np.uint64(0xFFFF)] if k > 2 else np.ones(len(contexts), bool)

        self.levels = []
        lower = None
        for k in range(1, order + 1):
            parents = np.zeros(len(keys[k]), np.int64)
            if k > 1:
                parents = np.searchsorted(keys[k - 1], keys[k] >> np.uint64(8))
            n_parents = len(keys[k - 1]) if k > 1 else 1
            total = np.bincount(parents, sums[k], n_parents)
            kinds = np.bincount(parents, sums[k] > 0, n_parents)
            shorter = np.full(len(keys[k]), 1 / 257)
            if k > 1:
                shorter = lower[np.searchsorted(keys[k - 1], keys[k] & np.uint64((1 << 8 * (k - 1)) - 1))]
            room = (total + kinds)[parents]  # none after contexts that nothing was counted for
            lower = np.where(room > 0, (sums[k] + kinds[parents] * shorter) / np.maximum(room, 1), shorter)
            passed = np.log10(np.where(kinds > 0, kinds, 1) / np.where(kinds > 0, total + kinds, 1))
            codes, table = _quantised(np.log10(lower), asked(keys[k] >> np.uint64(8), k))
            weights, weight_table = _quantised(passed, asked(keys[k - 1] if k > 1 else np.zeros(1, np.uint64), k))
            first = EliasFano(np.searchsorted(parents, np.arange(n_parents + 1)))
            last = (keys[k] & np.uint64(255)).astype(np.uint8)
            self.levels.append((first, last, codes, table, weights, weight_table))

    def _child(self, k: int, parents: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node of ``byte`` among the successors of each parent in level ``k``, or -1."""
        first, last = self.levels[k - 1][:2]
        known = np.maximum(parents, 0)
        low, end = first[known], first[known + 1]
        high = end.copy()
        for _ in range(9):  # at most 256 successors
            middle = (low + high) >> 1
            under = (low < high) & (last[np.minimum(middle, len(last) - 1)] < byte)
            low, high = np.where(under, middle + 1, low), np.where(under, high, np.maximum(middle, low))
        hit = (parents >= 0) & (low < end) & (last[np.minimum(low, len(last) - 1)] == byte)
        return np.where(hit, low, -1)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last byte after the bytes before it."""
        result = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for k in range(self.order, 0, -1):
            node = np.zeros(len(open_), np.int64)
            for level in range(1, k + 1):
                context = node
                byte = ((grams[open_] >> np.uint64(8 * (k - level))) & np.uint64(255)).astype(np.uint8)
                node = self._child(level, context, byte)
            _, _, codes, table, weights, weight_table = self.levels[k - 1]
            seen = node >= 0
            result[open_[seen]] += table[codes[node[seen]]]
            result[open_[~seen & (context >= 0)]] += weight_table[weights[context[~seen & (context >= 0)]]]
            open_ = open_[~seen]
            if not len(open_):
                return result
        result[open_] += self.floor
        return result

    def to_bytes(self) -> bytes:
        return pickle.dumps(self, protocol=5)

    @staticmethod
    def from_bytes(data: bytes) -> NgramTrie:
        return pickle.loads(data)
