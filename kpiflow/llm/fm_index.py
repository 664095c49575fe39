"""A compressed full-text index over sequences of numbers, searched backwards in bulk."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class BitRank:
    """A packed bit array with counts of the set bits before each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype("i4")
        self.zeros = int(len(bits) - self.before[-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = ends >> 6
        mask = (ONE << (ends & 63).astype("u8")) - ONE
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Counts and places of patterns of at most 16 symbols in a text of symbols 0 to n - 1.

    The Burrows-Wheeler transform of the text, by the order of its suffixes' first 16 symbols, is
    held in a wavelet tree of packed bits: one level for each bit of a symbol.
    """

    LONGEST = 16

    def __init__(self, text: np.ndarray) -> None:
        n, rank, reach = len(text), text.astype("i8"), 1
        while reach <= self.LONGEST:
            order = np.argsort(rank, kind="stable")
            ordered = rank[order]
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            if reach == self.LONGEST:
                break
            rank = rank * (n + 1) + np.concatenate([rank[reach:] + 1, np.zeros(min(reach, n), "i8")])[:n]
            reach *= 2
        self.places, symbols = order, text[order - 1].astype("i8")
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(max(1, int(text.max()).bit_length()))[::-1]:
            bits = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def extend(self, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One backward step: the suffix ranges of each pattern with a symbol put before it."""
        low, high, first = begin, end, np.zeros(len(begin), "i8")
        for bit, level in self.levels:
            set_bits = (symbols >> bit & 1).astype(bool)
            ones = [level.ones(x) for x in (low, high, first)]
            low, high, first = (np.where(set_bits, level.zeros + one, x - one)
                                for x, one in zip((low, high, first), ones))
        return self.starts[symbols] + low - first, self.starts[symbols] + high - first

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range in `places` of the suffixes that start with each row of patterns."""
        begin = np.zeros(len(patterns), "i8")
        end = np.full(len(patterns), len(self.places), "i8")
        for column in patterns.T[::-1]:
            begin, end = self.extend(column, begin, end)
        return begin, end
