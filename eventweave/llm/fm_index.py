"""A compressed full-text index over word numbers, searched for many patterns at once.

The index is the Burrows-Wheeler transform of a text in a wavelet matrix: one
packed bit vector for each bit of a word number, with counts every 64 bits.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` symbols.

    Patterns of up to ``depth`` symbols are counted rightly on this order.
    """
    order = np.argsort(text, kind="stable")
    rank, known = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while known < depth:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        known *= 2
        if rank[order[-1]] == len(text) - 1:
            break
    return order


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Counts patterns in ``text``, an array of numbers from 0, by backward search.

    ``weights`` says how often each position of the text counts.
    """

    def __init__(self, text: np.ndarray, weights: np.ndarray, depth: int):
        suffixes = sorted_suffixes(text, depth)
        self.size = len(text)
        self.weight_before = np.r_[0, np.cumsum(weights[suffixes])]
        symbols = text[suffixes - 1]  # the first suffix is preceded by the text's end
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        alphabet = np.arange(int(text.max()) + 1)
        self.base = np.zeros(len(alphabet), np.int64)
        smaller = np.r_[0, np.cumsum(np.bincount(text))[:-1]]
        self.base = smaller - self._descend(alphabet, np.zeros_like(alphabet))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def matching_lengths(self, text: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """Matching statistics: how many symbols before each end occur with weight two or more.

        Lengths are followed up to ``most``; ``text`` must have that many symbols
        before every end.
        """
        lengths = np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for length in range(1, most + 1):
            symbol = text[ends[live] - length]
            both = self._descend(np.r_[symbol, symbol], np.r_[low, high])
            low, high = both.reshape(2, -1) + self.base[symbol]
            again = self.weight_before[high] - self.weight_before[low] > 1
            live, low, high = live[again], low[again], high[again]
            lengths[live] = length
            if not len(live):
                break
        return lengths
