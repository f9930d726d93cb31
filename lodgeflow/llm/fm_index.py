"""An FM-index over words: which phrases occur in a text, and where, by backward search.

Words are numbers from 0 to ``alphabet - 1``; the number ``alphabet`` separates stretches of text and
occurs in no phrase.  All searches of a batch advance together, one word at a time.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling.

    Every separator counts as a symbol of its own, so order is settled once the longest stretch is.
    """
    n = len(symbols)
    apart = np.where(symbols == alphabet, alphabet + np.arange(n), symbols)
    _, rank = np.unique(apart, return_inverse=True)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-width or None] = rank[width:] + 1
        keys, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        if len(keys) == n:
            return np.argsort(rank)
        width *= 2


class WaveletTree:
    """Rank and access over a sequence, one bit of its symbols per level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range(max(1, alphabet.bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, ones, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for bit, _, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at these positions."""
        symbol = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = ones[at]
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return symbol


class FMIndex:
    def __init__(self, symbols: np.ndarray, alphabet: int):
        """``symbols`` has a separator first, last and between stretches."""
        order = suffix_order(symbols, alphabet)
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        self.tree = WaveletTree(symbols[order - 1], alphabet)
        # positions kept for locating: every few, and the first of each stretch
        stretch_start = symbols[order - 1] == alphabet
        self.sampled = (order % SAMPLE_EVERY == 0) | stretch_start
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of equally long phrases, the range of suffixes that start with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.before[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.tree.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix, walking back to the nearest kept one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        moving = np.flatnonzero(~self.sampled[rows])
        while len(moving):
            at = rows[moving]
            symbol = self.tree.access(at)
            rows[moving] = self.before[symbol] + self.tree.rank(symbol, at)
            steps[moving] += 1
            moving = moving[~self.sampled[rows[moving]]]
        return self.samples[self.sample_rank[rows]] + steps
