"""A full-text index of one block of words: Burrows-Wheeler transform, wavelet
matrix and sampled suffix positions, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank, kind="stable")
    width = 1
    while rank.max() < n - 1:
        follow = np.zeros(n, np.int64)
        follow[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank[order] = np.concatenate((np.zeros(1, np.int64), np.cumsum(ranked[1:] != ranked[:-1])))
        width *= 2
    return order


class FMIndex:
    """Index of ``symbols``, integers below ``alphabet``; the last one must be the only 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        n = len(order)
        self.before = symbols[order - 1]
        self.bits = range((alphabet - 1).bit_length() - 1, -1, -1)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        self.levels: list[tuple[np.ndarray, int]] = []
        column = self.before
        for bit in self.bits:
            ones = (column >> bit) & 1
            self.levels.append((np.concatenate(([0], np.cumsum(ones))), n - int(ones.sum())))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def step(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """Rows of the suffixes that put ``symbol`` before those of ``rows``."""
        low, rows = np.zeros(len(symbol), np.int64), list(rows)
        for bit, (ones, zeros) in zip(self.bits, self.levels):
            one = ((symbol >> bit) & 1).astype(bool)
            low, *rows = (np.where(one, zeros + ones[r], r - ones[r]) for r in (low, *rows))
        return [self.smaller[symbol] + r - low for r in rows]

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the rows whose suffixes begin with each phrase."""
        start = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for k in range(phrases.shape[1]):
            alive = alive[(lengths[alive] > k) & (start[alive] < end[alive])]
            if not len(alive):
                break
            start[alive], end[alive] = self.step(
                phrases[alive, lengths[alive] - 1 - k], start[alive], end[alive])
        return start, np.maximum(end, start)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to the nearest sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            rows[walking], = self.step(self.before[rows[walking]], rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps
