"""A full-text index over integer sequences: count and locate many phrases at once.

The index keeps the sequence's Burrows-Wheeler transform in a wavelet matrix, whose
bit planes answer how often a symbol occurs before a position, and every eighth suffix
position. Phrases are matched from their last symbol to their first, all in step.
"""

from __future__ import annotations

import numpy as np

_SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the compared length until all ranks differ."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        second = np.zeros(n, np.int64)
        second[: n - step if step < n else 0] = rank[step:] + 1
        key = rank * (n + 1) + second
        order = np.argsort(key, kind="stable")
        own = key[order]
        rank[order] = np.cumsum(np.r_[0, own[1:] != own[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Bit planes of a sequence, from the highest bit down, each sorted stably by the plane before."""

    def __init__(self, values: np.ndarray, bits: int):
        self.planes: list[tuple[int, np.ndarray, int]] = []  # bit, ones before each position, zeros in all
        for bit in reversed(range(bits)):
            ones = values >> bit & 1
            before = np.r_[0, np.cumsum(ones)].astype(np.int32)
            self.planes.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.planes:
            high = (symbols >> bit & 1).astype(bool)
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FMIndex:
    """Index of `text`, an array of symbols from 1 on; 0 is kept for the end."""

    def __init__(self, text: np.ndarray):
        text = np.r_[text, 0].astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text))]
        self.tree = WaveletMatrix(self.last, int(text.max()).bit_length())
        sampled = order % _SAMPLE == 0
        self.sampled = np.r_[0, np.cumsum(sampled)]
        self.positions = order[sampled]

    def _step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.tree.rank(symbols, at)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the rows of `phrases`, which have one length."""
        alive = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, column]
            low, high = self._step(symbols, low), self._step(symbols, high)
            alive, low, high = (x[high > low] for x in (alive, low, high))
        found = np.repeat(alive, high - low)
        ends = np.cumsum(high - low)
        rows = np.arange(len(found)) + np.repeat(high - ends, high - low)
        return found, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of suffixes: walk back to the nearest sampled one."""
        out, left, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            hit = self.sampled[rows + 1] > self.sampled[rows]
            out[left[hit]] = self.positions[self.sampled[rows[hit]]] + steps
            left, rows = left[~hit], rows[~hit]
            rows = self._step(self.last[rows], rows)
            steps += 1
        return out
