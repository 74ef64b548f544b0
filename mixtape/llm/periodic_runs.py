"""Find stretches of a text that repeat with a fixed period, and collapse them to one turn.

All documents of a block form one sequence of words, in which the following is known
about every stretch whose length is a power of two: a name that equal stretches share,
and where its equals lie in the suffix array.

A run with period q holds at least three turns. So it holds a block of a length close
to q, on a fixed grid, and the same block again q words later. Blocks have lengths 2^k
and 3 * 2^k. For each of them a wavelet tree over the suffix array gives the next
occurrence within one block length. The occurrences of a block inside a run form a
progression whose difference is the period, so this distance is a candidate. Comparing
names then stretches the candidate as far as its period holds to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W
from mixtape.llm.fm_index import WaveletMatrix

TURNS = 3  # turns of its period that a run has at least; the grid of blocks relies on it


class Stretches:
    """Suffix array of a text that ends with a symbol found nowhere else, and names of its stretches.

    names[k][i] is the row of the suffix array where suffixes starting like the 2^k
    symbols from i on begin, so it is the same for equal stretches only.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.order = np.argsort(text, kind="stable")
        self.names = [self._name(np.empty(n, np.int32), np.arange(n), self.order, text[self.order])]
        rows = self._shared(np.arange(n))
        while len(rows):
            # Only suffixes that still share their name with others are compared further.
            at, names = self.order[rows], self.names[-1]
            behind = at + (1 << len(self.names) - 1)
            second = np.where(behind < n, names[np.minimum(behind, n - 1)] + np.int64(1), 0)
            key = names[at] * np.int64(n + 1) + second
            by_key = np.argsort(key)
            self.order[rows] = at = at[by_key]
            self.names.append(self._name(names.copy(), rows, at, key[by_key]))
            rows = self._shared(rows)

    @staticmethod
    def _name(names: np.ndarray, rows: np.ndarray, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        names[at] = np.repeat(rows[heads], np.diff(np.r_[heads, len(keys)]))
        return names

    def _shared(self, rows: np.ndarray) -> np.ndarray:
        """Those of `rows` whose suffix shares its newest name with another one."""
        return rows[np.bincount(self.names[-1], minlength=len(self.order))[self.names[-1][self.order[rows]]] > 1]

    def equal_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from a and from b on are equal."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            length += (self.names[k][a + length] == self.names[k][b + length]).astype(np.int64) << k
        return length

    def equal_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before a and before b, where a < b, are equal."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            x, y = a - length - (1 << k), b - length - (1 << k)
            length += ((x >= 0) & (self.names[k][np.maximum(x, 0)] == self.names[k][np.maximum(y, 0)])).astype(np.int64) << k
        return length


def next_values(tree: WaveletMatrix, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The smallest value over `above` among those from low to high in the tree's sequence; -1 if there is none."""
    start, end, bound = low, high, above + 1
    rank = np.zeros(len(low), np.int64)  # values of the range that are not over `above`
    for bit, ones, zeros in tree.planes:
        one, a, b = (bound >> bit & 1).astype(bool), ones[start], ones[end]
        rank += np.where(one, (end - b) - (start - a), 0)
        start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
    found, value = rank < high - low, np.zeros(len(low), np.int64)
    start, end = low, high
    for bit, ones, zeros in tree.planes:
        a, b = ones[start], ones[end]
        n_zeros = (end - b) - (start - a)
        one = rank >= n_zeros
        rank = np.where(one, rank - n_zeros, rank)
        value |= one.astype(np.int64) << bit
        start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
    return np.where(found, value, -1)


def _block_groups(text: Stretches, smallest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks that occur more than once: (length, starts, first row, row after the last of their equals)."""
    n = len(text.order)
    last = text.names[-1]
    for k in range(smallest, len(text.names)):
        names = text.names[k]
        size = np.bincount(names, minlength=n)
        at = np.arange(0, n, 1 << (k if k == smallest else k - 1))
        at = at[size[names[at]] > 1]
        yield 1 << k, at, names[at], names[at] + size[names[at]]
        if k:
            # Blocks half as long again: rows with one name are parted by the name of the next half block.
            half = 1 << k - 1
            rows = np.flatnonzero(size[names[text.order]] > 1)
            if not len(rows):
                return
            key = names[text.order[rows]] * np.int64(n) + text.names[k - 1][text.order[rows] + 2 * half]
            heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            group = np.full(n, -1)
            group[rows] = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(rows)]))
            low, length = rows[heads], np.diff(np.r_[heads, len(rows)])
            at = np.arange(0, n, half)
            own = group[last[at]]
            at, own = at[own >= 0], own[own >= 0]
            at, own = at[length[own] > 1], own[length[own] > 1]
            yield 3 * half, at, low[own], low[own] + length[own]


def periodic_runs(symbols: np.ndarray, min_length: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of every maximal run of at least three turns and `min_length` symbols.

    The last symbol must occur once, as must any other that no run may contain.
    """
    none = (np.zeros(0, np.int64),) * 3
    text = Stretches(symbols)
    # Periods up to this block length are found by blocks of this length, as their runs are long enough.
    smallest = max(min_length // TURNS, 1).bit_length() - 1
    if smallest >= len(text.names) - 1:
        return none
    shared = np.bincount(text.names[smallest], minlength=len(symbols))[text.names[smallest][text.order]] > 1
    row = np.r_[0, np.cumsum(shared)]
    tree = WaveletMatrix(text.order[shared], len(symbols).bit_length())
    candidates = []
    for length, at, low, high in _block_groups(text, smallest):
        period = next_values(tree, row[low], row[high], at) - at
        near = (period > 0) & (period <= length)
        candidates.append((at[near], period[near]))
    at, period = (np.concatenate(x) for x in zip(*candidates))
    start = at - text.equal_behind(at, at + period)
    end = at + period + text.equal_ahead(at, at + period)
    whole = end - start >= np.maximum(min_length, TURNS * period)
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch also repeats with multiples of its period; the smallest comes first.
    first = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)])
    order = first[np.lexsort((period[first], start[first]))]
    return start[order], end[order], period[order]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def _kept_words(block: W.Block, words: W.Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space; the block's words are single-spaced already."""
    at = np.flatnonzero(kept)
    first = np.searchsorted(at, words.first)
    end = words.end[at] + 1
    tails = first[1:][first[1:] > first[:-1]] - 1
    end[tails] -= 1
    change = np.zeros(len(block.data) + 2, np.int32)
    change[words.start[at]] += 1
    change -= np.bincount(end, minlength=len(change)).astype(np.int32)
    inside = np.cumsum(change)[: len(block.data)] > 0
    return _strings(block.data[inside], np.r_[0, np.cumsum(inside)][block.offsets])


def _finder(min_length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                block = block.single_spaced(W.BETWEEN_SPACES)
                words = W.split_words(block)
                n, n_words = len(block), len(words.start)
                # One symbol of its own after each document.
                symbols = np.empty(n_words + n, np.int64)
                ends = words.first[1:] + np.arange(n)
                inner = np.ones(n_words + n, bool)
                inner[ends] = False
                symbols[inner] = np.unique(W.hash_words(block, words), return_inverse=True)[1]
                symbols[ends] = n_words + np.arange(n)
                start, end, period = periodic_runs(symbols, min_length)
                owner = np.searchsorted(ends, start)
                dropped = np.zeros(n_words + 1, np.int64)
                np.add.at(dropped, start + period - owner, 1)
                np.add.at(dropped, end - owner, -1)
                runs = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - owner - words.first[owner], end - start, period)], ["start", "length", "period"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, n),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), runs),
                        _kept_words(block, words, np.cumsum(dropped)[:n_words] == 0),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return find


def collapse_periodic_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Find all periodic runs of words in each document, and keep only their first turn.

    A run is a stretch of at least `min_length` words and at least three turns of its smallest
    period that cannot be extended. Words lie between blanks, tabs and line ends. `docs` has
    doc_id and text; other columns are ignored. Returns one row per row of `docs`: doc_id, n_words,
    runs (start, length and period in words, by start and period) and collapsed, the words that no
    run holds after its first turn, joined by one space. A null text has no words. A document is
    searched as a whole, with about 4 bytes per word for each doubling up to its longest repeat.
    """
    fields = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_finder(min_length), fields)


def _strongest(runs: Column) -> Column:
    """The run with most turns, the first of equals; null without runs."""

    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest run, and digests of all runs and of the collapsed text."""
    found = collapse_periodic_runs(docs).withColumn("best", _strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
