"""Words of whole text columns as numpy arrays, read straight from Arrow string buffers.

The helpers work on a block of documents at once: word borders come from one
table lookup per byte, and every word gets a 64-bit hash from prefix sums, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _byte_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


# Words between blanks and line ends: every byte but space and \t \n \v \f \r.
BETWEEN_SPACES = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words of digits, letters a-z and anything outside ASCII; text must be in lower case.
LETTERS_AND_DIGITS = _byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Consecutive documents: their UTF-8 bytes, and where each of them starts."""

    first: int  # row of the first document in its batch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # n + 1 byte offsets into data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same documents with A-Z in lower case."""
        return Block(self.first, _LOWER[self.data], self.offsets)

    def single_spaced(self, is_word: np.ndarray) -> Block:
        """The same words with one space after each of them and nothing else between."""
        inside = is_word[self.data]
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        heads = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        keep[heads] = inside[heads]
        kept = np.zeros(len(keep) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        return Block(self.first, np.where(inside, self.data, np.uint8(0x20))[keep], kept[self.offsets])


@dataclass
class Words:
    """Words of a block: byte spans, and the range of words of each document."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1: words of document i are first[i] to first[i + 1]


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents of about `size` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, where, values = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def split_words(block: Block, is_word: np.ndarray = BETWEEN_SPACES) -> Words:
    """Maximal runs of word bytes inside each document."""
    inside = is_word[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = block.offsets[1:] > block.offsets[:-1]
    heads, tails = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, block.offsets))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE and its inverse modulo 2^64, to the powers 0 .. n - 1."""
    if len(_powers[0]) < n:
        size = -(-n // (1 << 18)) << 18
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def hash_words(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal in every process and block."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[block.data] * up[: len(block.data)], out=sums[1:], dtype=np.uint64)
    return mix((sums[words.end] - sums[words.start]) * down[words.start])


def hash_text_words(texts: list[str], is_word: np.ndarray, lower: bool = False) -> list[np.ndarray]:
    """Word hashes of each text, as `hash_words` gives them."""
    out: list[np.ndarray] = []
    for block in blocks(pa.array(texts, pa.string())):
        block = block.lowered() if lower else block
        words = split_words(block, is_word)
        hashes = hash_words(block, words)
        out += [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    return out


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `width` consecutive words that lie in one document.

    Returns (hash, index of the window's first word).
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, width, dtype=np.uint64) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total += hashes[j : j + n] * factors[j]
    room = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n) >= width
    return mix(total[room]), np.flatnonzero(room)
