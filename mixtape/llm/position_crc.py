"""CRC-32 of many overlapping spans of a buffer at once.

CRC-32 is linear over XOR: a span's checksum is the XOR of one contribution per byte,
which depends only on the byte and on its distance from the span's end, and of a
constant for the span's length. Contributions are looked up in a table of distances.
A span longer than the table is cut into blocks from its end; each block's sum is
then moved on by the whole blocks behind it.
"""

from __future__ import annotations

from functools import cache

import numpy as np

DISTANCES = 128  # rows of the contribution table, which is also the size of a block; a power of two
_POLYNOMIAL = 0xEDB88320


def _byte_steps() -> np.ndarray:
    """What shifting one byte out of the checksum register adds to it."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table


def _contributions() -> np.ndarray:
    table = np.empty((DISTANCES, 256), np.uint32)
    table[0] = steps = _byte_steps()
    for distance in range(1, DISTANCES):
        before = table[distance - 1]
        table[distance] = before >> 8 ^ steps[before & 0xFF]
    return table


_TABLE = _contributions().ravel()


@cache
def _advance(power: int) -> np.ndarray:
    """Tables that move a checksum on by 2^power zero bytes: one row for each of its four bytes."""
    if power == 0:
        rows, steps = np.arange(256, dtype=np.uint32)[None] << np.array([[0], [8], [16], [24]], np.uint32), _byte_steps()
        return rows >> 8 ^ steps[rows & 0xFF]
    half = _advance(power - 1)
    return _apply(half, half)


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return tables[0][values & 0xFF] ^ tables[1][values >> 8 & 0xFF] ^ tables[2][values >> 16 & 0xFF] ^ tables[3][values >> 24]


def _moved_on(values: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Checksums after `zeros` more zero bytes each."""
    values = values.copy()
    for power in range(int(zeros.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(zeros >> power & 1)
        values[chosen] = _apply(_advance(power), values[chosen])
    return values


@cache
def _length_constants(power: int) -> np.ndarray:
    """The part of the checksum that only a span's length decides, for lengths under 2^power."""
    lengths = np.arange(1 << power)
    return ~_moved_on(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)


def _constant_of(lengths: np.ndarray) -> np.ndarray:
    short = _length_constants(12)
    out = short[np.minimum(lengths, len(short) - 1)]
    long = np.flatnonzero(lengths >= len(short))
    if len(long):
        out[long] = ~_moved_on(np.full(len(long), 0xFFFFFFFF, np.uint32), lengths[long])
    return out


def span_crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for spans in ascending order, none of them empty, with a gap after each."""
    if not len(start):
        return np.zeros(0, np.uint32)
    size = end - start
    blocks = (size + DISTANCES - 1) // DISTANCES
    # Each byte's distance from the end of its block. Bytes between spans get one too; their sums are not used.
    kind = np.int32 if end[-1] < 1 << 31 else np.int64
    at = np.repeat((end - 1).astype(kind), np.diff(np.r_[start, end[-1]]))
    at -= np.arange(start[0], end[-1], dtype=kind)
    at &= DISTANCES - 1
    at <<= 8
    at |= data[start[0] : end[-1]]
    given = _TABLE[at]
    if blocks.max() == 1:
        cuts = np.stack([start, end], axis=1).ravel()[:-1] - start[0]
        return np.bitwise_xor.reduceat(given, cuts)[::2] ^ _constant_of(size)
    # Blocks of a span from its first to its last; the first may be short.
    heads = np.cumsum(blocks) - blocks
    behind = np.repeat(blocks, blocks) - 1 - (np.arange(blocks.sum()) - np.repeat(heads, blocks))
    last = np.repeat(end, blocks) - behind * DISTANCES
    first = np.maximum(last - DISTANCES, np.repeat(start, blocks))
    cuts = np.stack([first, last], axis=1).ravel()[:-1] - start[0]
    # A cut that equals the next one would give a single byte, not an empty sum: only every other sum is read.
    sums = np.bitwise_xor.reduceat(given, cuts)[::2]
    return np.bitwise_xor.reduceat(_moved_on(sums, behind * DISTANCES), heads) ^ _constant_of(size)
