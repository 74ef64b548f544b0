"""Pack documents into training sequences so that neighbours in a sequence are alike.

A document's token counts are hashed into a vector and projected to three dimensions.
The Hilbert curve through that space gives every document a key; documents near each
other on the curve are near each other in space. Sorted by key, they are laid end to end
and cut into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.tokens import encoded_runs, word_tokenizer
from mixtape.session import scratch_path

_BUCKETS, _DIMENSIONS, _BITS = 1024, 3, 16
_PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
_PROJECTION = np.random.Generator(np.random.PCG64(11)).normal(size=(_BUCKETS, _DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points with `bits` bits per dimension.

    From the highest bit down, each level turns or mirrors the part of space that the
    point lies in; the turned coordinates, Gray-decoded and interleaved, are the distance.
    """
    x = points.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for axis in range(len(x)):
            high = (x[axis] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for level in range(1, bits):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def document_position(ids: np.ndarray) -> np.ndarray:
    """Projected direction of a document's hashed token counts, each coordinate from 0 to 2^16 - 1."""
    bucket = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
    counts = np.sqrt(np.bincount(bucket.astype(np.int64), minlength=_BUCKETS))
    spot = counts @ _PROJECTION / max(np.sqrt(counts @ counts), 1.0)
    return np.minimum((1 << _BITS) / (1 + np.exp(-1.7 * spot)), (1 << _BITS) - 1).astype(np.int64)


Piece = tuple  # doc_id, ids of the document before the piece, ids, ids of the document in all


def fill(pieces: Iterable[Piece], sizes: Iterable[int]) -> Iterator[list[Piece]]:
    """Lay pieces end to end and cut them into sequences of the given sizes; the last one may be shorter."""
    sizes = iter(sizes)
    room, sequence = next(sizes), []
    for doc_id, start, ids, total in pieces:
        at = 0
        while at < len(ids):
            part = ids[at : at + room]
            sequence.append((doc_id, start + at, part, total))
            at, room = at + len(part), room - len(part)
            if not room:
                yield sequence
                room, sequence = next(sizes, 1), []
    if sequence:
        yield sequence


def sequences(pieces: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Full sequences; what is left at the end in falling powers of two, which need no padding."""
    for sequence in fill(pieces, repeat(length)):
        size = sum(len(ids) for _, _, ids, _ in sequence)
        if size == length:
            yield sequence
        else:
            yield from fill(sequence, [1 << bit for bit in reversed(range(size.bit_length())) if size >> bit & 1])


def _packer(length: int, with_ids: bool):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=_PIECES[: len(kinds)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id, 0, np.frombuffer(ids.as_buffer(), "<u4" if wide else "<u2"), ids.as_buffer().size // (4 if wide else 2))
            for batch in batches
            for doc_id, ids, wide in zip(batch["doc_id"].to_pylist(), batch["ids"], batch["wide"].to_pylist())
        )
        rows: list[tuple] = []
        for sequence_id, sequence in enumerate(sequences(documents, length), TaskContext.get().partitionId() << 40):
            offset = 0
            for doc_id, start, ids, total in sequence:
                raw = ids.astype("<u4").tobytes()
                rows.append((doc_id, start, len(ids), zlib.crc32(raw), total, sequence_id, offset, *[raw] * with_ids))
                offset += len(ids)
            if len(rows) >= 4096:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    keeps_spaces: bool = True,
    end_id: int = 1,
    with_ids: bool = True,
    remembered_words: int = 1_000_000,
) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens, alike documents side by side.

    Every document is encoded and followed by `end_id`. `docs` has doc_id and text; other
    columns are ignored, and a null text is empty. One row per piece: doc_id, start (the
    document's ids before it), length, ids_crc32, doc_tokens (ids of the document in all),
    sequence_id, offset (where the piece lies in its sequence) and, with `with_ids`, ids as
    little-endian unsigned 32-bit integers. Each task fills its sequences to the end; only
    its last few are shorter, with a power of two of tokens each. A Python worker keeps the
    ids of up to `remembered_words` words, at about 200 bytes each.
    """
    spark = docs.sparkSession
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path, keeps_spaces, remembered_words)
        for batch in batches:
            doc_ids, rows = batch["doc_id"].to_pylist(), []
            for i, raw in encoded_runs(tokenizer, batch["text"]):
                ids = np.frombuffer(raw + end, "<u4")
                wide = bool(ids.max() > 0xFFFF)
                rows.append((doc_ids[i], document_position(ids), wide, (ids if wide else ids.astype("<u2")).tobytes()))
                if len(rows) == 1000 or i == len(doc_ids) - 1:
                    own_ids, spots, wides, packed = zip(*rows)
                    keys = hilbert_keys(np.array(spots), _BITS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own_ids, pa.int64()), pa.array(keys), pa.array(wides), pa.array(packed, pa.binary())],
                        names=["doc_id", "key", "wide", "ids"],
                    )
                    rows = []

    # Written first: finding the range borders reads the keys, which must not encode the texts a second time.
    path = scratch_path(spark, "encoded-documents")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, key long, wide boolean, ids binary"
    ).write.parquet(path)
    ordered = spark.read.parquet(path).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    fields = ", ".join([f"{name} long" for name in _PIECES[:7]] + ["ids binary"] * with_ids)
    return ordered.mapInArrow(_packer(length, with_ids), fields)
