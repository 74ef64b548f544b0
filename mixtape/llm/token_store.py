"""Token ids in shards that give access to any token without decoding a block.

Ids are cut into chunks of eight bits. Level 0 has the lowest chunk of every id; a bitmap
beside it marks ids that go on, and their next chunks lie together in level 1, and so on.
The place of an id in the next level is its rank among the marked ones, read from a
directory of counts and the bits since the last of them.

A shard is one binary value: the number of levels, then for each level the number of its
chunks, the chunks, the bitmap and the directory, all little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.llm.tokens import encoded_runs, word_tokenizer

_STEP = 512  # bits between two counts of the directory
_SHARD_TOKENS = 1 << 20


def pack_ids(ids: np.ndarray) -> bytes:
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        counts = np.r_[0, np.cumsum(more)][::_STEP].astype("<u4")
        levels.append(np.uint64(len(rest)).tobytes() + (rest & 0xFF).astype(np.uint8).tobytes() + bitmap.tobytes() + counts.tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return bytes([len(levels)]) + b"".join(levels)


class PackedIds:
    """Read access to the ids of a shard."""

    def __init__(self, packed: bytes):
        self.levels, at = [], 1
        for _ in range(packed[0]):
            n = int(np.frombuffer(packed, "<u8", 1, at)[0])
            parts, at = [], at + 8
            for kind, size in ((np.uint8, n), (np.uint8, -(-n // 8)), ("<u4", n // _STEP + 1)):
                parts.append(np.frombuffer(packed, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, at: int) -> int:
        _, bitmap, counts = self.levels[level]
        start = at // _STEP
        bits = np.unpackbits(bitmap[start * _STEP // 8 : -(-at // 8)], count=at - start * _STEP, bitorder="little")
        return int(counts[start]) + int(bits.sum())

    def __getitem__(self, at: int) -> int:
        return int(self.span(at, at + 1)[0])

    def span(self, start: int, end: int) -> np.ndarray:
        """Ids from start to end; at every level they lie side by side."""
        out, where, shift = np.zeros(end - start, np.uint32), np.arange(end - start), 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            out[where] |= chunks[start:end].astype(np.uint32) << np.uint32(shift)
            bits = np.unpackbits(bitmap[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
            where, shift = where[bits.astype(bool)], shift + 8
            if not len(where):
                break
            start = self._rank(level, start)
            end = start + len(where)
        return out


_SHARDS = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
_SHARDS_DDL = "part int, first long, doc_ids array<long>, lengths array<long>, ids binary"


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, keeps_spaces: bool = False, end_id: int = 1) -> None:
    """Encode every text and store the ids, each document's followed by `end_id`, in ascending order of doc_id.

    `docs` has doc_id and text; other columns are ignored. A null text is empty and gets
    the end id only. Rows without a doc_id come first; the order of rows that share one is
    open. `path` is a new folder of Parquet files, whose rows are shards of whole documents.
    """
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, first = word_tokenizer(tokenizer_path, keeps_spaces), TaskContext.get().partitionId(), 0

        def shard(doc_ids, texts):
            packed = pack_ids(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts], "ids": packed}
            return pa.RecordBatch.from_pylist([row], _SHARDS)

        held_ids, held = [], []
        size = 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for i, ids in encoded_runs(tokenizer, batch["text"]):
                held_ids.append(doc_ids[i])
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= _SHARD_TOKENS:
                    yield shard(held_ids, held)
                    first, size, held_ids, held = first + size, 0, [], []
        if held:
            yield shard(held_ids, held)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SHARDS_DDL).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the whole store), n_tokens and ids_crc32.

    With `with_ids` there is also ids, little-endian unsigned 32-bit integers as binary.
    """
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before, total = {}, 0
    for row in sizes.orderBy("part").toLocalIterator():  # one row for each task that wrote
        before[row["part"]], total = total, total + row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                part, first, doc_ids, lengths, packed = (column[shard].as_py() for column in batch.columns)
                ids = PackedIds(packed)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                texts = [ids.span(a, b).astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": pa.array(starts + first + before[part]),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(texts, pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    fields = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return shards.select("part", "first", "doc_ids", "lengths", "ids").mapInArrow(decode, fields)
