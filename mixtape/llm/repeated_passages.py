"""Remove passages that an earlier document already holds.

A window is a fixed number of consecutive words. Two passes find the windows
that occur in several documents:

1. Every task sketches the windows of its documents in a count-min sketch: rows
   of counters, each window adding to one counter per row. The sketches are
   merged by counter range. A merged counter never falls short of a window's
   true document count, so no repeated window is lost.
2. Only windows whose counters all reached two are grouped by their hash. Each
   task first settles repeats among its own documents and sends one document
   per window, so a passage found in a third of the corpus costs one row per
   task and not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W

_SLOT_BITS = 24  # counters merged by one slot: 2^24
_GROUP_BYTES = 32 << 20  # text bytes whose windows meet in one group of the exact pass


def _counters(hashes: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    return (W.mix(hashes + np.uint64(row)) >> np.uint64(64 - width_bits)).astype(np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted distinct integers as one-byte gaps, 255 adding to the next gap; sparse ones as plain 32-bit values."""
    gaps = np.diff(values, prepend=0)
    jumps = gaps // 255
    if jumps.sum() > 3 * len(values):
        return b"\1" + values.astype("<u4").tobytes()
    out = np.full(len(values) + int(jumps.sum()), 255, np.uint8)
    out[np.cumsum(jumps + 1) - 1] = gaps % 255
    return b"\0" + out.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    if packed[:1] == b"\1":
        return np.frombuffer(packed, "<u4", offset=1).astype(np.int64)
    gaps = np.frombuffer(packed, np.uint8, offset=1)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def _by_slot(counters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    slots = counters >> _SLOT_BITS
    cuts = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(slots[a]), counters[a:b] & ((1 << _SLOT_BITS) - 1)


def _sketcher(window: int, width_bits: int, depth: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in W.blocks(batch["text"]):
                found = W.split_words(block)
                hashes, at = W.window_hashes(W.hash_words(block, found), found.first, window)
                parts.append((hashes, block.first + np.searchsorted(found.first, at, side="right")))
            if not sum(len(hashes) for hashes, _ in parts):
                continue
            hashes, owner = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            heads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            several = owner[heads] != owner[np.r_[heads[1:], len(hashes)] - 1]
            hashes = hashes[heads]
            rows = []
            for row in range(depth):
                counters = _counters(hashes, row, width_bits)
                order = np.argsort(counters)
                seen = counters[order]
                first = np.flatnonzero(np.r_[True, seen[1:] != seen[:-1]])
                twice = np.logical_or.reduceat(several[order], first) | (np.diff(np.r_[first, len(seen)]) > 1)
                seen = seen[first]
                rows += [(row, slot, pack_sorted(part), False) for slot, part in _by_slot(seen)]
                rows += [(row, slot, pack_sorted(part), True) for slot, part in _by_slot(seen[twice])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.bool_()))],
                names=["row", "slot", "counters", "twice"],
            )

    return sketch


_MERGED = pa.schema([("row", pa.int32()), ("slot", pa.int32()), ("bits", pa.binary())])


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in batch.to_pylist():
            key = part["row"], part["slot"]
            if key not in planes:
                planes[key] = np.zeros(1 << _SLOT_BITS, bool), np.zeros(1 << _SLOT_BITS, bool)
            once, twice = planes[key]
            counters = unpack_sorted(part["counters"])
            if part["twice"]:
                twice[counters] = True
            else:
                twice[counters[once[counters]]] = True
                once[counters] = True
    for (row, slot), (_, twice) in planes.items():
        bits = np.packbits(twice, bitorder="little").tobytes()
        yield pa.RecordBatch.from_pylist([{"row": row, "slot": slot, "bits": bits}], _MERGED)


def repeated_counters(docs: DataFrame, window: int, width_bits: int = 28, depth: int = 2) -> np.ndarray:
    """Bit rows of the merged sketch: set where a counter reached two.

    The result has depth x 2^width_bits bits whatever the corpus holds (64 MB by
    default), so it can be handed to every task.
    """
    slots = depth << max(0, width_bits - _SLOT_BITS)
    merged = (
        docs.select("text")
        .mapInArrow(_sketcher(window, width_bits, depth), "row int, slot int, counters binary, twice boolean")
        .repartition(slots, "row", "slot")
        .mapInArrow(_merge_sketches, "row int, slot int, bits binary")
    )
    size = (1 << width_bits) // 8
    bits = np.zeros((depth, max(size, (1 << _SLOT_BITS) // 8)), np.uint8)
    for part in merged.toLocalIterator():
        at = part["slot"] << (_SLOT_BITS - 3)
        bits[part["row"], at : at + (1 << _SLOT_BITS) // 8] = np.frombuffer(part["bits"], np.uint8)
    return bits[:, :size]


_CANDIDATES = pa.schema(
    [("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "owners", "starts", "ids", "rows")), ("settled", pa.bool_())]
)
_CANDIDATES_DDL = "bucket int, keys binary, owners binary, starts binary, ids binary, rows binary, settled boolean"


def _candidate_finder(bits, window: int, width_bits: int, buckets: int):
    def rows_of(bucket, keys, tails, owner, starts, ids, rows, settled):
        used, owner = np.unique(owner, return_inverse=True)
        return {
            "bucket": bucket,
            "keys": keys.tobytes() + tails.tobytes(),
            "owners": owner.astype("<u4").tobytes(),
            "starts": starts.astype("<u4").tobytes(),
            "ids": ids[used].tobytes(),
            "rows": rows[used].tobytes(),
            "settled": settled,
        }

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = bits.value
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            ids, rows = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "row_key"))
            parts = []
            for block in W.blocks(batch["text"]):
                found = W.split_words(block)
                hashed = W.hash_words(block, found)
                hashes, at = W.window_hashes(hashed, found.first, window)
                often = np.ones(len(hashes), bool)
                for row in range(len(sketch)):
                    counters = _counters(hashes, row, width_bits)
                    often &= (sketch[row][counters >> 3] >> (counters & 7).astype(np.uint8) & 1).astype(bool)
                second, _ = W.window_hashes(hashed, found.first, window, seed=1)
                at = at[often]
                doc = np.searchsorted(found.first, at, side="right") - 1
                parts.append((hashes[often], (second[often] >> np.uint64(32)).astype("<u4"), doc + block.first, at - found.first[doc]))
            if not sum(len(p[0]) for p in parts):
                continue
            keys, tails, owner, starts = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((ids[owner], tails, keys))
            keys, tails, owner, starts = keys[order], tails[order], owner[order], starts[order]
            heads = np.r_[True, (keys[1:] != keys[:-1]) | (tails[1:] != tails[:-1])]
            least = ids[owner][heads][np.cumsum(heads) - 1]
            later = ids[owner] > least
            none = np.zeros(0, np.uint64), np.zeros(0, "<u4")
            out = [rows_of(int(rows[owner[later][0]]) % buckets, *none, owner[later], starts[later], ids, rows, True)] if later.any() else []
            keys, tails, owner, starts = (c[~later] for c in (keys, tails, owner, starts))
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[k] : cuts[k + 1]]
                out.append(rows_of(int(k), keys[own], tails[own], owner[own], starts[own], ids, rows, False))
            for i in range(0, len(out), 64):
                yield pa.RecordBatch.from_pylist(out[i : i + 64], _CANDIDATES)

    return find


def _settle(table: pa.Table) -> pa.Table:
    """Of one bucket: the windows that an earlier document holds too, packed by groups of document rows."""
    keys, tails, ids, rows, starts, done = [], [], [], [], [], []
    for part in table.to_pylist():
        owner, own_starts = np.frombuffer(part["owners"], "<u4"), np.frombuffer(part["starts"], "<u4")
        row = np.frombuffer(part["rows"], np.int64)[owner]
        if part["settled"]:
            done.append((row, own_starts))
            continue
        n = len(owner)
        keys.append(np.frombuffer(part["keys"], np.uint64, n))
        tails.append(np.frombuffer(part["keys"], "<u4", n, offset=8 * n))
        ids.append(np.frombuffer(part["ids"], np.int64)[owner])
        rows.append(row)
        starts.append(own_starts)
    if keys:
        key, tail, doc, row, start = (np.concatenate(c) for c in (keys, tails, ids, rows, starts))
        order = np.lexsort((doc, tail, key))
        key, tail, doc = key[order], tail[order], doc[order]
        heads = np.r_[True, (key[1:] != key[:-1]) | (tail[1:] != tail[:-1])]
        later = doc > doc[heads][np.cumsum(heads) - 1]
        done.append((row[order][later], start[order][later]))
    row, start = (np.concatenate(c) for c in zip(*done))
    groups = table["groups"][0].as_py()
    order = np.lexsort((start, row, row % groups))
    row, start = row[order], start[order]
    cuts = np.searchsorted(row % groups, np.arange(groups + 1))
    filled = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "rows_group": pa.array(filled, pa.int32()),
            "rows": pa.array([row[cuts[k] : cuts[k + 1]].tobytes() for k in filled], pa.binary()),
            "starts": pa.array([start[cuts[k] : cuts[k + 1]].tobytes() for k in filled], pa.binary()),
        }
    )


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document row of a group: where its removed windows start."""
    row = np.concatenate([np.frombuffer(b, np.int64) for b in table["rows"].to_pylist()])
    start = np.concatenate([np.frombuffer(b, "<u4") for b in table["starts"].to_pylist()])
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    cuts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(row)], pa.int32()), pa.array(start.astype(np.int32)))
    return pa.table({"row_key": pa.array(row[cuts]), "starts": lists})


def _remover(window: int):
    import hashlib

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["starts"].to_pylist()
            n_words, n_removed, kept_text = [], [], []
            for block in W.blocks(batch["text"]):
                found = W.split_words(block)
                data = block.data.tobytes()
                for i in range(len(block)):
                    a, b = int(found.first[i]), int(found.first[i + 1])
                    steps = np.zeros(b - a + 1, np.int64)
                    starts = np.asarray(lists[block.first + i] or (), np.int64)
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + window, -1)
                    keep = np.cumsum(steps)[: b - a] == 0
                    spans = zip(found.start[a:b][keep].tolist(), found.end[a:b][keep].tolist())
                    n_words.append(b - a)
                    n_removed.append(int(b - a - keep.sum()))
                    kept_text.append(b" ".join([data[s:e] for s, e in spans]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in kept_text], pa.string()),
                    pa.array(kept_text, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 13, width_bits: int = 28, depth: int = 2) -> DataFrame:
    """Drop every word covered by a window that starts in a document with a smaller doc_id too.

    Words lie between blanks, tabs and line ends. `docs` needs doc_id (integer) and
    text; other columns are ignored. Returns one row per input row: doc_id, n_words,
    n_removed, kept_sha256 and kept (the words left, joined by one space).

    Null texts have no words. Rows without a doc_id come before and after no other
    and keep every word. Rows that share a doc_id don't shorten each other.

    The sketch has depth x 2^width_bits bits. On a corpus with many more windows than
    counters it lets more unrepeated windows through to the exact pass, which changes
    the cost but never the result; raise width_bits there.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // _GROUP_BYTES + 1)
    bits = spark.sparkContext.broadcast(repeated_counters(docs, window, width_bits, depth))
    removed = (
        docs.mapInArrow(_candidate_finder(bits, window, width_bits, buckets), _CANDIDATES_DDL)
        .withColumn("groups", F.lit(buckets))
        .groupBy("bucket")
        .applyInArrow(_settle, "rows_group int, rows binary, starts binary")
        .groupBy("rows_group")
        .applyInArrow(_gather, "row_key long, starts array<int>")
    )
    return (
        docs.join(removed, "row_key", "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(_remover(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
    )
