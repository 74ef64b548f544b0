"""Near-duplicate documents by SimHash fingerprints compared in bit planes.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Documents whose fingerprints differ in few bits are linked, and
links are followed to whole groups.

Fingerprints that differ in at most r bits agree in at least m - r of any m blocks
of bits. Equal fingerprints are merged first; the rest meet in buckets keyed by
m - r blocks. Inside a bucket the fingerprints are stored bit plane by bit plane, so
one bitwise operation updates the distances to 64 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W
from mixtape.operators.graph import component_labels
from mixtape.session import scratch_path

BITS = 64
_BUCKET = 512  # fingerprints that a bucket is meant to hold
_CELL = 4096  # fingerprints of a fuller bucket that are compared in one task
_SEED = 42


def fingerprints(block: W.Block, shingle: int) -> np.ndarray:
    """SimHash of each document of a block, as unsigned 64-bit integers."""
    block = block.lowered().single_spaced(W.BETWEEN_SPACES)
    words = W.split_words(block)
    out = np.zeros(len(block), np.uint64)
    counts = np.diff(words.first)
    # The shingle that starts at a word ends shingle - 1 words later, or at the last word of a shorter document.
    n_shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    filled = np.flatnonzero(n_shingles)
    if not len(filled):
        return out
    heads = np.r_[0, np.cumsum(n_shingles[filled])]
    at = np.arange(heads[-1]) + np.repeat(words.first[:-1][filled] - heads[:-1], n_shingles[filled])
    last = np.minimum(at + shingle, np.repeat(words.first[1:][filled], n_shingles[filled])) - 1
    data, digest = block.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], _SEED) for a, b in zip(words.start[at].tolist(), words.end[last].tolist())), np.uint64, len(at))
    for i in range(0, len(filled), 256):
        own = hashes[heads[i] : heads[min(i + 256, len(filled))]]
        bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = heads[i : i + 256][: len(filled) - i] - heads[i]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        majority = 2 * ones > n_shingles[filled[i : i + 256], None]
        out[filled[i : i + 256]] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def near_rows(prints: np.ndarray, radius: int) -> np.ndarray:
    """Adjacency of fingerprints within `radius` bits: one row of packed bits for each, itself included.

    A row is no longer compared with a block of 64 fingerprints once all of them are too far from it.
    """
    n = len(prints)
    lanes = -(-n // 64) * 64
    bits = np.zeros((BITS, lanes), np.uint8)
    bits[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    n_counters = radius.bit_length()
    near = np.zeros((n, lanes // 64), np.uint64)
    for i in range(0, n, 256):
        own = prints[i : i + 256]
        beyond = np.zeros((len(own), lanes // 64), np.uint64)
        counters = [np.zeros_like(beyond) for _ in range(n_counters)]
        # Row and block of the 64 lanes that are still compared; all of them at first.
        left = None
        for b in range(BITS):
            flip = np.uint64(0) - (own >> np.uint64(b) & np.uint64(1))
            carry = planes[b] ^ flip[:, None] if left is None else planes[b][left[1]] ^ flip[left[0]]
            for c in counters:
                carry, c[...] = carry & c, carry ^ c
            beyond |= carry
            if b % 8 == 7 and b < BITS - 1:
                near_any = (beyond | _above(counters, radius)) != ~np.uint64(0)
                if not near_any.all():
                    left = np.nonzero(near_any) if left is None else tuple(x[near_any] for x in left)
                    beyond, counters = beyond[near_any], [c[near_any] for c in counters]
        found = ~(beyond | _above(counters, radius))
        if left is None:
            near[i : i + 256] = found
        else:
            near[i + left[0], left[1]] = found
    if lanes > n:
        near[:, -1] &= np.uint64((1 << (n % 64)) - 1)
    return near


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is over `radius`, compared from the highest bit down."""
    over, same = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same &= counters[k]
        else:
            over |= same & counters[k]
            same &= ~counters[k]
    return over


def _linker(radius: int):
    def link(table: pa.Table) -> pa.Table:
        """Each fingerprint of a bucket with the first of those it is linked to inside the bucket."""
        prints = np.unique(table["fingerprint"].to_numpy()).view(np.uint64)
        near = near_rows(prints, radius)
        seen, pairs = np.zeros(near.shape[1], np.uint64), []
        for i in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
            if seen[i // 64] >> np.uint64(i % 64) & np.uint64(1):
                continue
            group, fresh = near[i].copy(), near[i]
            while fresh.any():
                found = np.bitwise_or.reduce(near[np.flatnonzero(np.unpackbits(fresh.view(np.uint8), bitorder="little"))])
                fresh = found & ~group
                group |= found
            seen |= group
            members = np.flatnonzero(np.unpackbits(group.view(np.uint8), bitorder="little"))
            pairs.append((prints[members[1:]], np.full(len(members) - 1, prints[members[0]])))
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.uint64),) * 2
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return link


def _bucket_keys(n: int, radius: int) -> list:
    """Column expressions of the buckets of a fingerprint, for n fingerprints in all."""
    wanted = max(0, ceil(log2(max(n, 1) / _BUCKET)))
    m = next((m for m in range(radius + 1, 2 * radius + 1) if (m - radius) * (BITS // m) >= wanted), 2 * radius + 1)
    width = BITS // m
    keys = []
    for k, chosen in enumerate(combinations(range(m), m - radius)):
        key = F.lit(0).cast("long")
        for block in chosen:
            part = F.shiftrightunsigned("fingerprint", block * width).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keep = min(wanted, width * len(chosen))
        keys.append(F.struct(F.lit(k).alias("band"), key.bitwiseAND(F.lit((1 << keep) - 1)).alias("key")))
    return keys


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """(a, b): links that connect all fingerprints within `radius` bits of each other, but not every pair.

    `prints` has one column, fingerprint, of distinct values. Over-full buckets are
    cut into cells, and every two cells of a bucket meet in a task of their own.
    """
    keys = _bucket_keys(prints.count(), radius)
    filed = prints.select("fingerprint", F.inline(F.array(*keys)))
    cells = filed.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / _CELL).alias("cells")).where("cells > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cells"))
    other = F.explode(F.when(F.col("cells").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
    dealt = (
        filed.join(cells, ["band", "key"], "left")
        .select("fingerprint", "band", "key", F.coalesce(own, F.lit(0).cast("long")).alias("own"), other.alias("other"))
        .select("fingerprint", "band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return dealt.groupBy("band", "key", "low", "high").applyInArrow(_linker(radius), "a long, b long")


def _fingerprinter(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(block, shingle) for block in W.blocks(batch["text"])]
            prints = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return run


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most `radius` bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links lead to. Words lie between blanks,
    tabs and line ends, A-Z in lower case. A document of fewer than `shingle` words is
    one shingle; one without words (null text too) has fingerprint zero and is linked
    like any other. A group whose doc_ids are all null has a null component_id. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _fingerprinter(shingle), "doc_id long, fingerprint long"
    ).write.parquet(path)
    printed = spark.read.parquet(path)
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(fingerprint_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(labels, distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.join(least, "label").select("fingerprint", "component_id")
    return printed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
