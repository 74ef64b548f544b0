"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates share a key in one of many hash tables. A key joins two halves, each a few
minimum hashes: with m halves on either side, every pair of them forms a table, so m^2
tables need only 2 m halves computed. Two documents meet if they agree in a half on the
left and in one on the right, so a half that no other document has is dropped before
any key is formed.

Candidates are linked to groups, and inside a group the full shingle sets are compared.
A document that is linked already isn't compared again, so a group gives fewer links
than it has members. Documents with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W
from mixtape.operators.graph import component_labels
from mixtape.session import remove_scratch, scratch_path

HALVES = 14  # on either side of a key
ROWS = 4  # minimum hashes in a half
_CELL = 1_000_000  # shingles of a group that are compared in one task with as many others
_RANDOM = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 2 * HALVES * ROWS + 16, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: W.Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct shingles in ascending order, and where each document's begin.

    A document of fewer words, but not none, has one shingle.
    """
    block = block.lowered()
    words = W.split_words(block)
    hashes, n_words = W.hash_words(block, words), np.diff(words.first)
    sizes = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    first = np.r_[0, np.cumsum(sizes)]
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    values, inner = np.empty(first[-1], np.uint64), np.ones(first[-1], bool)
    inner[first[short]] = False
    values[inner] = W.window_hashes(hashes, words.first, width)[0]
    if len(short):
        length = n_words[short]
        heads = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(heads, length)
        own = hashes[np.repeat(words.first[short], length) + place] * _RANDOM[-16:][place % 16] * (place + 1).astype(np.uint64)
        values[first[short]] = W.mix(np.add.reduceat(own, heads) + length.astype(np.uint64))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[first[:-1][sizes > 0]] = True
    return values[fresh], np.r_[0, np.cumsum(fresh)][first]


def key_halves(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The left and then the right halves of each non-empty set's keys, one row per set."""
    heads = first[:-1][first[1:] > first[:-1]]
    halves = np.zeros((len(heads), 2 * HALVES), np.uint64)
    if len(heads):
        for i in range(2 * HALVES * ROWS):
            least = np.minimum.reduceat(values * _RANDOM[i], heads)
            halves[:, i // ROWS] += W.mix(least) * _RANDOM[i]
    return W.mix(halves + np.arange(2 * HALVES, dtype=np.uint64))


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(np.where(filled, rows.shape[1], 0))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel().view(np.int64)))


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                values, first = shingle_sets(block, width)
                sizes = np.diff(first)
                sums = np.r_[np.uint64(0), np.cumsum(W.mix(values), dtype=np.uint64)]
                digest = W.mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
                own = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["row"], pa.array(sizes), pa.array(digest.view(np.int64)), _lists(key_halves(values, first), sizes > 0)],
                    names=["doc_id", "row", "n_shingles", "digest", "halves"],
                )

    return sketch


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, label) for every class of equal sets that shares a key with another: the group that shared keys lead to.

    `classes` has digest and halves.
    """
    spark = classes.sparkSession
    path = scratch_path(spark, "minhash-keys")
    halves = classes.select("digest", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    sides = halves.join(shared, "half").groupBy("digest").agg(
        F.collect_list(F.when(F.col("place") < HALVES, F.col("half"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= HALVES, F.col("half"))).alias("right"),
    )
    pairs = sides.select("digest", "right", F.explode("left").alias("left")).select("digest", "left", F.explode("right").alias("right"))
    pairs.select("digest", F.xxhash64("left", "right").alias("key")).write.parquet(path)
    keys = spark.read.parquet(path)
    least = keys.groupBy("key").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least < most")
    labels = component_labels(keys.join(least.drop("most"), "key").where("digest <> least").select("digest", "least"))
    remove_scratch(spark, path)
    return labels.union(labels.select("label", "label").distinct())  # the first of a group has no link to follow


def similar_sets(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets whose similarity is `percent` or more: enough to connect all such sets, but not every pair."""
    sizes = np.diff(first)
    left = np.argsort(sizes, kind="stable")  # sets that nothing is linked to yet, by size
    codes, counts = np.unique(values, return_inverse=True, return_counts=True)[1:]
    # A shingle of one set only is in no intersection.
    common = [codes[a:b][counts[codes[a:b]] > 1] for a, b in zip(first[:-1], first[1:])]
    marked = np.zeros(len(counts), bool)
    links: list[tuple[np.ndarray, np.ndarray]] = []

    def flatten() -> tuple[np.ndarray, np.ndarray]:
        parts = [common[i] for i in left]
        return np.concatenate(parts) if parts else codes[:0], np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64)

    flat, ends = flatten()
    while len(left):
        reached, left = [left[0]], left[1:]
        flat, ends = flat[ends[1] :], ends[1:] - ends[1]
        while reached and len(left):
            own = reached.pop()
            size, others = sizes[own], sizes[left]
            # Similar sets have similar sizes.
            low, high = np.searchsorted(others * 100, percent * size), np.searchsorted(others * percent, 100 * size, side="right")
            if low == high:
                continue
            marked[common[own]] = True
            inside = np.r_[0, np.cumsum(marked[flat[ends[low] : ends[high]]])]
            marked[common[own]] = False
            both = inside[ends[low + 1 : high + 1] - ends[low]] - inside[ends[low:high] - ends[low]]
            near = low + np.flatnonzero(100 * both >= percent * (size + others[low:high] - both))
            if len(near):
                links.append((left[near], np.full(len(near), own)))
                reached += left[near].tolist()
                left = np.delete(left, near)
                flat, ends = flatten()
    a, b = zip(*links) if links else ((codes[:0],), (codes[:0],))
    return np.concatenate(a), np.concatenate(b)


def _set_maker(width: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                values, first = shingle_sets(block, width)
                own = batch.slice(block.first, len(block))
                shingles = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [own["digest"], own["label"], own["cells"], shingles], names=["digest", "label", "cells", "shingles"]
                )

    return make


def _linker(percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        digest, lists = table["digest"].to_numpy(), table["shingles"].combine_chunks()
        values = lists.flatten().to_numpy()
        first = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int64)
        a, b = similar_sets(values, first, percent)
        return pa.table({"a": digest[a], "b": digest[b]})

    return link


def similar_classes(docs: DataFrame, classes: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links between classes of the same group whose sets are similar.

    `docs` has row and text, `classes` digest, row and n_shingles, `groups` node and label. The sets of
    a large group are dealt to cells, and every two cells meet in a task of their own.
    """
    members = groups.join(classes, groups.node == classes.digest).select("digest", "row", "label", "n_shingles")
    cells = members.groupBy("label").agg(F.ceil(F.sum("n_shingles") / _CELL).alias("cells"))
    wanted = members.join(cells, "label").select("row", "digest", "label", "cells")
    sets = docs.join(wanted, "row").select("digest", "label", "cells", "text").mapInArrow(
        _set_maker(width), "digest long, label long, cells long, shingles array<long>"
    )
    own = F.pmod(F.xxhash64("digest"), F.col("cells"))
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
    met = dealt.select("digest", "label", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return met.groupBy("label", "low", "high").applyInArrow(_linker(percent), "a long, b long")


def minhash_groups(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents linked by shingle sets of which they share at least `percent` of the union.

    Returns one row per input row: doc_id, n_shingles (distinct ones), component_id (the smallest
    doc_id that links lead to, its own included) and kept, true for the document with that id. Words
    lie between blanks, tabs and line ends, A-Z in lower case. A document of fewer than `width` words
    is one shingle; one without words (null text too) is linked with nothing. A group whose doc_ids are
    all null has a null component_id, and its rows are kept. Repeated rows are kept or not together.
    Other columns are ignored. Two sets at 85 % similarity fail to meet in any hash table once in
    about 15,000 cases; pairs that meet are judged exactly.
    """
    spark = docs.sparkSession
    sketch_path, class_path = scratch_path(spark, "minhash-sketches"), scratch_path(spark, "minhash-classes")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    rows.mapInArrow(
        _sketcher(width), "doc_id long, row long, n_shingles long, digest long, halves array<long>"
    ).write.parquet(sketch_path)
    sketches = spark.read.parquet(sketch_path)
    sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("halves").alias("halves")
    ).write.parquet(class_path)
    classes = spark.read.parquet(class_path)
    labels = component_labels(similar_classes(rows.select("row", "text"), classes, candidate_groups(classes), width, percent))
    labelled = classes.join(labels, classes.digest == labels.node, "left").select("digest", "first", F.coalesce("label", "digest").alias("label"))
    least = labelled.groupBy("label").agg(F.min("first").alias("least"))
    groups = labelled.join(least, "label").select("digest", "least")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return sketches.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
