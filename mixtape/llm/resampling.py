"""Draw documents in proportion to how much they resemble a target text.

Each run of one to three words is a feature, filed under one of a fixed number of
buckets. A bucket's gain is the logarithm of how much more frequent it is in the target
than in the corpus, and a document weighs the sum of its features' gains. Adding Gumbel
noise to the weights and keeping the highest scores draws documents without
replacement, with odds that follow the weights.

The corpus is read twice: once to count its buckets, once to weigh its documents. Only
ids and numbers are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W
from mixtape.llm.position_crc import span_crc32
from mixtape.session import remove_scratch, scratch_path

WIDEST = 3  # words of the longest feature
_ROWS_BITS = 33  # monotonically_increasing_id counts rows of a partition in its lower 33 bits


def features(block: W.Block, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each document of a block, and (document, bucket) of its features in several arrays.

    Consecutive features overlap, so those of one width are taken in as many passes,
    each over features that lie side by side.
    """
    block = block.lowered().single_spaced(W.LETTERS_AND_DIGITS)
    words = W.split_words(block, W.LETTERS_AND_DIGITS)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(block)), n_words)

    def passes() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width in range(1, WIDEST + 1):
            for shift in range(width):
                at = np.arange(shift, len(owner) - width + 1, width)
                at = at[owner[at] == owner[at + width - 1]]
                yield owner[at], span_crc32(block.data, words.start[at], words.end[at + width - 1]) % np.uint32(buckets)

    return n_words, passes()


def _counter(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                for _, found in features(block, buckets)[1]:
                    counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, buckets: int) -> list[int]:
    """How many features of all texts fall in each bucket."""
    counted = texts.select("text").mapInArrow(_counter(buckets), "bucket long, n long")
    counts = [0] * buckets
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of the corpus, one added to every count."""
    n_corpus, n_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([floor(1000 * log((t + 1) * n_corpus / ((s + 1) * n_target))) for s, t in zip(corpus, target)])


def _weigher(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
            for block in W.blocks(batch["text"]):
                n_words, n_features, weight = (c[block.first : block.first + len(block)] for c in columns)
                n_words[:], found = features(block, len(gains))
                for owner, bucket in found:
                    n_features += np.bincount(owner, minlength=len(block))
                    weight += np.bincount(owner, gains[bucket], len(block)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    return weigh


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable, from a hash of the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw `percent` of the documents of at least `min_words` words, those like `target` likelier than others.

    `docs` has doc_id and text, `target` has text; other columns are ignored. Returns one row per
    row of `docs`: doc_id, n_features, weight, score and rank, which is 1 for the highest score
    drawn and null for documents not drawn. Equal scores rank by doc_id, null last. Words are runs
    of letters, digits and characters outside ASCII, A-Z in lower case. A null or empty text has
    no features and weighs 0; an empty target is alike to all buckets.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    # Written first: finding the range borders of the sort reads the scores, which must not weigh the texts again.
    scored_path, ranked_path = scratch_path(spark, "scored-documents"), scratch_path(spark, "ranked-documents")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigher(gains), "doc_id long, n_words long, n_features long, weight long"
    ).withColumn("score", F.col("weight") + _noise(seed)).write.parquet(scored_path)
    # Sorted over all partitions: a row's place is its place in its partition after all rows of those before.
    eligible = F.col("n_words") >= min_words
    spark.read.parquet(scored_path).orderBy(eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id")).withColumn(
        "place", F.monotonically_increasing_id()
    ).write.parquet(ranked_path)
    remove_scratch(spark, scored_path)
    ranked = spark.read.parquet(ranked_path).withColumn("part", F.shiftright("place", _ROWS_BITS))
    # One row per partition of the sort.
    parts = sorted(ranked.groupBy("part").agg(F.count(F.lit(1)), F.count_if(eligible)).collect())
    n_drawn = percent * sum(n for _, _, n in parts) // 100
    before, rows = [], 0
    for part, n, _ in parts:
        before.append((part, rows))
        rows += n
    offsets = F.broadcast(spark.createDataFrame(before, "part long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << _ROWS_BITS) - 1)) + 1
    return ranked.join(offsets, "part", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= n_drawn, rank).alias("rank")
    )
