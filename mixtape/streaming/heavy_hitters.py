"""Heavy hitters on a stream with bounded memory: a mergeable Misra-Gries summary.

Each micro-batch is counted exactly by Spark (a distributed aggregation), then
merged into a summary of at most `capacity` counters: counters are added, and
if more than `capacity` remain, the (capacity + 1)-th largest value is
subtracted from all of them and the non-positive ones dropped. The summary
also keeps the total count T and the sum D of all subtracted values. For every
item, counter <= true count <= counter + D, and D <= T / (capacity + 1), so
`counter + D` over-estimates by at most T / (capacity + 1).

Summaries are numbered table versions (see `keyed`): micro-batch b reads
version b and writes version b + 1, so a replayed batch rewrites the same
version. The meta row (total and subtracted sum) has a NULL item.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.streaming.keyed import version_path, committed_versions

SUMMARY = "item string, counter bigint, total bigint, subtracted bigint"


def empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(None, None, 0, 0)], SUMMARY)


def merge_counts(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact (item, n) counts into a summary; returns the new summary.

    Only three numbers reach the driver: the previous total and subtracted sum,
    and the cut value, found by a bounded top-(capacity + 1).
    """
    spark = summary.sparkSession
    meta = summary.where(F.col("item").isNull()).select("total", "subtracted").first()
    batch_total = counts.agg(F.sum("n")).first()[0] or 0
    merged = (
        summary.where(F.col("item").isNotNull())
        .select("item", F.col("counter").alias("n"))
        .unionByName(counts.select("item", F.col("n").cast("bigint")))
        .groupBy("item")
        .agg(F.sum("n").cast("bigint").alias("counter"))
    )
    largest = merged.orderBy(F.col("counter").desc()).limit(capacity + 1).agg(
        F.count(F.lit(1)).alias("k"), F.min("counter").alias("smallest")
    ).first()
    cut = largest["smallest"] if largest["k"] > capacity else 0
    kept = merged.where(F.col("counter") > F.lit(cut)).select(
        "item",
        (F.col("counter") - F.lit(cut)).alias("counter"),
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("subtracted"),
    )
    new_meta = spark.createDataFrame([(None, None, meta["total"] + batch_total, meta["subtracted"] + cut)], SUMMARY)
    return kept.unionByName(new_meta)


def summary_batches(root: str, item_col: str, capacity: int) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that counts `item_col` in each batch and merges it into the summary."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = spark.read.schema(SUMMARY).parquet(version_path(root, batch_id))
        counts = batch.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("item")).agg(
            F.count(F.lit(1)).alias("n")
        ).persist()
        try:
            merge_counts(previous, counts, capacity).write.mode("overwrite").parquet(version_path(root, batch_id + 1))
        finally:
            counts.unpersist()

    return apply


def initialise(spark: SparkSession, root: str) -> None:
    if not committed_versions(spark, root):
        empty_summary(spark).write.mode("overwrite").parquet(version_path(root, 0))


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    versions = committed_versions(spark, root)
    return spark.read.schema(SUMMARY).parquet(version_path(root, versions[-1]))


def heavy_hitters(summary: DataFrame, share: float) -> DataFrame:
    """Items whose upper estimate `counter + subtracted` reaches `share` of the total."""
    meta = summary.where(F.col("item").isNull()).select("total", "subtracted").first()
    estimate = F.col("counter") + F.lit(meta["subtracted"])
    counters = summary.where(F.col("item").isNotNull())
    return counters.where(estimate >= F.lit(share * meta["total"])).select("item", estimate.alias("estimate"))
