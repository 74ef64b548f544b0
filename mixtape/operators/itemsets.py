"""Frequent track sets and association rules with Spark's parallel FP-Growth.

Transactions are the track sets of all pids (empty for a playlist without
tracks, so that support is relative to every playlist). FP-Growth gathers only
the frequent single items on the driver; at support s there are at most
(average set size / s) of them, a bound independent of the number of playlists.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.operators.cooccurrence import item_pids


def track_transactions(df: DataFrame) -> DataFrame:
    """(pid, items): each pid's distinct non-null track URIs, an empty array when it has none."""
    sets = item_pids(df, "track_uri").distinct().groupBy("pid").agg(F.collect_list("item").alias("items"))
    all_pids = df.select("pid").distinct()
    return all_pids.join(sets, "pid", "left").select("pid", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def fit_track_sets(df: DataFrame, min_support: float = 0.005, min_confidence: float = 0.1, partitions: int | None = None):
    """Fit FP-Growth on the track transactions; returns (model, number of transactions)."""
    transactions = track_transactions(df)
    n = transactions.count()
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if partitions:
        fp = fp.setNumPartitions(int(partitions))
    return fp.fit(transactions), n


def frequent_track_sets(df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every track set held by at least `min_support` of all playlists, with its count and support."""
    model, n = fit_track_sets(df, min_support)
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("playlists"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )
    return sets.where(F.col("playlists") >= F.lit(min_support) * F.lit(n))


def track_association_rules(df: DataFrame, min_support: float = 0.005, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y from the frequent track sets, with support, confidence and lift."""
    model, n = fit_track_sets(df, min_support, min_confidence)
    rules = model.associationRules.where(F.size("consequent") == 1)
    return rules.where(F.col("confidence") >= min_confidence).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
