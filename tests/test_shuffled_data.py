"""Jobs that make many rows of few make them where they are used, and move the few."""

from __future__ import annotations

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from mixtape.operators import  genres, graph
from mixtape.schema import PLAYLIST_RAW


def _history(spark, sets, followers=1000):
    def row(pid, items):
        entries = [(i, x, f"track:{x}", f"artist:{x}", x, "album:a", 1, "a") for i, x in enumerate(items)]
        return (pid, f"title {pid}", None, "false", 0, len(items), 1, 1, followers, None, 1, entries)

    return spark.createDataFrame([row(str(i), s) for i, s in enumerate(sets)], PLAYLIST_RAW)


def _parts(df):
    """The physical plan, cut at its shuffles, the last one first."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")


SETS = [["b", "é", "a", "c"], ["a", "b", "b"], ["é", "c", "a"], ["z"], [], ["a", "Z", "é", "b"], ["z", "a"]]


def test_pagerank_makes_no_pairs(spark):
    # As pairs, this set would have 200 million rows.
    nodes = spark.range(20_001).select(F.col("id").cast("int").alias("node"))
    sets = nodes.where("node < 20000").agg(F.collect_list("node").alias("items"))
    ranks = {r["node"]: r["pagerank"] for r in graph.pagerank(nodes, sets).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and len(ranks) == 20_001
    assert max(ranks.values()) - ranks[0] < 1e-12 < ranks[0] - ranks[20_000]


def test_communities_need_few_links_for_each_artist(spark, monkeypatch):
    groups = [[f"{g}{i:02d}" for i in range(40)] for g in "ab"]
    given, connect = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda nodes, edges: given.append(edges.count()) or connect(nodes, edges))
    got = graph.artist_communities(_history(spark, [*groups * 3, [groups[0][0], groups[1][0]]])).collect()
    assert {tuple(r) for r in got} == {(f"artist:{a}", f"artist:{g[0]}", 40) for g in groups for a in g}
    assert given[0] <= 160  # of 1,560 pairs


def test_explicit_shares_move_only_the_uris_of_entries(spark):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/explicit-{os.urandom(4).hex()}"
    rows = _history(spark, [["a", "b", "a"], ["b", "c", None], []])
    other = rows.where("pid = '0'").withColumn("num_followers", F.lit(5).cast("long"))  # pooled, unlike a repeat
    no_list = rows.where("pid = '2'").withColumn("tracks", F.lit(None).cast(PLAYLIST_RAW["tracks"].dataType))
    rows.unionByName(rows).unionByName(other).unionByName(no_list).write.parquet(path)
    tracks = spark.createDataFrame([("track:a", True), ("track:a", True), ("track:b", False), ("track:c", None)], "track_uri string, explicit boolean")
    found = genres.explicit_share_per_playlist(spark.read.schema(PLAYLIST_RAW).parquet(path), tracks)
    assert {tuple(r) for r in found.collect()} == {("0", 6, 6, 4, 4 / 6), ("1", 3, 1, 0, 0.0)}
    dedup = next(p for p in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "AS _digest" in p)
    assert "struct(track_uri, tracks#" in dedup and not re.search(r", tracks#\d+\]", dedup)
