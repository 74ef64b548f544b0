"""Graph, near-duplicate and itemset results against brute force on small tables."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from mixtape.operators import graph, itemsets
from mixtape.schema import PLAYLIST_RAW
from tests.brute import item_sets, pair_weights
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def history(spark, request):
    return spark.read.schema(PLAYLIST_RAW).parquet(os.path.join(tables(request.param), "playlists.parquet"))


def test_pagerank_matches_power_iteration(history):
    rows = history.collect()
    sets = item_sets(rows, "artist_uri")
    nodes = sorted(set().union(*sets.values()))
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in pair_weights(sets).items():
        w[index[a], index[b]] = w[index[b], index[a]] = c
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = 0.15 / n + 0.85 * (r @ p + r[dangling].sum() / n)
        done = np.abs(nxt - r).sum() < 1e-15
        r = nxt
        if done:
            break
    got = {row.artist_uri: row.pagerank for row in graph.artist_pagerank(history).collect()}
    assert set(got) == set(nodes)
    for a, i in index.items():
        assert abs(got[a] - r[i]) <= 1e-6 * r[i]


def test_components_match_union_find(history):
    rows = history.collect()
    sets = item_sets(rows, "artist_uri")
    nodes = sorted(set().union(*sets.values()))
    parent = {a: a for a in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for (a, b), c in pair_weights(sets).items():
        if c >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list] = {}
    for a in nodes:
        members.setdefault(find(a), []).append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.artist_uri: (r.component, r.size) for r in graph.artist_communities(history).collect()}
    assert got == want


def test_frequent_sets_and_rules_match_brute_force(spark):
    # Made-up playlists: t1 and t2 often together, one playlist without tracks, one repeated row.
    def row(pid, tracks):
        entries = [(i, "a", t, "music:artist:a", t, "music:album:a", 1, "a") for i, t in enumerate(tracks)]
        return (pid, "x", None, "false", 0, len(tracks), 1, 1, 1, None, 1, entries)

    specs = [("1", ["t1", "t2", "t3"]), ("2", ["t1", "t2"]), ("3", ["t1", "t2", "t4"]), ("4", ["t3"]), ("5", []),
             ("5", []), ("6", ["t1", "t1", "t4"]), ("7", ["t2", "t3"])]
    df = spark.createDataFrame([row(p, t) for p, t in specs], PLAYLIST_RAW)
    sets = item_sets(df.collect(), "track_uri")
    n = len(sets)
    min_support = 0.25
    universe = sorted(set().union(*sets.values()))
    counts = {}
    for k in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, k):
            c = sum(1 for s in sets.values() if set(combo) <= s)
            if c / n >= min_support:
                counts[combo] = c
    got = {tuple(r["items"]): (r["size"], r.playlists, r.support) for r in itemsets.frequent_track_sets(df, min_support).collect()}
    assert got == {k: (len(k), c, c / n) for k, c in counts.items()}
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift) for r in itemsets.track_association_rules(df, min_support, 0.1).collect()}
    want_rules = {}
    for s, c in counts.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / counts[x]
            if conf >= 0.1:
                want_rules[(x, y)] = (conf, conf / (counts[(y,)] / n))
    assert set(rules) == set(want_rules)
    for key, (conf, lift) in want_rules.items():
        assert abs(rules[key][0] - conf) < 1e-9 and abs(rules[key][1] - lift) < 1e-9
