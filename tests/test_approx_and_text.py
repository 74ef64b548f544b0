"""Approximate results within their error bounds; folded keys against Python."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from mixtape.operators import text
from mixtape.schema import PLAYLIST_RAW
from mixtape.sources.messages import decode_messages, read_message_table
from mixtape.streaming import queries as Q
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def _history(spark, folder):
    return spark.read.schema(PLAYLIST_RAW).parquet(os.path.join(folder, "playlists.parquet"))


def _within(estimates: dict, exact: dict):
    assert set(estimates) == set(exact)
    assert all(estimates[k] == 0 for k in exact if exact[k] == 0)
    ratios = [abs(estimates[k] - exact[k]) / exact[k] for k in exact if exact[k] > 0]
    assert all(r <= 0.15 for r in ratios)
    assert sum(r <= 0.05 for r in ratios) >= 0.95 * len(ratios)


def test_approx_distinct_artists_per_hour(spark, folder):
    decoded = decode_messages(read_message_table(spark, os.path.join(folder, "playlist_messages.parquet")))
    exact_df = (
        decoded.where(F.col("timestamp").isNotNull())
        .select(F.date_trunc("hour", "timestamp").alias("h"), F.explode("tracks.artist_uri").alias("a"))
        .groupBy("h")
        .agg(F.countDistinct("a").alias("n"))
    )
    exact = {r.h: r.n for r in exact_df.collect()}
    got = {r.hour_start: r.artists for r in Q.distinct_artists_per_hour(decoded).collect()}
    _within(got, exact)


def _fold(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_fold_laws():
    # Made-up variants of one title.
    variants = ["Chill", " chill", "CHILL  ", "\u00a0chill\u00a0", "\uff43\uff48\uff49\uff4c\uff4c"]
    assert {text.fold_text(v) for v in variants} == {"chill"}
    assert text.fold_text("Straße") == text.fold_text("STRASSE")


def test_popular_titles_match_python(spark, folder):
    df = _history(spark, folder)
    rows = df.collect()
    by_key = defaultdict(lambda: {"pids": defaultdict(lambda: None), "names": set()})
    for r in rows:
        if r.name is None or _fold(r.name) == "":
            continue
        entry = by_key[_fold(r.name)]
        entry["names"].add(r.name)
        cur = entry["pids"][r.pid]
        if r.num_followers is not None:
            entry["pids"][r.pid] = r.num_followers if cur is None else max(cur, r.num_followers)
    want = {}
    for key, e in by_key.items():
        fs = [f for f in e["pids"].values() if f is not None]
        want[key] = (len(e["pids"]), len(e["names"]), sum(fs) if fs else None)
    got = {r.title_key: (r.playlists, r.variants, r.followers) for r in text.popular_playlist_titles(df).collect()}
    assert got == want


def test_artist_name_variants_match_python(spark, folder):
    df = _history(spark, folder)
    groups = defaultdict(lambda: [set(), set(), 0])
    for r in df.collect():
        for e in r.tracks or []:
            name, uri = e.artist_name, e.artist_uri
            if name is None:
                continue
            g = groups[_fold(name)]
            g[0].add(name)
            if uri is not None:
                g[1].add(uri)
            g[2] += 1
    want = {k: (sorted(g[0]), len(g[1]), g[2]) for k, g in groups.items() if len(g[0]) >= 2}
    got = {r.name_key: (list(r.names), r.uris, r.entries) for r in text.artist_name_variants(df).collect()}
    assert got == want


def test_approx_top_tracks_stream_bounds(spark, folder):
    from mixtape.plans import streams

    decoded = decode_messages(read_message_table(spark, os.path.join(folder, "playlist_messages.parquet")))
    exact = {
        r.u: r.c
        for r in decoded.select(F.explode("tracks.track_uri").alias("u")).where(F.col("u").isNotNull()).groupBy("u").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    total = sum(exact.values())
    got = {r.track_uri: r.entries for r in streams.approx_top_tracks_stream(spark, folder).collect()}
    for u, c in exact.items():
        if c >= 0.001 * total:
            assert u in got
        if c < 0.0009 * total:
            assert u not in got
    for u, e in got.items():
        assert exact[u] <= e <= exact[u] + 0.0001 * total
