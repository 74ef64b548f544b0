"""Rankings and stream queries on the golden playlists."""

from __future__ import annotations

import math

import pytest
from mixtape.streaming import queries as Q
from tests.golden import EPOCH_2024, golden_decoded, golden_playlists


@pytest.fixture(scope="module")
def playlists(spark):
    return golden_playlists(spark)


@pytest.fixture(scope="module")
def decoded(spark):
    return golden_decoded(spark)


def test_trending_counts(decoded):
    artists = {r.artist_name: r.num_artist_tracks_in_all_playlists for r in Q.trending_artists(decoded).collect()}
    tracks = {r.track_name: r.num_tracks_in_all_playlists for r in Q.trending_tracks(decoded).collect()}
    assert artists == {"A": 5, "B": 4, "C": 2, "D": 2}
    assert tracks == {"t1": 5, "t2": 1, "t3": 4, "t4": 2, "t5": 1}


def test_window_means(decoded):
    rows = Q.windowed_playlist_stats(decoded).collect()
    got = {int(r.window_start.timestamp()) - EPOCH_2024: r.avg_num_followers for r in rows}
    assert got == {-300: 336.67, 0: 377.5, 300: 171.33, 600: 7.0}


def test_window_means_round_half_even_exactly(spark):
    from mixtape.streaming.queries import mean_half_even

    df = spark.createDataFrame([(3, 200), (1, 8), (5, 8), (-1, 1), (-1, 8), (-3, 200), (7, 3), (0, 0)], "s bigint, n bigint")
    got = [r.v for r in df.select(mean_half_even("s", "n").alias("v")).collect()]
    # 0.015 -> 0.02 (half to even on the exact value), 0.125 -> 0.12, 0.625 -> 0.62, -0.125 -> -0.12
    assert got == [0.02, 0.12, 0.62, -1.0, -0.12, -0.02, 2.33, None]


def test_artist_index(decoded):
    rows = Q.artist_playlist_index(decoded).collect()
    assert len(rows) == 11
    got = {(r.artist_name, r.name, r.num_followers): r["index"] for r in rows}
    assert math.isclose(got[("A", "mix", 1000)], 6.907755, rel_tol=1e-6)
    assert math.isclose(got[("A", "road", 500)], 6.214608, rel_tol=1e-6)
    assert math.isclose(got[("D", "calm", 9)], 2.197225, rel_tol=1e-6)
    assert got[("B", "live", 0)] is None


def _big_playlist(pid: str, n_tracks: int, followers: int):
    entries = [(i, f"a{i}", f"music:track:{i}", f"music:artist:{i}", f"t{i:03d}", "music:album:x", 1, "x") for i in range(n_tracks)]
    return (pid, f"list{pid}", None, "false", 0, n_tracks, 1, n_tracks, followers, None, n_tracks, entries)
