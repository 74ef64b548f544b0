"""The live service: its collections equal batch results whatever happens to its batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame

from mixtape.sources.messages import decode_messages
from mixtape.streaming import queries as Q
from mixtape.streaming import service
from tests.test_streaming import _add, _batch, _rows, _split_messages, _stream

EXPECTED = {
    "playlist2followers": Q.playlist_followers,
    "trendArtists": Q.trending_artists,
    "trendTracks": Q.trending_tracks,
    "avg_stats": Q.windowed_playlist_stats,
    "bestPlaylist4Artist": Q.artist_playlist_index,
}


def _serve_all(spark, staging, root):
    query = service.serve(_stream(spark, staging), root, merge_every=2, partitions=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _assert_current(spark, staging, root):
    decoded = decode_messages(_batch(spark, staging)).cache()
    for name, expected in EXPECTED.items():
        assert _rows(service.read_collection(spark, root, name)) == _rows(expected(decoded)), name
    decoded.unpersist()


def test_collections_survive_crashes_merges_and_restarts(spark, monkeypatch):
    staging, chunks = _split_messages(spark, 6)
    root = tempfile.mkdtemp(prefix="service-", dir="/tmp")
    for i in (0, 1):
        _add(chunks[i], staging, i)
    _serve_all(spark, staging, root)
    _assert_current(spark, staging, root)

    # The third batch fails after two of its five parts; the restart repeats the batch.
    _add(chunks[2], staging, 2)
    added, failing = service.COLLECTIONS["trendTracks"], []

    def crash(decoded: DataFrame) -> DataFrame:
        if not decoded.isEmpty():
            failing.append(1)
            raise RuntimeError("made-up crash")
        return added.added(decoded)

    with monkeypatch.context() as patched:
        patched.setitem(service.COLLECTIONS, "trendTracks", service.Collection(crash, added.keys))
        with pytest.raises(Exception, match="made-up crash"):
            _serve_all(spark, staging, root)
    assert failing
    for i in (3, 4, 5):
        _add(chunks[i], staging, i)
    _serve_all(spark, staging, root)
    _assert_current(spark, staging, root)
    # Parts that an earlier merge holds are gone; those of earlier runs are left alone.
    parts = os.listdir(f"{root}/trendArtists/parts")
    assert {"version=000000000000", "version=000000000005"} <= set(parts) and "version=000000000003" not in parts

    _serve_all(spark, staging, root)  # nothing new
    _assert_current(spark, staging, root)


def test_collections_are_empty_before_the_first_message(spark):
    root = tempfile.mkdtemp(prefix="service-", dir="/tmp")
    assert all(service.read_collection(spark, root, name).count() == 0 for name in service.COLLECTIONS)
