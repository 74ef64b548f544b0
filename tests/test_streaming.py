"""Streams equal batch runs of the same queries, also across restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from mixtape.sources.messages import decode_messages, read_message_stream, read_message_table
from mixtape.sources.sinks import archive_messages
from mixtape.streaming import queries as Q
from mixtape.streaming import runner
from tests.conftest import tables


def _split_messages(spark, parts: int) -> tuple[str, list]:
    """Copy the odd message table into `parts` files, in offset order, under a fresh folder."""
    staging = tempfile.mkdtemp(prefix="messages-", dir="/tmp")
    messages = read_message_table(spark, os.path.join(tables("odd"), "playlist_messages.parquet"))
    rows = sorted(messages.collect(), key=lambda r: r.msg_offset)
    size = -(-len(rows) // parts)
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    return staging, [spark.createDataFrame(c, messages.schema) for c in chunks]


def _add(frame, staging: str, n: int) -> None:
    frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, f"part{n}"))


def _stream(spark, staging):
    return read_message_stream(spark, "parquet", path=os.path.join(staging, "*"), options={"maxFilesPerTrigger": "1"})


def _batch(spark, staging):
    return spark.read.parquet(os.path.join(staging, "*"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_complete_mode_counts_survive_restart(spark):
    staging, chunks = _split_messages(spark, 3)
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    _add(chunks[0], staging, 0)
    _add(chunks[1], staging, 1)
    frame = Q.trending_artists(decode_messages(_stream(spark, staging)))
    runner.run_to_table(spark, frame, "complete", f"{out}/sink", f"{out}/ck")
    _add(chunks[2], staging, 2)
    frame = Q.trending_artists(decode_messages(_stream(spark, staging)))
    got = runner.run_to_table(spark, frame, "complete", f"{out}/sink", f"{out}/ck")
    want = Q.trending_artists(decode_messages(_batch(spark, staging)))
    assert _rows(got) == _rows(want)


def test_window_means_with_late_rows_equal_batch(spark):
    staging, chunks = _split_messages(spark, 3)
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    for i, c in enumerate(chunks):
        _add(c, staging, i)
    frame = Q.windowed_playlist_stats(decode_messages(_stream(spark, staging)))
    got = runner.run_to_table(spark, frame, "complete", f"{out}/sink", f"{out}/ck")
    want = Q.windowed_playlist_stats(decode_messages(_batch(spark, staging)))
    assert _rows(got) == _rows(want)


def test_update_mode_hourly_rollup_equals_batch(spark):
    staging, chunks = _split_messages(spark, 2)
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    _add(chunks[0], staging, 0)
    keys = ["hour_start", "artist_uri", "pid"]
    frame = Q.artist_hour_playlist_counts(decode_messages(_stream(spark, staging)))
    runner.run_to_table(spark, frame, "update", f"{out}/sink", f"{out}/ck", keys=keys)
    _add(chunks[1], staging, 1)
    frame = Q.artist_hour_playlist_counts(decode_messages(_stream(spark, staging)))
    got = Q.trending_artists_hourly(runner.run_to_table(spark, frame, "update", f"{out}/sink", f"{out}/ck", keys=keys))
    want = Q.trending_artists_hourly(Q.artist_hour_playlist_counts(decode_messages(_batch(spark, staging))))
    assert _rows(got) == _rows(want)


def test_archive_holds_each_message_once_after_restart(spark):
    staging, chunks = _split_messages(spark, 3)
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    _add(chunks[0], staging, 0)
    q = archive_messages(_stream(spark, staging), f"{out}/archive", f"{out}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    _add(chunks[1], staging, 1)
    _add(chunks[2], staging, 2)
    q = archive_messages(_stream(spark, staging), f"{out}/archive", f"{out}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    archived = Counter(r.value for r in spark.read.text(f"{out}/archive").collect())
    assert archived == Counter(r.value for r in _batch(spark, staging).collect())
