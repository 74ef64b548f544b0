"""Replayed micro-batches leave keyed tables unchanged; watermarks drop too-late rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from mixtape.schema import MESSAGE_TABLE
from mixtape.sources.messages import decode_messages, read_message_stream
from mixtape.streaming import keyed, runner
from mixtape.streaming import queries as Q


def test_replayed_batch_leaves_the_same_table_and_touches_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="keyed-", dir="/tmp")
    base = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "pid string, v bigint")
    keyed.initialise(root, base, ["pid"], buckets=16)
    merge = keyed.merge_batches(root, ["pid"])
    batch = spark.createDataFrame([("k3", 300), ("new", 1)], "pid string, v bigint")
    merge(batch, 0)
    first = sorted(tuple(r) for r in keyed.read_latest(spark, root, base.schema).collect())
    merge(batch, 0)
    again = sorted(tuple(r) for r in keyed.read_latest(spark, root, base.schema).collect())
    want = sorted([(f"k{i}", 300 if i == 3 else i) for i in range(200)] + [("new", 1)])
    assert first == again == want
    staged = spark.read.parquet(os.path.join(root, "staging", "batch", "batch=0"))
    assert staged.select("_bucket").distinct().count() <= 2


def test_empty_keyed_table_takes_updates(spark):
    root = tempfile.mkdtemp(prefix="keyed-", dir="/tmp")
    schema = "pid string, v bigint"
    keyed.initialise(root, spark.createDataFrame([], schema), ["pid"], buckets=4)
    keyed.merge_batches(root, ["pid"])(spark.createDataFrame([("a", 1)], schema), 0)
    rows = keyed.read_latest(spark, root, spark.createDataFrame([], schema).schema).collect()
    assert [tuple(r) for r in rows] == [("a", 1)]


def _message(offset: int, t: int, followers: int) -> tuple:
    # A made-up message with one track.
    body = {"pid": offset, "name": "n", "num_followers": followers, "num_tracks": 1, "timestamp": t,
            "tracks": [{"pos": 0, "artist_name": "a", "track_uri": "music:track:x"}]}
    return (offset, dt.datetime(2026, 3, 1), json.dumps(body))


def test_watermark_drops_messages_later_than_the_delay(spark):
    staging = tempfile.mkdtemp(prefix="wm-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="wm-out-", dir="/tmp")
    t0 = 1_772_323_200  # 2026-03-01 00:00:00 UTC
    first = [_message(1, t0, 10), _message(2, t0 + 3 * 3600, 20)]
    late = [_message(3, t0 + 60, 1000)]  # three hours behind the newest event
    spark.createDataFrame(first, MESSAGE_TABLE).coalesce(1).write.parquet(os.path.join(staging, "a"))

    def run():
        stream = read_message_stream(spark, "parquet", path=os.path.join(staging, "*"), options={"maxFilesPerTrigger": "1"})
        frame = Q.windowed_playlist_stats(decode_messages(stream), watermark="30 minutes")
        return runner.run_to_table(spark, frame, "append", f"{out}/sink", f"{out}/ck")

    run()
    spark.createDataFrame(late, MESSAGE_TABLE).coalesce(1).write.parquet(os.path.join(staging, "b"))
    rows = run().collect()
    early = [r for r in rows if r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() <= t0]
    assert early and all(r.avg_num_followers == 10.0 for r in early)
