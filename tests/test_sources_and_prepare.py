"""Round trips through sinks and sources, and preparation edge cases."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from mixtape.plans import preparation
from mixtape.schema import ARTIST_META, PLAYLIST_RAW, SEEN_IDS, TRACK_META
from mixtape.sources.messages import decode_messages
from mixtape.sources.playlists import read_playlists, read_playlists_inferred
from mixtape.sources.sinks import  write_result
from tests.conftest import tables
from tests.golden import golden_playlists


def test_json_lines_read_with_fixed_and_inferred_schema(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-", dir="/tmp")
    golden_playlists(spark).withColumn("extra", F.lit("kept")).write.mode("overwrite").json(folder)
    fixed = read_playlists(spark, folder)
    assert fixed.columns == [f.name for f in PLAYLIST_RAW.fields] and fixed.count() == 7
    inferred = read_playlists_inferred(spark, folder)
    assert "extra" in inferred.columns


def _dims(spark):
    tracks = spark.createDataFrame(
        [("music:track:t1", 50, True, "2001"), ("music:track:t3", 20, None, None)], TRACK_META
    )
    artists = spark.createDataFrame([("music:artist:A", ["pop"], 70, 100), ("music:artist:D", [], 5, 1)], ARTIST_META)
    return tracks, artists


def test_multiline_documents_and_json_results(spark):
    # Made-up slice documents written as pretty-printed files, one document per file.
    folder = tempfile.mkdtemp(prefix="docs-", dir="/tmp")
    for i, pids in enumerate([[1, 2], [3]]):
        with open(os.path.join(folder, f"slice{i}.json"), "w") as handle:
            json.dump({"info": {"slice": str(i)}, "playlists": [{"pid": p, "name": f"n{p}"} for p in pids]}, handle, indent=2)
    from mixtape.schema import SLICE_DOCUMENT
    from mixtape.sources.playlists import read_json_documents

    docs = read_json_documents(spark, folder, SLICE_DOCUMENT)
    assert docs.count() == 2
    pids = sorted(p.pid for r in docs.collect() for p in r.playlists)
    assert pids == ["1", "2", "3"]
    out = tempfile.mkdtemp(prefix="result-", dir="/tmp")
    write_result(docs.select(F.explode("playlists").alias("p")).select("p.pid", "p.name"), out, "json")
    write_result(docs.select(F.explode("playlists").alias("p")).select("p.pid", "p.name"), out, "json")
    assert sorted(r.pid for r in spark.read.json(out).collect()) == ["1", "2", "3"]


def test_batch_table_from_history_and_archive_folders(spark):
    folder = tables("odd")
    out = tempfile.mkdtemp(prefix="batch-table-", dir="/tmp")
    history = spark.read.schema(PLAYLIST_RAW).parquet(os.path.join(folder, "playlists.parquet"))
    history.write.parquet(f"{out}/history")
    messages = spark.read.parquet(os.path.join(folder, "playlist_messages.parquet"))
    messages.select("value").write.text(f"{out}/archive")
    table = preparation.write_batch_playlist_table(spark, f"{out}/history", f"{out}/archive", f"{out}/table")
    with_pid = decode_messages(messages, keep=()).where(F.col("pid").isNotNull()).count()
    counts = {r.source: r["count"] for r in table.groupBy("source").count().collect()}
    assert counts == {"history": history.count(), "stream": with_pid}
    expected = preparation.build_batch_playlist_table(spark, folder)
    assert sorted(map(repr, table.collect())) == sorted(map(repr, expected.collect()))
