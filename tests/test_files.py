"""Ranking straight from files: every step reads and writes real ones."""

from __future__ import annotations

import os
import tempfile
from mixtape.plans import files
from mixtape.session import result_path
from tests.conftest import tables
from tests.test_streaming import _rows, _split_messages


def test_ranking_does_not_depend_on_how_playlists_are_spread_over_files(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    files.write_playlist_lines(spark.read.parquet(os.path.join(tables("odd"), "slice_docs.parquet")), f"{folder}/slices")
    ranked = _rows(files.rank_files(spark, f"{folder}/slices"))
    lines = spark.read.text(f"{folder}/slices")
    lines.coalesce(1).write.text(f"{folder}/one")
    lines.repartition(7).write.text(f"{folder}/seven")
    (one,) = (f for f in os.listdir(f"{folder}/one") if f.startswith("part-"))
    assert ranked and _rows(files.rank_files(spark, f"{folder}/one/{one}")) == ranked
    assert _rows(files.rank_files(spark, f"{folder}/seven")) == ranked


def test_a_second_run_continues_the_archive(spark):
    staging, chunks = _split_messages(spark, 2)
    root = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    tables_dir = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    spark.read.parquet(os.path.join(tables("odd"), "slice_docs.parquet")).write.parquet(f"{tables_dir}/slice_docs.parquet")
    for n, chunk in enumerate(chunks):
        chunk.write.mode("append").parquet(f"{tables_dir}/playlist_messages.parquet")
        files.rank_playlist_files.__wrapped__(spark, tables_dir, f"{root}/files")
        archived = spark.read.text(f"{root}/files/archive").count()
        assert archived == sum(c.count() for c in chunks[: n + 1])
    ranked = files.rank_playlist_files(spark, tables_dir)
    assert _rows(ranked) == _rows(spark.read.parquet(result_path(spark, "rank_playlist_files")))
    assert _rows(ranked) == _rows(files.rank_files(spark, [f"{root}/files/slices", f"{root}/files/archive"]))
