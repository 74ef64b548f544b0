"""Seven small playlists exercising thresholds, title collisions, repeats and NULLs.

Tracks are written artist/track; times are seconds after 2024-01-01 00:00 UTC.
All names are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.schema import PLAYLIST_RAW

EPOCH_2024 = 1704067200

# pid, name, followers, num_tracks, duration_ms, time offset, tracks ("A/t1"), or None for a NULL list
GOLDEN = [
    ("1", "mix", 1000, 4, 999_999, 0, ["A/t1", "A/t2", "B/t3", "C/t4"]),
    ("2", "mix", 10, 3, 1_000_000, 299, ["A/t1", "B/t3", "D/t5"]),
    ("3", "road", 500, 4, 10_000_000, 300, ["C/t4", "B/t3", "A/t1", "A/t1"]),
    ("4", "calm", 9, 1, 9_999_999, 600, ["D/t1"]),
    ("5", "void", 5, 0, 0, 600, []),
    ("6", "big", 10, 10, None, None, None),
    ("x7Q", "live", 0, 12, 3_000_000_000, 1, ["B/t3"]),
]


def _entry(pos: int, text: str) -> tuple:
    artist, track = text.split("/")
    return (pos, artist, f"music:track:{track}", f"music:artist:{artist}", track, "music:album:x", 60_000, "x")


def golden_rows() -> list[tuple]:
    rows = []
    for pid, name, followers, size, duration, _, tracks in GOLDEN:
        entries = None if tracks is None else [_entry(i, t) for i, t in enumerate(tracks)]
        rows.append((pid, name, None, "false", EPOCH_2024, size, 1, 1, followers, None, duration, entries))
    return rows


def golden_playlists(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(golden_rows(), PLAYLIST_RAW)


def golden_decoded(spark: SparkSession) -> DataFrame:
    """The playlists as decoded stream messages, with event time and an offset each."""
    times = spark.createDataFrame(
        [(pid, None if t is None else EPOCH_2024 + t, i) for i, (pid, _, _, _, _, t, _) in enumerate(GOLDEN)],
        "pid string, t bigint, msg_offset bigint",
    )
    typed = golden_playlists(spark).withColumn("collaborative", F.lit(False))
    return typed.join(times, "pid").select("msg_offset", F.timestamp_seconds("t").alias("timestamp"), *typed.columns)
