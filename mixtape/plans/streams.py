"""Streaming jobs over the archived playlist topic (`playlist_messages` table).

Each job subscribes to the message table as a file stream with a declared
schema, runs its query through Structured Streaming until it has caught up
(`availableNow`), with its own checkpoint and sink under the shared checkpoint
folder, and returns the sink's contents. Pointed at Kafka instead (see
`read_message_stream`), the same queries run continuously.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.operators.snapshot import latest_snapshot, stream_upsert_rows
from mixtape.operators.prepare import exclude_seen
from mixtape.schema import ARTIST_META, PLAYLIST_RAW, SEEN_IDS
from mixtape.session import scratch_path
from mixtape.sources.messages import decoded_stream, message_stream
from mixtape.sources.playlists import read_table
from mixtape.streaming import heavy_hitters as heavy
from mixtape.streaming import queries as Q
from mixtape.streaming import runner, service


def state_partitions(spark: SparkSession) -> int:
    """State-store partitions for a new stream query: one per core of the cluster."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _run(spark: SparkSession, name: str, frame: DataFrame, mode: str, keys=None, initial=None, fmt="parquet") -> DataFrame:
    root = scratch_path(spark, name)
    return runner.run_to_table(
        spark,
        frame,
        mode,
        f"{root}/out",
        f"{root}/checkpoint",
        keys=keys,
        initial=initial,
        fmt=fmt,
        state_partitions=state_partitions(spark),
    )


def decode_playlist_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed playlist rows with event time, one per message, keyed by offset (append)."""
    return _run(spark, "decode_playlist_messages", decoded_stream(spark, tables_dir), "append")


def playlist_follower_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving playlist's title and follower count (append)."""
    return _run(spark, "playlist_follower_feed", Q.playlist_followers(decoded_stream(spark, tables_dir)), "append")


def trending_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running entries per artist name across all streamed playlists (complete)."""
    return _run(spark, "trending_artists", Q.trending_artists(decoded_stream(spark, tables_dir)), "complete")


def trending_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running entries per track name across all streamed playlists (complete)."""
    return _run(spark, "trending_tracks", Q.trending_tracks(decoded_stream(spark, tables_dir)), "complete")


def windowed_playlist_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist means per sliding ten-minute event-time window, late messages included (complete)."""
    frame = Q.windowed_playlist_stats(decoded_stream(spark, tables_dir))
    return _run(spark, "windowed_playlist_stats", frame, "complete")


def windowed_playlist_stats_watermarked(spark: SparkSession, tables_dir: str, watermark: str = "30 minutes") -> DataFrame:
    """The window means with a watermark: windows close and free their state; later messages are dropped (append)."""
    frame = Q.windowed_playlist_stats(decoded_stream(spark, tables_dir), watermark=watermark)
    return _run(spark, "windowed_playlist_stats_watermarked", frame, "append")


def artist_playlist_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every (artist, title, followers, size) group (complete)."""
    frame = Q.artist_playlist_index(decoded_stream(spark, tables_dir))
    return _run(spark, "artist_playlist_index", frame, "complete")


def artist_playlist_index_by_pid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artist-playlist score with playlists kept apart by pid (complete)."""
    frame = Q.artist_playlist_index(decoded_stream(spark, tables_dir), identity="pid")
    return _run(spark, "artist_playlist_index_by_pid", frame, "complete")


def trending_artists_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and distinct playlists per artist URI per event hour.

    The stream keeps entries per (hour, artist, pid) and merges changed keys into
    a keyed table (update mode); the per-artist figures are rolled up from it.
    """
    frame = Q.artist_hour_playlist_counts(decoded_stream(spark, tables_dir))
    per_pid = _run(spark, "trending_artists_hourly", frame, "update", keys=["hour_start", "artist_uri", "pid"])
    return Q.trending_artists_hourly(per_pid)


def streaming_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running entries per artist genre, joining the stream to the artist lookup (complete)."""
    genres = Q.artist_genres(read_table(spark, tables_dir, "artist_meta", ARTIST_META))
    frame = Q.streaming_genre_counts(decoded_stream(spark, tables_dir), genres)
    return _run(spark, "streaming_genre_counts", frame, "complete")


def approx_distinct_artists_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct artists per event hour with bounded sketches (complete)."""
    frame = Q.distinct_artists_per_hour(decoded_stream(spark, tables_dir))
    return _run(spark, "approx_distinct_artists_per_hour", frame, "complete")


def dedup_playlist_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each playlist id once, ids already sent excluded; the dedup state lives in the checkpoint (append)."""
    seen = read_table(spark, tables_dir, "seen_ids", SEEN_IDS)
    decoded = decoded_stream(spark, tables_dir).where(F.col("pid").isNotNull())
    fresh = exclude_seen(decoded, seen).dropDuplicates(["pid"]).select("pid", "msg_offset")
    return _run(spark, "dedup_playlist_stream", fresh, "append")


def archive_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message value, unparsed, appended as one text line to its own folder."""
    lines = message_stream(spark, tables_dir).select(F.col("value").cast("string").alias("value"))
    return _run(spark, "archive_raw_messages", lines, "append", fmt="text")


def upsert_playlist_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stream into the latest history snapshot, keyed by pid; the latest message wins."""
    history = latest_snapshot(read_table(spark, tables_dir, "playlists", PLAYLIST_RAW))
    initial = history.select(
        "pid",
        F.lit("history").alias("source"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        "name",
        "num_followers",
        "num_tracks",
        "modified_at",
    )
    frame = stream_upsert_rows(decoded_stream(spark, tables_dir))
    return _run(spark, "upsert_playlist_snapshot", frame, "update", keys=["pid"], initial=initial)


def playlist_follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers that each playlist gained between its first and last appearance on the stream (update)."""
    frame = Q.first_and_last_followers(decoded_stream(spark, tables_dir))
    return Q.follower_growth(_run(spark, "playlist_follower_growth", frame, "update", keys=["pid"]))


def approx_top_tracks_stream(spark: SparkSession, tables_dir: str, share: float = 0.001, capacity: int = 10_000) -> DataFrame:
    """Tracks above `share` of all streamed entries, from a bounded summary of `capacity` counters.

    Every track at or above the share appears; reported counts over-estimate by
    at most T / (capacity + 1), so nothing below 0.9 of the share can appear
    with the defaults.
    """
    root = scratch_path(spark, "approx_top_tracks_stream")
    entries = decoded_stream(spark, tables_dir).select(F.explode("tracks.track_uri").alias("track_uri"))
    heavy.initialise(spark, f"{root}/summary")
    query = (
        entries.writeStream.outputMode("append")
        .foreachBatch(heavy.summary_batches(f"{root}/summary", "track_uri", capacity))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    runner.run_until_caught_up([query])
    found = heavy.heavy_hitters(heavy.read_summary(spark, f"{root}/summary"), share)
    return found.select(F.col("item").alias("track_uri"), F.col("estimate").alias("entries"))


def _collection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each collection of the live service."""
    counts = [
        service.read_collection(spark, root, name).select(F.lit(name).alias("collection"), F.count(F.lit(1)).alias("rows"))
        for name in service.COLLECTIONS
    ]
    return reduce(DataFrame.unionByName, counts)


def run_streaming_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the messages that are there now once for all five stream analytics, and count the rows of each result."""
    root = scratch_path(spark, "run_streaming_analytics")
    query = service.serve(message_stream(spark, tables_dir), root, {"availableNow": True}, partitions=state_partitions(spark))
    runner.run_until_caught_up([query])
    return _collection_rows(spark, root).withColumn("root", F.lit(root))


def serve_streaming_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live service until it has taken in every message, stop it, and count the rows of its five collections."""
    root = scratch_path(spark, "serve_streaming_analytics")
    query = service.serve(message_stream(spark, tables_dir), root, partitions=state_partitions(spark))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return _collection_rows(spark, root)
