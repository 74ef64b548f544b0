"""Jobs that load, flatten, normalise, validate and deduplicate the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixtape.operators import prepare as P
from mixtape.operators import quality
from mixtape.operators.snapshot import latest_snapshot
from mixtape.plans.stored import stored
from mixtape.schema import API_PAYLOAD, ARTIST_META, PLAYLIST_RAW, SEEN_IDS, TRACK_META
from mixtape.session import scratch_path
from mixtape.sources.messages import decode_messages, read_message_table
from mixtape.sources.playlists import load_playlist_table as load_typed
from mixtape.sources.playlists import read_playlists_inferred as scan_inferred
from mixtape.sources.playlists import read_table
from mixtape.sources.sinks import write_result


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_table(spark, _path(tables_dir, "playlist_messages"))


@stored()
def load_playlist_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The playlist history read with the declared schema; collaborative as a boolean."""
    return load_typed(spark, _path(tables_dir, "playlists"))


def read_playlists_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the playlist history as JSON Lines, then scan it with an inferred schema."""
    folder = scratch_path(spark, "playlists_json")
    spark.read.parquet(_path(tables_dir, "playlists")).write.json(folder)
    return scan_inferred(spark, folder)


@stored()
def flatten_slice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed playlist row per listed playlist of every valid slice file."""
    return P.flatten_slices(read_table(spark, tables_dir, "slice_docs"))


def corrupt_slice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice files that cannot be flattened, by name."""
    return P.corrupt_slices(read_table(spark, tables_dir, "slice_docs"))


def write_flattened_slices(spark: SparkSession, slice_docs: DataFrame, out_path: str, report_path: str) -> None:
    """Write the flattened playlists and the corrupt-file report to their own folders; the input is untouched."""
    write_result(P.flatten_slices(slice_docs), out_path)
    write_result(P.corrupt_slices(slice_docs), report_path)


def normalize_api_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API payloads in the playlist shape with derived totals and an ingest stamp."""
    return P.normalize_api_playlists(read_table(spark, tables_dir, "api_payloads", API_PAYLOAD)).drop("fetched_at")


def incomplete_api_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API payloads whose track list came back short or unusable."""
    return P.incomplete_api_payloads(read_table(spark, tables_dir, "api_payloads", API_PAYLOAD))


def derive_playlist_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album count, artist count and duration recomputed from each row's entries."""
    return P.derive_playlist_totals(read_table(spark, tables_dir, "playlists", PLAYLIST_RAW))


def playlist_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose stored totals disagree with their entries."""
    return P.playlist_total_mismatches(read_table(spark, tables_dir, "playlists", PLAYLIST_RAW))


@stored()
def flatten_track_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per track entry of the history."""
    return P.flatten_track_entries(read_table(spark, tables_dir, "playlists", PLAYLIST_RAW))


def drop_seen_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages deduplicated by pid (first arrival wins), ids already seen dropped."""
    decoded = decode_messages(_messages(spark, tables_dir))
    return P.drop_seen_playlists(decoded, read_table(spark, tables_dir, "seen_ids", SEEN_IDS))


@stored(key="pid")
def latest_playlist_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per pid from the history, the latest version winning."""
    return latest_snapshot(read_table(spark, tables_dir, "playlists", PLAYLIST_RAW))


def clean_artist_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist lookups, one row per artist URI."""
    return read_table(spark, tables_dir, "artist_meta", ARTIST_META).dropDuplicates(["artist_uri"])


def clean_track_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track lookups, one row per track URI."""
    return read_table(spark, tables_dir, "track_meta", TRACK_META).dropDuplicates(["track_uri"])


@stored()
def build_batch_playlist_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus the archived stream as the one batch playlist table, without dedup."""
    history = read_table(spark, tables_dir, "playlists", PLAYLIST_RAW)
    decoded = decode_messages(_messages(spark, tables_dir), keep=())
    return P.build_batch_playlist_table(history, decoded)


def write_batch_playlist_table(spark: SparkSession, history_path: str, archive_path: str, out_path: str) -> DataFrame:
    """Read the history (Parquet) and the message archive (text lines) from their own folders and write the union."""
    history = spark.read.schema(PLAYLIST_RAW).parquet(history_path)
    archive = spark.read.text(archive_path)
    combined = P.build_batch_playlist_table(history, decode_messages(archive, keep=()))
    write_result(combined, out_path)
    return spark.read.parquet(out_path)


@stored()
def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot serve as playlists, with the reason."""
    return quality.quarantine_messages(_messages(spark, tables_dir))


@stored()
def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily validation report of the raw stream."""
    return quality.message_quality_report(_messages(spark, tables_dir))


def stream_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour, how far event time trails broker time."""
    return quality.stream_event_lag(_messages(spark, tables_dir))
