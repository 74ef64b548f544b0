"""From raw files to a ranking: playlists as JSON lines, written by one step and ranked by the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mixtape.operators import prepare as P
from mixtape.operators import rankings as R
from mixtape.plans.stored import stored
from mixtape.schema import PLAYLIST_COLUMNS
from mixtape.session import scratch_path
from mixtape.sources.messages import decode_messages, message_stream
from mixtape.sources.playlists import read_table
from mixtape.sources.sinks import archive_messages, write_result
from mixtape.streaming.runner import run_until_caught_up


def write_playlist_lines(slices: DataFrame, path: str) -> None:
    """Replace a folder of JSON lines, one playlist each, by the playlists of all valid slice files."""
    write_result(P.flatten_slices(slices).select(*PLAYLIST_COLUMNS), path, "json")


def read_playlist_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Playlists from any files or folders of JSON lines: flattened slices, archived messages, or both.

    A line that isn't exactly one JSON object gives a row of NULLs.
    """
    return decode_messages(spark.read.text([paths] if isinstance(paths, str) else list(paths)), keep=())


def rank_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The best playlist of each artist in the given files or folders, as one pool."""
    return R.best_playlist_per_artist(read_playlist_lines(spark, paths))


@stored()
def rank_playlist_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Flatten slices to files, archive the stream beside them, and rank each artist's best playlist from those files.

    `root` holds the files. With the same one, a later run replaces the slices and continues the
    archive with the messages that have come in since; by default it is a new folder.
    """
    root = root or scratch_path(spark, "playlist-files")
    write_playlist_lines(read_table(spark, tables_dir, "slice_docs"), f"{root}/slices")
    archive = archive_messages(message_stream(spark, tables_dir), f"{root}/archive", f"{root}/checkpoint", trigger={"availableNow": True})
    run_until_caught_up([archive])
    return rank_files(spark, [f"{root}/slices", f"{root}/archive"])
