"""A long-running service that keeps five result collections of the message stream current.

One stream query subscribes to the messages and decodes each micro-batch once. What the
batch adds to a collection is written to a folder named for the batch, so a batch that is
repeated after a crash finds the parts it has written already and adds nothing twice. All
aggregates add up: a collection is the sum of its parts, and a batch costs what it
brings, however large the collection has grown. Every so many batches the parts are
merged into one, which keeps reading a collection cheap.

    <root>/checkpoint                           offsets of the stream query
    <root>/<collection>/parts/version=<batch>   what one batch added
    <root>/<collection>/merged/version=<batch>  the parts up to that batch in one
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixtape.schema import MESSAGE_TABLE
from mixtape.session import remove_made
from mixtape.sources.messages import decode_messages
from mixtape.streaming import queries as Q
from mixtape.streaming.keyed import committed_versions, version_path


@dataclass(frozen=True)
class Collection:
    """A result that grows with the stream.

    `added` gives what a batch of decoded messages adds. Rows that agree in `keys` add up in their
    other columns; without keys, rows are only appended. `shown` turns sums into the result.
    """

    added: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()
    shown: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def add_up(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums)


COLLECTIONS = {
    "playlist2followers": Collection(Q.playlist_followers),
    "trendArtists": Collection(Q.trending_artists, ("artist_name",)),
    "trendTracks": Collection(Q.trending_tracks, ("track_name",)),
    "avg_stats": Collection(Q.window_sums, ("window",), Q.window_means),
    "bestPlaylist4Artist": Collection(
        Q.artist_playlist_counts, ("artist_name", "name", "num_followers", "num_tracks"), Q.with_playlist_index
    ),
}


def _folders(root: str, name: str) -> tuple[str, str]:
    return tuple(f"{root.rstrip('/')}/{name}/{kind}" for kind in ("merged", "parts"))


def _stored(spark: SparkSession, root: str, name: str, unmerged: bool = False) -> DataFrame:
    """All rows stored for a collection, or only those of batches that aren't merged yet."""
    kind, (merged, parts) = COLLECTIONS[name], _folders(root, name)
    done = committed_versions(spark, merged)
    paths = [version_path(parts, v) for v in committed_versions(spark, parts) if not done or v > done[-1]]
    if not unmerged:
        # A merged sum holds all before it; merged appended rows are only those since the merge before.
        paths += [version_path(merged, v) for v in (done[-1:] if kind.keys else done)]
    schema = kind.added(decode_messages(spark.createDataFrame([], MESSAGE_TABLE))).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current result of a collection kept under `root`."""
    kind = COLLECTIONS[name]
    return kind.shown(kind.add_up(_stored(spark, root, name)))


def _store_batches(root: str, merge_every: int) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that adds a batch of raw messages to every collection."""
    made: set[tuple[str, int]] = set()  # folders and versions that this run has written

    def store(rows: DataFrame, folder: str, version: int) -> None:
        if version not in committed_versions(rows.sparkSession, folder):
            rows.write.mode("overwrite").parquet(version_path(folder, version))
            made.add((folder, version))

    def merge(spark: SparkSession, batch_id: int) -> None:
        for name, kind in COLLECTIONS.items():
            merged, parts = _folders(root, name)
            store(kind.add_up(_stored(spark, root, name, unmerged=not kind.keys)), merged, batch_id)
            # What the merge before this one replaced has no readers left; what this one replaces may have.
            last = batch_id - merge_every
            for folder, version in sorted(made):
                if folder == parts and version <= last or folder == merged and kind.keys and version < last:
                    remove_made(spark, version_path(folder, version))
                    made.remove((folder, version))

    def apply(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        try:
            for name, kind in COLLECTIONS.items():
                store(kind.added(decoded), _folders(root, name)[1], batch_id)
        finally:
            decoded.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merge(batch.sparkSession, batch_id)

    return apply


def serve(
    messages: DataFrame, root: str, trigger: dict | None = None, merge_every: int = 50, partitions: int | None = None
) -> StreamingQuery:
    """Keep all collections under `root` current from a stream of raw messages, until the query is stopped.

    Started again with the same `root`, it goes on after the last finished batch. `trigger` is that of
    `DataStreamWriter.trigger`; by default a batch starts as soon as the one before is done.
    `partitions` is the number of shuffle partitions of a batch, and so of files in a part.
    """
    conf = messages.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    if partitions:
        conf.set("spark.sql.shuffle.partitions", str(partitions))  # the query copies the settings when it starts
    try:
        writer = messages.writeStream.queryName("streaming-analytics").foreachBatch(_store_batches(root, merge_every))
        writer = writer.option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)
