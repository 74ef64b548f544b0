"""Analytics jobs over the playlist history and the artist and track lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixtape.operators import catalog, cooccurrence, dataset, enrich, genres, graph, itemsets, missing, similar, text
from mixtape.operators.entries import track_entries
from mixtape.operators.snapshot import latest_snapshot
from mixtape.schema import ARTIST_META, PLAYLIST_RAW, TRACK_META
from mixtape.session import scratch_path
from mixtape.sources.messages import decode_messages, read_message_table
from mixtape.sources.playlists import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "playlists", PLAYLIST_RAW)


def _artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artist_meta", ARTIST_META)


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_meta", TRACK_META)


def artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, playlists, tracks and followers reached by each artist URI."""
    return catalog.artist_reach(_history(spark, tables_dir))


def top_tracks_by_playlist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 tracks found in the most distinct playlists."""
    return catalog.top_tracks_by_playlist_count(_history(spark, tables_dir))


def top_albums_by_playlist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 albums found in the most distinct playlists."""
    return catalog.top_albums_by_playlist_count(_history(spark, tables_dir))


def popularity_decile_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue popularity decile, how many tracks appear in playlists and how widely."""
    return catalog.popularity_decile_presence(_history(spark, tables_dir), _tracks(spark, tables_dir))


def track_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track names shared by different track URIs."""
    return catalog.track_name_collisions(_history(spark, tables_dir))


def duration_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists and followers per duration band."""
    return catalog.duration_band_summary(_history(spark, tables_dir))


def follower_percentiles_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate follower percentiles per duration band."""
    return catalog.follower_percentiles_by_band(_history(spark, tables_dir))


def approx_artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct playlists per artist."""
    return catalog.approx_artist_reach(_history(spark, tables_dir))


def genre_share_per_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each playlist's entries per artist genre."""
    return genres.genre_share_per_playlist(_history(spark, tables_dir), _artists(spark, tables_dir))


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres by how much of the history they fill."""
    return genres.genre_popularity(_history(spark, tables_dir), _artists(spark, tables_dir))


def top_playlists_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-followed playlists per genre."""
    return genres.top_playlists_per_genre(_history(spark, tables_dir), _artists(spark, tables_dir))


def explicit_share_per_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each playlist's entries marked explicit."""
    return genres.explicit_share_per_playlist(_history(spark, tables_dir), _tracks(spark, tables_dir))


def playlist_release_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-year range and lower median of each playlist's tracks."""
    return genres.playlist_release_era(_history(spark, tables_dir), _tracks(spark, tables_dir))


def popular_playlist_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists per folded title key."""
    return text.popular_playlist_titles(_history(spark, tables_dir))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist names that differ only by case, white space or Unicode form."""
    return text.artist_name_variants(_history(spark, tables_dir))


def artist_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist pairs found together in at least five playlists."""
    return cooccurrence.artist_pair_cooccurrence(_history(spark, tables_dir))


def track_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track pairs found together in at least ten playlists."""
    return cooccurrence.track_pair_cooccurrence(_history(spark, tables_dir))


def related_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each artist, the ten most similar artists by Jaccard similarity of their playlists."""
    return cooccurrence.related_artists(_history(spark, tables_dir))


def near_duplicate_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of playlists whose track sets are at least 80% the same (Jaccard)."""
    return cooccurrence.near_duplicate_playlists(_history(spark, tables_dir))


def similar_playlists_top_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each playlist, up to five others that share three tracks and 5 % of all their tracks at least."""
    return similar.similar_playlists(_history(spark, tables_dir))


def frequent_track_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track sets held by at least half a percent of playlists."""
    return itemsets.frequent_track_sets(_history(spark, tables_dir))


def track_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules between tracks with confidence and lift."""
    return itemsets.track_association_rules(_history(spark, tables_dir))


def artist_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of artists in the co-occurrence graph."""
    return graph.artist_pagerank(_history(spark, tables_dir))


def artist_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of artists sharing at least three playlists."""
    return graph.artist_communities(_history(spark, tables_dir))


def enrich_playlist_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current playlists with every entry enriched from the lookups, misses flagged as deleted."""
    return enrich.enrich_tracks(latest_snapshot(_history(spark, tables_dir)), _tracks(spark, tables_dir), _artists(spark, tables_dir))


def enrich_playlist_tracks_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current playlists keeping only entries whose track and artist are both found by id."""
    return enrich.enrich_tracks_strict(
        latest_snapshot(_history(spark, tables_dir)), _tracks(spark, tables_dir), _artists(spark, tables_dir)
    )


def missing_lookup_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and artists that the history or the stream names but the lookup tables lack."""
    decoded = decode_messages(read_message_table(spark, f"{tables_dir.rstrip('/')}/playlist_messages.parquet"))
    # Stored first: the entries are read several times, and messages are costly to decode.
    path = scratch_path(spark, "named-targets")
    for source in (_history(spark, tables_dir), decoded):
        track_entries(source, ["track_uri", "artist_uri"]).write.mode("append").parquet(path)
    entries = spark.read.parquet(path)
    tracks = missing.missing_targets(entries, _tracks(spark, tables_dir), "track_uri", "track")
    return tracks.unionByName(missing.missing_targets(entries, _artists(spark, tables_dir), "artist_uri", "artist"))


def playlist_dataset_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of overall statistics of the history."""
    return dataset.dataset_statistics(_history(spark, tables_dir))


def check_playlist_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists of the history that break a rule of its publisher, with the rules broken."""
    return dataset.check_playlists(_history(spark, tables_dir))
