"""Analytics that join playlist entries to the artist and track lookups.

Entries are first reduced to counts per (pid, URI), so a hot artist or track
becomes one row per playlist before it meets the lookup; the join itself is
planned by adaptive execution (broadcast only when the measured lookup is
small, otherwise a shuffle join with skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixtape.functions.columns import release_year
from mixtape.functions.ranking import top_k
from mixtape.operators.entries import distinct_rows, playlist_followers, track_entries
from mixtape.streaming.queries import artist_genres


def _artist_counts(df: DataFrame) -> DataFrame:
    return track_entries(df, ["artist_uri"]).where(F.col("artist_uri").isNotNull()).groupBy("pid", "artist_uri").agg(
        F.count(F.lit(1)).alias("n")
    )


def genre_share_per_playlist(df: DataFrame, artist_meta: DataFrame) -> DataFrame:
    """Per (pid, genre): entries of the genre's artists, the pid's total entries, and their share.

    Exact repeat rows are dropped first; distinct rows of one pid are pooled.
    """
    rows = distinct_rows(df, ["pid", "tracks"])
    entries = track_entries(rows, ["artist_uri"])
    totals = entries.groupBy("pid").agg(F.count(F.lit(1)).alias("total"))
    per_artist = entries.where(F.col("artist_uri").isNotNull()).groupBy("pid", "artist_uri").agg(F.count(F.lit(1)).alias("n"))
    per_genre = per_artist.join(artist_genres(artist_meta), "artist_uri").groupBy("pid", "genre").agg(
        F.sum("n").cast("bigint").alias("entries")
    )
    return per_genre.join(totals, "pid").select(
        "pid", "genre", "entries", "total", (F.col("entries") / F.col("total")).alias("share")
    )


def genre_popularity(df: DataFrame, artist_meta: DataFrame) -> DataFrame:
    """Per genre: entries of its artists over the whole history, distinct playlists and artists."""
    joined = _artist_counts(df).join(artist_genres(artist_meta), "artist_uri")
    return joined.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.countDistinct("pid").alias("playlists"),
        F.countDistinct("artist_uri").alias("artists"),
    )


def top_playlists_per_genre(df: DataFrame, artist_meta: DataFrame, k: int = 10) -> DataFrame:
    """The k most-followed playlists per genre; a pid belongs to the genres of any of its artists."""
    members = (
        _artist_counts(df).select("pid", "artist_uri").join(artist_genres(artist_meta), "artist_uri").select("pid", "genre").distinct()
    )
    followers = playlist_followers(df).withColumnRenamed("followers", "num_followers")
    ranked = top_k(members.join(followers, "pid"), ["genre"], [F.col("num_followers").desc_nulls_last(), F.col("pid").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "pid", "num_followers")


def _track_counts(df: DataFrame) -> DataFrame:
    rows = distinct_rows(df, ["pid", "tracks"], ["track_uri"])
    return track_entries(rows, ["track_uri"]).groupBy("pid", "track_uri").agg(F.count(F.lit(1)).alias("n"))


def explicit_share_per_playlist(df: DataFrame, track_meta: DataFrame) -> DataFrame:
    """Per pid: entries, entries with a known explicit flag, explicit ones and their share."""
    flags = track_meta.dropDuplicates(["track_uri"]).select("track_uri", "explicit")
    joined = _track_counts(df).join(flags, "track_uri", "left")
    out = joined.groupBy("pid").agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.sum(F.when(F.col("explicit").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("known"),
        F.sum(F.when(F.col("explicit"), F.col("n")).otherwise(0)).cast("bigint").alias("explicit_entries"),
    )
    return out.withColumn("share", F.try_divide(F.col("explicit_entries").cast("double"), F.col("known").cast("double")))


def playlist_release_era(df: DataFrame, track_meta: DataFrame) -> DataFrame:
    """Per pid: dated entries and the smallest, lower-median and largest release year.

    The median comes from a running count over (pid, year) counts, so no list of
    years is ever collected.
    """
    years = track_meta.dropDuplicates(["track_uri"]).select("track_uri", release_year("release_date").alias("year"))
    joined = _track_counts(df).join(years, "track_uri", "left")
    per_year = joined.groupBy("pid", "year").agg(F.sum("n").cast("bigint").alias("n"))
    dated_w = Window.partitionBy("pid")
    running_w = Window.partitionBy("pid").orderBy(F.col("year").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_year.select(
        "pid",
        "year",
        F.sum(F.when(F.col("year").isNotNull(), F.col("n")).otherwise(0)).over(dated_w).alias("dated"),
        F.sum(F.when(F.col("year").isNotNull(), F.col("n")).otherwise(0)).over(running_w).alias("running"),
    )
    half = F.ceil(F.col("dated") / 2)
    return ranked.groupBy("pid").agg(
        F.max("dated").cast("bigint").alias("dated"),
        F.min("year").cast("int").alias("min_year"),
        F.min(F.when(F.col("year").isNotNull() & (F.col("running") >= half), F.col("year"))).cast("int").alias("median_year"),
        F.max("year").cast("int").alias("max_year"),
    )
