"""Unnesting playlists into track entries, reading only the fields a job needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def track_entries(df: DataFrame, fields: Sequence[str], carry: Sequence[str] = ("pid",)) -> DataFrame:
    """One row per track entry with `carry` playlist columns and the entry's `fields`.

    The entry fields are zipped from their own arrays (`tracks.<field>`), so a
    Parquet scan reads only those leaves of the nested list.
    """
    zipped = F.arrays_zip(*[F.col(f"tracks.{f}").alias(f) for f in fields])
    return df.select(*carry, F.explode(zipped).alias("_e")).select(*carry, *[F.col(f"_e.{f}").alias(f) for f in fields])


def distinct_rows(df: DataFrame, keep: Sequence[str], fields: Sequence[str] = ()) -> DataFrame:
    """Drop exact repeat rows, keeping only the `keep` columns.

    Two rows are repeats when every column is equal. Rows are compared through
    their pid and a SHA-256 digest of the whole row's JSON form, so the dedup
    shuffles a digest and the kept columns instead of whole playlists. With
    `fields`, `tracks` keeps these entry fields only, as `track_entries` reads them.
    """
    if "pid" not in keep:
        raise ValueError("keep must include pid")
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    # The digest needs every field, so Spark would not leave the others out by itself.
    entries = F.struct(*[F.col(f"tracks.{f}").alias(f) for f in fields]).alias("tracks") if fields else F.col("tracks")
    keyed = df.select(digest.alias("_digest"), *[entries if c == "tracks" else F.col(c) for c in keep])
    return keyed.dropDuplicates(["pid", "_digest"]).select(*keep)


def playlist_followers(df: DataFrame) -> DataFrame:
    """Each pid's largest non-null follower count across all its rows (NULL if none)."""
    return df.groupBy("pid").agg(F.max("num_followers").alias("followers"))
