"""Folding names and titles so that their variants group together.

A key is the text after Unicode NFKC normalisation, full case folding,
trimming and collapsing every run of white space to one space. Spark has no
NFKC or full case folding built in, so the key is computed by a vectorised
pandas UDF, and only once per distinct raw text: entries are first reduced to
distinct names by Spark, so the Python work scales with the vocabulary, not
with the number of entries.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mixtape.operators.entries import track_entries


def fold_text(text: str | None) -> str | None:
    """NFKC, full case fold, trim and collapse white space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def fold_key(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


# The folding helpers travel with the task, so Python workers need only the
# standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def popular_playlist_titles(df: DataFrame) -> DataFrame:
    """Per folded title key: distinct playlists, distinct raw titles and the followers of its playlists.

    followers sums, over the key's distinct pids, each pid's largest follower
    count among its rows with that key.
    """
    titled = df.where(F.col("name").isNotNull()).select("pid", "name", "num_followers")
    per_name = titled.groupBy("name", "pid").agg(F.max("num_followers").alias("f"))
    keys = per_name.select("name").distinct().withColumn("title_key", fold_key("name")).where(F.col("title_key") != "")
    keyed = per_name.join(keys, "name")
    per_pid = keyed.groupBy("title_key", "pid").agg(F.max("f").alias("f"))
    counts = per_pid.groupBy("title_key").agg(F.count(F.lit(1)).alias("playlists"), F.sum("f").cast("bigint").alias("followers"))
    variants = keys.groupBy("title_key").agg(F.count(F.lit(1)).alias("variants"))
    return counts.join(variants, "title_key").select("title_key", "playlists", "variants", "followers")


def artist_name_variants(df: DataFrame) -> DataFrame:
    """Folded artist-name keys carried by two or more distinct raw names, with URIs and entries."""
    entries = track_entries(df, ["artist_name", "artist_uri"], carry=()).where(F.col("artist_name").isNotNull())
    per_name = entries.groupBy("artist_name", "artist_uri").agg(F.count(F.lit(1)).alias("n"))
    keys = per_name.select("artist_name").distinct().withColumn("name_key", fold_key("artist_name"))
    keyed = per_name.join(keys, "artist_name")
    grouped = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        F.countDistinct("artist_uri").alias("uris"),
        F.sum("n").cast("bigint").alias("entries"),
    )
    return grouped.where(F.size("names") >= 2)
