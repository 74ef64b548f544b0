"""Stream analytics as DataFrame functions.

Each function takes decoded playlist messages (see `decode_messages`) and works
on a batch frame as well as a streaming one, so a stream's final result can be
checked against the same function run in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.functions.columns import playlist_index, utc_hour

WINDOW_MEASURES = ["num_tracks", "num_albums", "num_followers", "duration_ms", "num_artists"]


def playlist_followers(decoded: DataFrame) -> DataFrame:
    """A stateless feed: each message's title and follower count (NULLs for undecodable ones)."""
    return decoded.select("name", "num_followers")


def trending_artists(decoded: DataFrame) -> DataFrame:
    """Running count of track entries per artist name; repeats and re-sends count every time."""
    entries = decoded.select(F.explode("tracks.artist_name").alias("artist_name"))
    return entries.groupBy("artist_name").agg(F.count(F.lit(1)).alias("num_artist_tracks_in_all_playlists"))


def trending_tracks(decoded: DataFrame) -> DataFrame:
    """Running count of track entries per track name; same-named songs merge."""
    entries = decoded.select(F.explode("tracks.track_name").alias("track_name"))
    return entries.groupBy("track_name").agg(F.count(F.lit(1)).alias("num_tracks_in_all_playlists"))


def mean_half_even(sum_col: str, count_col: str, places: int = 2) -> Column:
    """sum / count rounded half to even at `places` decimals, exactly, from integer sums.

    Rounding the floating-point mean would round its binary value instead, so
    1.5/100 would become 0.01 rather than 0.02. NULL when count is 0.
    """
    scale = 10**places
    scaled = F.col(sum_col).cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    n = F.col(count_col).cast("decimal(38,0)")
    truncated = F.expr(f"CAST({sum_col} AS DECIMAL(38,0)) * {scale} div {count_col}").cast("decimal(38,0)")
    # Floor division and a remainder in [0, n), whatever the sign of the sum.
    q = F.when(scaled - truncated * n < 0, truncated - 1).otherwise(truncated)
    r = scaled - q * n
    bump = (r * 2 > n) | ((r * 2 == n) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(bump, q + 1).otherwise(q)
    return F.when(F.col(count_col) > 0, rounded.cast("double") / F.lit(float(scale)))


def window_sums(
    decoded: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Exact sums and non-NULL counts of the playlist measures per sliding event-time window.

    They add up over any split of the messages, which means do not.
    """
    timed = decoded.where(F.col("timestamp").isNotNull())
    if watermark:
        timed = timed.withWatermark("timestamp", watermark)
    aggs = []
    for c in WINDOW_MEASURES:
        aggs += [F.sum(F.col(c).cast("decimal(38,0)")).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    return timed.groupBy(F.window("timestamp", length, slide).alias("window")).agg(*aggs)


def window_means(sums: DataFrame) -> DataFrame:
    """The window means from `window_sums`, rounded half to even at 2 decimals."""
    return sums.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[mean_half_even(f"_s_{c}", f"_n_{c}").alias(f"avg_{c}") for c in WINDOW_MEASURES],
    )


def windowed_playlist_stats(
    decoded: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Means of playlist size, albums, followers, duration and artists per sliding event-time window.

    Windows are half-open and aligned to the epoch; a message belongs to every
    window containing its timestamp, and one without a timestamp to none. Means
    skip NULLs and are rounded half to even at 2 decimals. Without `watermark`
    late messages always count and revise old windows; with it, windows close
    once the watermark passes and their state is freed.
    """
    return window_means(window_sums(decoded, length, slide, watermark))


def artist_playlist_counts(decoded: DataFrame, identity: str = "name") -> DataFrame:
    """Entries per (artist, playlist, followers, size) group."""
    if identity == "name":
        keys = ["artist_name", "name", "num_followers", "num_tracks"]
    elif identity == "pid":
        keys = ["artist_name", "pid", "name", "num_followers", "num_tracks"]
    else:
        raise ValueError(f"identity must be 'name' or 'pid', not {identity!r}")
    entries = decoded.select(F.explode("tracks.artist_name").alias("artist_name"), *keys[1:])
    return entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_artist_tracks"))


def with_playlist_index(counts: DataFrame) -> DataFrame:
    """Score the groups of `artist_playlist_counts` by how much of the playlist the artist fills."""
    return counts.withColumn("index", playlist_index("num_artist_tracks", "num_tracks", "num_followers"))


def artist_playlist_index(decoded: DataFrame, identity: str = "name") -> DataFrame:
    """Score every (artist, playlist, followers, size) group by how much of the playlist the artist fills.

    index = (entries / num_tracks) * ln(num_followers) * entries. Every group is
    scored; none is picked as a winner. `identity="pid"` keeps same-titled
    playlists apart.
    """
    return with_playlist_index(artist_playlist_counts(decoded, identity))


def artist_hour_playlist_counts(decoded: DataFrame) -> DataFrame:
    """Entries per (event hour, artist URI, pid): the state behind hourly artist trends."""
    timed = decoded.where(F.col("timestamp").isNotNull())
    entries = timed.select(
        utc_hour(F.col("timestamp")).alias("hour_start"),
        F.explode("tracks.artist_uri").alias("artist_uri"),
        "pid",
    )
    return entries.groupBy("hour_start", "artist_uri", "pid").agg(F.count(F.lit(1)).alias("entries"))


def trending_artists_hourly(per_pid: DataFrame) -> DataFrame:
    """Entries and distinct playlists per (hour, artist URI) from `artist_hour_playlist_counts`."""
    return per_pid.groupBy("hour_start", "artist_uri").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.count("pid").alias("playlists")
    )


def artist_genres(artist_meta: DataFrame) -> DataFrame:
    """(artist_uri, genre) pairs, one per listed genre, from deduplicated artist lookups."""
    unique = artist_meta.dropDuplicates(["artist_uri"])
    return unique.select("artist_uri", F.explode("genres").alias("genre")).dropDuplicates(["artist_uri", "genre"])


def streaming_genre_counts(decoded: DataFrame, genres: DataFrame) -> DataFrame:
    """Running count of entries per artist genre; an entry counts once for each genre of its artist."""
    entries = decoded.select(F.explode("tracks.artist_uri").alias("artist_uri"))
    joined = entries.join(genres, "artist_uri")
    return joined.groupBy("genre").agg(F.count(F.lit(1)).alias("entries"))


def distinct_artists_per_hour(decoded: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct artist URIs per event hour (HyperLogLog++ sketches, bounded state)."""
    timed = decoded.where(F.col("timestamp").isNotNull())
    # Every hour with an entry gets a row; NULL URIs are not counted (an hour of only NULLs gives 0).
    entries = timed.select(F.window("timestamp", "1 hour").alias("hour"), F.explode("tracks.artist_uri").alias("artist_uri"))
    counted = entries.groupBy("hour").agg(F.approx_count_distinct("artist_uri", rsd).alias("artists"))
    return counted.select(F.col("hour.start").alias("hour_start"), F.col("artists").cast("bigint"))


def first_and_last_followers(decoded: DataFrame) -> DataFrame:
    """Per pid, its earliest and latest event time and the followers it had then; works as a streaming aggregation.

    The state of a pid is two (time, followers) pairs, so neither the order nor the batches in which
    messages arrive matter. Of several messages at one time, the one with most followers counts.
    """
    usable = decoded.where(F.col("pid").isNotNull() & F.col("timestamp").isNotNull() & F.col("num_followers").isNotNull())
    earliest = F.min(F.struct("timestamp", (-F.col("num_followers")).alias("minus")))
    latest = F.max(F.struct("timestamp", "num_followers"))
    return usable.groupBy("pid").agg(earliest.alias("first"), latest.alias("last"))


def follower_growth(seen: DataFrame) -> DataFrame:
    """Followers gained between the first and the last time of `first_and_last_followers`, where these differ."""
    followers = [(-F.col("first.minus")).alias("first_followers"), F.col("last.num_followers").alias("last_followers")]
    grown = seen.where(F.col("first.timestamp") < F.col("last.timestamp")).select(
        "pid", F.col("first.timestamp").alias("first_seen"), F.col("last.timestamp").alias("last_seen"), *followers
    )
    return grown.withColumn("gain", F.col("last_followers") - F.col("first_followers"))
