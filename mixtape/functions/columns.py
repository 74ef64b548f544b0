"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration bands in seconds of playlist duration: label, lower bound (inclusive),
# upper bound (exclusive).
DEFAULT_BANDS = (
    ("short", 0, 1_000),
    ("medium", 1_000, 10_000),
    ("long", 10_000, 10**13),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collaborative_flag(c) -> Column:
    """Text or JSON boolean to a boolean: true/false in any case, surrounding white space ignored; else NULL."""
    text = F.lower(F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", ""))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def duration_band(duration_ms, bands=DEFAULT_BANDS) -> Column:
    """Band label of a duration in milliseconds, compared in whole milliseconds (exact).

    A NULL duration, or one outside every band, gives NULL.
    """
    d = _col(duration_ms)
    expr = None
    for label, lo, hi in bands:
        cond = (d >= F.lit(lo * 1000)) & (d < F.lit(hi * 1000))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def uri_id(uri) -> Column:
    """The bare id of a `kind:type:id` URI (third segment); NULL when it is missing."""
    return F.get(F.split(_col(uri), ":"), 2)


def playlist_index(artist_tracks, num_tracks, num_followers) -> Column:
    """(artist_tracks / num_tracks) * ln(num_followers) * artist_tracks.

    NULL when num_tracks is NULL or 0, or num_followers is NULL or not positive.
    """
    n = _col(artist_tracks).cast("double")
    followers = _col(num_followers)
    share = F.try_divide(n, _col(num_tracks).cast("double"))
    log_followers = F.when(followers > 0, F.log(followers.cast("double")))
    return share * log_followers * n


def release_year(release_date) -> Column:
    """Year from the first four characters of a release date when they form 1900-2100; else NULL."""
    head = F.substring(_col(release_date), 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    return F.when((year >= 1900) & (year <= 2100), year)


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def utc_day(time: Column) -> Column:
    """UTC date, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))
