"""Tracks and artists that playlists name but the lookup tables lack.

Nearly all entries name something that is looked up already. A Bloom filter over the
lookup keys settles most of them where they are read: a URI that it rejects is certainly
missing. What it accepts is reduced to distinct URIs, and only these meet the lookup
table in an exact anti-join, which leaves the few that the filter accepted wrongly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.functions.columns import uri_id

MAX_BITS = 1 << 26  # a filter of 8 MB; with more keys it rejects less, and the anti-join does more
_HASHES = 3


def _positions(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in range(_HASHES)]


def bloom_filter(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every value of `column` and false for most others.

    The filter has about ten bits for each key, but never more than `MAX_BITS`. It becomes a single value
    that each task holds.
    """
    n = keys.count()
    bits = min(MAX_BITS, max(1 << (10 * n).bit_length(), 1 << 10))
    positions = keys.where(F.col(column).isNotNull()).select(F.explode(F.array(*_positions(F.col(column), bits))).alias("at"))
    held = positions.select(F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, CAST(at % 64 AS INT))").alias("bits"))
    # Words without a bit are there too, so that a word is found by its place.
    every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = held.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")).scalar()

    def may_hold(key: Column) -> Column:
        held = F.lit(True)
        for at in _positions(key, bits):
            word = F.get(packed, F.floor(at / 64).cast("int"))
            held = held & (F.call_function("getbit", word, (at % 64).cast("int")) == 1)
        return held

    return may_hold


def missing_targets(entries: DataFrame, lookup: DataFrame, column: str, kind: str) -> DataFrame:
    """Per URI in `column` that the lookup lacks: entries that name it and distinct playlists that hold it.

    `entries` has pid and `column`. A URI without an id in its third part can't be looked up and is left out.
    """
    named = entries.where(F.length(uri_id(column)) > 0).select("pid", F.col(column).alias("uri"))
    known = lookup.select(F.col(column).alias("uri"))
    may_hold = bloom_filter(known, "uri")
    certain = named.where(~may_hold(F.col("uri")))
    accepted = named.where(may_hold(F.col("uri")))
    wrongly = accepted.select("uri").distinct().join(known, "uri", "left_anti")
    missing = certain.unionByName(accepted.join(wrongly, "uri", "left_semi"))
    per_playlist = missing.groupBy("uri", "pid").agg(F.count(F.lit(1)).alias("n"))
    return per_playlist.groupBy("uri").agg(F.sum("n").alias("entries"), F.count("pid").alias("playlists")).select(
        F.lit(kind).alias("kind"), "uri", "entries", "playlists"
    )
