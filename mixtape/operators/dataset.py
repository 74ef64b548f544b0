"""What the playlist history holds as a whole, and which of its playlists break its publisher's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.operators.text import fold_key


def _distinct(field: str) -> Column:
    """Number of distinct non-null values of an entry field."""
    return F.size(F.array_distinct(F.filter(F.coalesce(F.col(f"tracks.{field}"), F.array()), lambda v: v.isNotNull())))


def _length() -> Column:
    return F.coalesce(F.when(F.col("tracks").isNotNull(), F.size("tracks")), F.lit(0))


def _misplaced() -> Column:
    """Whether any entry's `pos` differs from its place in the list."""
    wrong = F.transform("tracks.pos", lambda pos, i: ~pos.eqNullSafe(i))
    return F.coalesce(F.exists(wrong, lambda w: w), F.lit(False))


# Name of each rule and when a row breaks it.
RULES = {
    "albums": lambda: _distinct("album_uri") < 2,
    "artists": lambda: _distinct("artist_uri") < 3,
    "date": lambda: F.coalesce(F.col("modified_at") % 86_400 != 0, F.lit(True)),
    "followers": lambda: F.coalesce(F.col("num_followers") < 1, F.lit(True)),
    "pid": lambda: ~F.coalesce(F.col("pid").rlike(r"\A[0-9]+\z"), F.lit(False)),
    "positions": lambda: _misplaced(),
    "tracks": lambda: ~_length().between(5, 250),
}
REPEATED = "repeated"  # broken by a pid on more than one row


def check_playlists(df: DataFrame) -> DataFrame:
    """Per pid that breaks a rule in any of its rows: its number of rows and the names of the rules broken.

    Each row gives one bit per rule, and the bits of a pid are merged before anything is shuffled, so
    a pid sends one small row per task however often it repeats.
    """
    mask = sum((F.when(broken(), 1 << i).otherwise(0) for i, broken in enumerate(RULES.values())), F.lit(0))
    merged = df.select("pid", mask.cast("int").alias("mask")).groupBy("pid").agg(
        F.count(F.lit(1)).alias("versions"), F.bit_or("mask").alias("mask")
    )
    names = [F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(RULES)]
    names.append(F.when(F.col("versions") > 1, F.lit(REPEATED)))
    return merged.select("pid", "versions", F.array_sort(F.array_compact(F.array(*names))).alias("broken")).where(F.size("broken") > 0)


def dataset_statistics(df: DataFrame) -> DataFrame:
    """One row with how many playlists, versions, entries, tracks, albums, artists and titles there are.

    Every counted value becomes a (kind, value) row, so all distinct counts share one shuffle and each
    task sends a value once. Exact repeat rows are told by a digest and count once. Title keys are folded
    from the distinct titles; an empty key doesn't count.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    described = F.when(F.col("description").rlike(r"(?U)\S"), F.col("pid"))

    def single(kind: str, value: Column, entries: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), entries.cast("long").alias("entries"))

    def listed(kind: str, field: str) -> Column:
        uris = F.array_distinct(F.coalesce(F.col(f"tracks.{field}"), F.array().cast("array<string>")))
        return F.transform(uris, lambda uri: single(kind, uri, F.lit(0)))

    values = F.concat(
        F.array(
            single("versions", digest, _length()),
            single("playlists", F.col("pid"), F.lit(0)),
            single("titles", F.col("name"), F.lit(0)),
            single("described", described, F.lit(0)),
        ),
        listed("tracks", "track_uri"),
        listed("albums", "album_uri"),
        listed("artists", "artist_uri"),
    )
    # Equal values of one kind carry equal entries.
    distinct = df.select(F.inline(values)).where(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.max("entries").alias("entries"))
    keys = df.select("name").distinct().select(fold_key("name").alias("key")).where("key <> ''").agg(F.count_distinct("key")).scalar()

    def count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    entries = F.coalesce(F.sum("entries"), F.lit(0)).cast("long")
    counted = distinct.agg(
        count("playlists").alias("playlists"),
        count("versions").alias("versions"),
        entries.alias("entries"),
        F.try_divide(entries, count("versions")).alias("avg_entries"),
        *[count(kind).alias(kind) for kind in ("tracks", "albums", "artists", "titles")],
        count("described").alias("described"),
    )
    return counted.select(*counted.columns[:-1], keys.alias("title_keys"), "described")
