"""Remove lines that resemble an earlier line, by an exact set-similarity join in Spark.

A line is the set of its words; where repeats count, each further occurrence of a word adds
its pair with the word before it. Equal lines are merged first. Words are ordered by how
rare they are; two sets with a Jaccard similarity of t must share one of their first
n - ceil(t * n) + 1 words, so only these prefixes are compared. Set sizes, the place of the
shared word and a signature of the whole set rule out nearly all other pairs, and the rest
are verified on the whole sets.

A line goes as soon as one earlier line is like it. So each line first meets the earliest
line and the one just before itself among those that share one of two words picked by
hash. That settles most members of a group of near copies in linear time; only lines that
are still unsettled meet all earlier lines that share a prefix word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixtape.session import remove_scratch, store_scratch

_RARITY_BITS = 17  # word counts are kept in 2^17 counters, a table of fixed size
_LONG = 64  # words of a line from which its signature needs a second half
_WANTED_BITS = 20  # lines to look up are marked in 2^20 bits, also a table of fixed size


def _words(line: Column) -> Column:
    # Splitting at a plain space takes a fraction of the time, and few lines have other blanks.
    blanks = line.rlike(r"[\x09-\x0D]")
    return F.array_remove(F.when(blanks, F.split(line, r"[\x20\x09-\x0D]")).otherwise(F.split(line, " ")), "")


def _once(value: Column, use) -> Column:
    """What `use` makes of a value that it reads many times and that is to be computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_set(line: Column, repeats: bool) -> Column:
    """Hashes of the different words of a line; with `repeats` also of each repeated word with the one before it."""
    words = F.transform(_words(line), lambda w: F.xxhash64(w))
    if not repeats:
        return F.array_distinct(words)

    def with_pairs(own: Column) -> Column:
        def element(place: Column, i: Column, places: Column) -> Column:
            word, at = place["word"], place["at"]
            return F.when(F.get(places, i - 1)["word"] == word, F.xxhash64(word, F.get(own, at - 1))).otherwise(word)

        placed = F.sort_array(F.transform(own, lambda w, at: F.struct(w.alias("word"), at.alias("at"))))
        return _once(placed, lambda places: F.transform(places, lambda place, i: element(place, i, places)))

    return F.array_distinct(_once(words, with_pairs))


def _slot(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - _RARITY_BITS)


def _rarity(docs: DataFrame) -> Column:
    """Literal array by counter: what turns a word hash's upper bits from its counter into that counter's rank, the rarest lowest."""
    slots = 1 << _RARITY_BITS
    # The counts only order the words, so other blanks and repeats in a line make no difference to the result.
    # The outer form, here and below, keeps Spark from computing the array a second time to test whether it is empty.
    words = docs.select(F.explode_outer(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word")).select(F.xxhash64("word").alias("hash"))
    counts = {r["slot"]: r["count"] for r in words.groupBy(_slot(F.col("hash")).alias("slot")).count().collect()}
    rank = {slot: i for i, slot in enumerate(sorted(range(slots), key=lambda s: (counts.get(s, 0), s)))}
    # Ranks start at the lowest signed number, so that sorting by number sorts by rarity.
    changes = ((s ^ rank[s] ^ slots // 2) for s in range(slots))
    shifted = (str((c - slots if c >= slots // 2 else c) << (64 - _RARITY_BITS)) for c in changes)
    return F.split(F.lit(",".join(shifted)), ",").cast("array<bigint>")


def _lines(docs: DataFrame) -> DataFrame:
    """row_key, n (number of the line), line, line_key and place, which orders all lines; lines without words are never compared."""
    place = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "row_key", "n")
    return (
        docs.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("n", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select("row_key", "n", "line", F.xxhash64("line").alias("line_key"), place.alias("place"))
    )


def _signature(words: Column) -> Column:
    """For each of 64 bits, whether an odd number of words falls on it.

    Two sets differ in at least as many words as their signatures differ in bits.
    """

    def flip(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _sets(lines: DataFrame, changes: Column, threshold: float, repeats: bool) -> DataFrame:
    """Each different line: line_key, first place, times, size, signature, prefix (rarest words first) and picks, two commoner words chosen by hash.

    `half` is the signature of half the words, by hash, of a long line.
    """
    ordered = F.sort_array(F.transform(_word_set(F.col("line"), repeats), lambda w: w.bitwiseXOR(F.get(changes, _slot(w)))))
    size = F.size("sorted")
    # Words that only one copy has are the rarest, so the picks come from behind the prefix.
    middle = F.transform(F.slice("sorted", F.floor(size / 5).cast("int") + 1, F.floor(size * 0.3).cast("int") + 1), lambda w: F.xxhash64(w))
    return (
        lines.select("line_key", "place", F.explode_outer(F.array(ordered)).alias("sorted"))
        .select(
            "line_key",
            "place",
            size.alias("size"),
            _signature(F.col("sorted")).alias("signature"),
            F.when(size >= _LONG, _signature(F.filter("sorted", lambda w: w.bitwiseAND(F.lit(64)) != 0))).otherwise(0).alias("half"),
            F.slice("sorted", F.lit(1), size - F.ceil(size * threshold - 1e-9).cast("int") + 1).alias("prefix"),
            F.explode_outer(F.array(middle)).alias("middle"),
        )
        .withColumn("picks", F.array(F.array_min("middle"), F.array_max("middle")))
        .groupBy("line_key")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"), F.first(F.struct("size", "signature", "half", "prefix", "picks")).alias("set"))
        .select("line_key", "first", "times", "set.*")
    )


def _possible(x: str, y: str, threshold: float) -> Column:
    """Whether the sizes and signatures of two sets leave room for the similarity; never if the size of y is negative."""
    size_x, size_y = F.abs(F.col(f"{x}.size")), F.col(f"{y}.size")
    whole, half = (F.col(f"{x}.{bits}").bitwiseXOR(F.col(f"{y}.{bits}")) for bits in ("signature", "half"))
    in_halves = F.bit_count(half) + F.bit_count(whole.bitwiseXOR(half))
    differing = F.when(F.least(size_x, size_y) >= _LONG, in_halves).otherwise(F.bit_count(whole))
    fits = F.least(size_x, size_y) >= F.greatest(size_x, size_y) * threshold - 1e-9
    return fits & (differing <= size_x + size_y - 2 * _shared_at_least(size_x, size_y, threshold))


def _shared_at_least(size_x: Column, size_y: Column, threshold: float) -> Column:
    return F.ceil((size_x + size_y) * (threshold / (1 + threshold)) - 1e-9)


def _perhaps_in(keys: DataFrame) -> Column:
    """Whether line_key may be among `keys`: false for most others, so that their texts need not be moved."""
    slot = F.shiftrightunsigned("line_key", 64 - _WANTED_BITS)
    bits = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("group")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").cast("int"))).alias("bits")
    )
    marked = {r["group"]: r["bits"] for r in bits.collect()}
    table = F.split(F.lit(",".join(str(marked.get(i, 0)) for i in range(1 << (_WANTED_BITS - 6)))), ",").cast("array<bigint>")
    own = F.get(table, F.shiftright(slot, 6).cast("int"))
    return F.call_function("shiftright", own, slot.cast("int")).bitwiseAND(F.lit(1)) == 1


def _later_lines(pairs: DataFrame, lines: DataFrame, threshold: float, repeats: bool) -> tuple[DataFrame, str]:
    """line_key of the later line of each pair (x, y) that is similar enough, as stored, and its folder."""
    pairs, path = store_scratch(pairs.distinct(), "line-pairs")
    wanted = lines.where(_perhaps_in(pairs.select(F.explode(F.array("x", "y")).alias("line_key"))))
    wanted = wanted.groupBy("line_key").agg(F.min("place").alias("first"), F.first("line").alias("line"))
    sets = wanted.select("line_key", "first", _word_set(F.col("line"), repeats).alias("set"))
    both = pairs.join(sets.toDF("x", "fx", "sx"), "x").join(sets.toDF("y", "fy", "sy"), "y")
    shared = F.size(F.array_intersect("sx", "sy"))
    similar = both.where(shared >= (F.size("sx") + F.size("sy") - shared) * threshold - 1e-9)
    later = store_scratch(similar.select(F.when(F.col("fx") < F.col("fy"), F.col("y")).otherwise(F.col("x")).alias("line_key")).distinct(), "later-lines")
    remove_scratch(lines.sparkSession, path)
    return later


def _removable(lines: DataFrame, changes: Column, threshold: float, repeats: bool) -> tuple[DataFrame, str]:
    """row_key and gone, the numbers of the lines that equal or resemble an earlier one, as stored, and its folder."""
    spark = lines.sparkSession
    sets, sets_path = store_scratch(_sets(lines, changes, threshold, repeats), "line-sets")
    doc = F.col("first.doc_id").alias("doc")

    own = F.struct("line_key", "size", "signature", "half")
    picked = sets.select(doc, own.alias("line"), F.explode("picks").alias("pick"))
    by_age = Window.partitionBy("pick").orderBy("doc", "line")
    earlier = F.array(F.first("line").over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lag("line").over(by_age))
    near = picked.select("line", earlier.alias("earlier")).select("line", F.explode("earlier").alias("other")).where("other.line_key <> line.line_key").where(_possible("line", "other", threshold))
    settled, settled_path = _later_lines(near.select(F.col("other.line_key").alias("x"), F.col("line.line_key").alias("y")), lines, threshold, repeats)

    marked = sets.join(settled.withColumn("settled", F.lit(True)), "line_key", "left")
    # A settled line only serves as an earlier one, which its negative size says. So both sides of the join read the same shuffled rows.
    size = F.when(F.col("settled"), -F.col("size")).otherwise(F.col("size")).alias("size")
    places = marked.select("line_key", doc, size, "signature", "half", F.posexplode("prefix").alias("at", "word"))
    x, y = places.alias("x"), places.alias("y")
    size_x, size_y = F.abs("x.size"), F.col("y.size")
    room = F.least(size_x - F.col("x.at"), size_y - F.col("y.at")) >= _shared_at_least(size_x, size_y, threshold)
    older = (F.col("x.doc") <= F.col("y.doc")) & (F.col("x.line_key") != F.col("y.line_key"))
    rest = x.join(y, (F.col("x.word") == F.col("y.word")) & older & room & _possible("x", "y", threshold))
    others, others_path = _later_lines(rest.select(F.col("x.line_key").alias("x"), F.col("y.line_key").alias("y")), lines, threshold, repeats)

    later = settled.union(others).distinct().withColumn("resembles", F.lit(True))
    # Only lines that occur again or resemble another one can go.
    limits = sets.select("line_key", "first", "times").join(later, "line_key", "left").where("times > 1 or resembles").select("line_key", "first", "resembles")
    gone = lines.select("line_key", "row_key", "n", "place").join(limits, "line_key").where("resembles or place > first")
    stored = store_scratch(gone.groupBy("row_key").agg(F.collect_set("n").alias("gone")), "removed-lines")
    for path in (sets_path, settled_path, others_path):
        remove_scratch(spark, path)
    return stored


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8, repeats: bool = False) -> DataFrame:
    """The columns of `docs` with repeated lines taken out of text, plus n_lines and n_removed.

    A line goes if any line before it, by doc_id and then by place, is equal or at least
    `threshold` similar in its words, whether or not that one stays itself. Lines without words stay.
    With `repeats` a word that occurs again counts again, together with the word before it: long lines
    on one subject may well consist of the same words without being alike.
    Null texts stay null, with no lines. Rows equal in doc_id and text are one document and
    end up equal; rows without a doc_id come first. Columns of `docs` named like the new
    ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    # Own columns stay inside a struct, apart from the names used here.
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    lines = _lines(keyed.select("doc.doc_id", "row_key", "doc.text"))
    gone, _ = _removable(lines, _rarity(docs), threshold, repeats)
    text = F.col("doc.text")
    split = F.split(text, "\n")
    left = F.filter(split, lambda _, n: ~F.array_contains("gone", n))
    shortened = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(left, "\n"))
    own = [shortened.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return keyed.join(gone, "row_key", "left").select(
        *own,
        F.greatest(F.coalesce(F.size(split), F.lit(0)), F.lit(0)).alias("n_lines"),
        F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).alias("n_removed"),
    )
