"""Document fingerprints from closed syncmers, built from Spark's own expressions.

A run of k words is an anchor if the smallest hash among its words belongs to the first or
the last of them. That depends on these k words alone, so a passage keeps its anchors
wherever it stands. Long words, and those of scripts without blanks, count as overlapping
pieces of four characters, so every text has anchors in proportion to its length. A fingerprint holds all anchors of a document with their places;
comparing two fingerprints counts the anchors that both have in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BYTES = 8 << 20
_REPEATS = 32  # how far apart in count two occurrences of a repeated anchor may match


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    """What lies between blanks; words of over 24 characters, or mostly of three bytes or more each, in pieces."""
    def unbroken(w: Column) -> Column:
        return (F.octet_length(w) > 12) & ((F.length(w) > 24) | (F.octet_length(w) > 2 * F.length(w)))

    def pieces(w: Column) -> Column:
        return _once(F.split(w, ""), lambda c: F.transform(F.sequence(F.lit(1), F.size(c) - 3), lambda i: F.array_join(F.slice(c, i, 4), "")))

    def cut(words: Column) -> Column:
        return F.when(F.exists(words, unbroken), F.flatten(F.transform(words, lambda w: F.when(unbroken(w), pieces(w)).otherwise(F.array(w))))).otherwise(words)

    return _once(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), cut)


def placed_anchors(text: Column, k: int) -> Column:
    """(at, anchor): first word, from 0, and hash of each closed syncmer of k words.

    Pieces of a word count as words. A text of fewer words, but not none, is one anchor.
    """

    def chosen(h: Column) -> Column:
        def run(i: Column) -> Column:
            return F.slice(h, i, k)

        edge = F.filter(
            F.sequence(F.lit(1), F.size(h) - (k - 1)),
            lambda i: F.least(F.element_at(h, i), F.element_at(h, i + (k - 1))) == F.array_min(run(i)),
        )
        return (
            F.when(F.size(h) >= k, F.transform(edge, lambda i: F.struct((i - 1).alias("at"), F.xxhash64(run(i)).alias("anchor"))))
            .when(F.size(h) > 0, F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(h).alias("anchor"))))
            .otherwise(F.array().cast("array<struct<at: int, anchor: bigint>>"))
        )

    return _once(F.transform(_words(text), lambda w: F.xxhash64(w)), chosen)


def anchors(text: Column, k: int) -> Column:
    """The hashes of `placed_anchors`, in order."""
    return placed_anchors(text, k)["anchor"]


def fingerprint(text: Column, k: int = 3) -> Column:
    """All anchors in order, with their places; anchors as unsigned 32-bit numbers."""
    return F.transform(placed_anchors(text, k), lambda a: F.struct(a["at"].alias("at"), F.shiftrightunsigned(a["anchor"], 32).alias("anchor")))


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as text: place:anchor, joined by commas, anchors in eight hexadecimal digits."""
    return F.array_join(F.transform(prints, lambda a: F.concat_ws(":", a["at"].cast("string"), F.lower(F.lpad(F.hex(a["anchor"]), 8, "0")))), ",")


def _n_leading(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common before the first difference."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def _equal_places(a: Column, b: Column) -> Column:
    """(a, b): places of equal elements, ascending by a and then descending by b; b is negative."""
    def side(values: Column, k: int) -> Column:
        return F.transform(values, lambda v, i: F.struct(v.alias("value"), F.lit(k).alias("side"), i.alias("at")))

    def pairs(both: Column) -> Column:
        def cross(group: Column) -> Column:
            ours, theirs = F.filter(group, lambda x: x["side"] == 0), F.filter(group, lambda x: x["side"] == 1)

            def near(x: Column, n: Column) -> Column:
                return F.transform(F.slice(theirs, F.greatest(n - _REPEATS, F.lit(0)) + 1, F.lit(2 * _REPEATS + 1)), lambda y: F.struct(x["at"].alias("a"), (-y["at"]).alias("b")))

            return F.flatten(F.transform(ours, near))

        def groups(heads: Column) -> Column:
            ends = F.transform(heads, lambda h, i: F.struct(h.alias("first"), F.coalesce(F.get(heads, i + 1), F.size(both)).alias("end")))
            shared = F.filter(ends, lambda g: F.get(both, g["first"])["side"] < F.get(both, g["end"] - 1)["side"])
            return F.flatten(F.transform(shared, lambda g: cross(F.slice(both, g["first"] + 1, g["end"] - g["first"]))))

        heads = F.filter(F.sequence(F.lit(0), F.size(both) - 1), lambda i: ~F.get(both, i)["value"].eqNullSafe(F.get(both, i - 1)["value"]))
        return _once(heads, groups)

    return F.sort_array(_once(F.sort_array(F.concat(side(a, 0), side(b, 1))), pairs))


def _longest_ascent(pairs: Column) -> Column:
    """Length of the longest choice of pairs that ascends in both places."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(30))))

    # tails[n] is the smallest place at which an ascent of n + 1 pairs can end.
    def step(tails: Column, pair: Column) -> Column:
        place = -pair["b"]
        n = F.aggregate(steps, F.lit(0), lambda n, s: F.when(F.get(tails, n + s - 1) < place, n + s).otherwise(n))
        replaced = _once(n, lambda n: F.concat(F.slice(tails, F.lit(1), n), F.array(place), F.slice(tails, n + 2, F.size(tails))))
        return F.when(F.coalesce(F.get(tails, F.size(tails) - 1) < place, F.lit(True)), F.concat(tails, F.array(place))).otherwise(replaced)

    return F.aggregate(pairs, F.array().cast("array<int>"), step, F.size)


def n_matched(a: Column, b: Column) -> Column:
    """Length of the longest sequence of elements that two arrays have in the same order.

    Of an element that occurs more than 32 times, occurrences match only if their counts
    from the start differ by at most 32. The common start and end always match.
    """
    def without_start(x: Column) -> Column:
        def without_end(y: Column) -> Column:
            def middle(n: Column) -> Column:
                ours, theirs = F.slice(y["a"], n + 1, F.size(y["a"])), F.slice(y["b"], n + 1, F.size(y["b"]))
                # Both are reversed here, which leaves the length as it is.
                return x["n"] + n + F.when(F.arrays_overlap(ours, theirs), _longest_ascent(_equal_places(ours, theirs))).otherwise(0)

            return _once(_n_leading(y["a"], y["b"]), middle)

        ends = (F.reverse(F.slice(x[c], x["n"] + 1, F.size(x[c]))).alias(c) for c in ("a", "b"))
        return _once(F.struct(*ends), without_end)

    return _once(F.struct(a.alias("a"), b.alias("b"), _n_leading(a, b).alias("n")), without_start)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two fingerprints that match in the same order, 1 if neither has any."""
    matched = n_matched(a["anchor"], b["anchor"])
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(_once(matched, lambda n: n / (F.size(a) + F.size(b) - n))).cast("double")


def _n_up_to(bounds: list, value: Column, kind: str) -> Column:
    """How many of the ascending `bounds`, of the SQL type `kind`, are not above the value; 0 for null.

    The bounds are one literal, and a value is compared with a few of them only.
    """
    if not bounds:
        return F.lit(0)
    values = F.split(F.lit(",".join(map(str, bounds))), ",").cast(f"array<{kind}>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, s: F.when(F.get(values, n + s - 1) <= value, n + s).otherwise(n))


def with_next_document(docs: DataFrame, columns: list[str], computed: dict[str, Column]) -> DataFrame:
    """Add next_<column> from the document that follows in ascending doc_id; after the last comes the first.

    `computed` columns are added too, once documents are dealt out, so they are not shuffled.

    Documents are dealt to ranges of doc_id of about 8 MB of text. The first one of each
    range also goes to the range before, where it follows the last. Rows that share a
    doc_id follow each other in order of their text; rows without one come first.
    """
    total = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    n = int((total[0] or 0) // _BUCKET_BYTES) + 1
    steps = [i / n for i in range(1, n)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 10 * n)).first()[0] or [])) if steps else []
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.withColumn("_bucket", _n_up_to(bounds, F.col("doc_id"), kind))
    # One row for each range: its smallest doc_id, null first.
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    firsts = sorted((r[0], r[1]["doc_id"]) for r in dealt.groupBy("_bucket").agg(F.min(order).alias("m")).collect())
    befores = [(own, doc_id, before) for (own, doc_id), (before, _) in zip(firsts, [*firsts[-1:], *firsts[:-1]])]
    leads = docs.sparkSession.createDataFrame(befores, f"_own int, _first {kind}, _before int")
    dealt = dealt.join(F.broadcast(leads), (F.col("_bucket") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left")

    def place(bucket: str, extra: bool) -> Column:
        return F.struct(F.col(bucket).alias("bucket"), F.lit(extra).alias("extra"))

    own = F.array(place("_bucket", False))
    places = F.when(F.col("_before").isNull(), own).otherwise(F.concat(own, F.array(place("_before", True))))
    placed = dealt.select(*docs.columns, F.inline(places)).repartition("bucket").withColumns(computed)
    window = Window.partitionBy("bucket").orderBy("extra", F.col("doc_id").asc_nulls_first(), "text")
    return placed.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns}).where("not extra").drop("bucket", "extra")


def compare_with_edits(docs: DataFrame, k: int = 3) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare them.

    In the edited text, the last half of the characters gives way to the start of the next
    document. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next document, 0 to
    1). `docs` has doc_id and text; other columns are ignored. Null texts are empty, and an
    empty fingerprint equals only another empty one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next_document(texts, ["text", "print"], {"print": fingerprint(F.col("text"), k)})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    both = both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "print",
        "next_print",
        fingerprint(F.col("edited"), k).alias("edited_print"),
    )
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("print")).alias("fingerprint"),
        fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
