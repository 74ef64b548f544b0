"""Find credentials in text by known patterns and by the entropy of random-looking strings.

Everything is built from Spark's own expressions. Patterns are located by matching each
hit together with the text before it, so that summed lengths give positions. Strings of
one character class are scanned with a sliding window whose Shannon entropy follows from
symbol counts, updated by one symbol in and one out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: a regular expression, which group of it must be how long, and cheap tests that a text may have one."""

    kind: str
    regex: str
    group: int
    least: int
    hints: tuple[str, ...] = ()


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=6,
        hints=("password", "passwd", "secret", "token", "api_key", "apikey"),
    ),
    Pattern("access", "AKIA[A-Z0-9]+", group=0, least=20, hints=("akia",)),
    Pattern("hex", "[0-9a-f]+", group=0, least=24),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet that count as random when a window has this entropy in bits per symbol."""

    alphabet: str
    entropy: float


CLASSES = (
    CharacterClass("0123456789ABCDEF", 3.0),
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.6),
)
WINDOW = 20

# Strings that are no secrets, however random they look: plain words, snake_case and
# paths without digits, UUIDs, and placeholders.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[0-9]*$",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|x{6}|1234567",
)

_SPAN = "struct<start: int, rank: int, end: int, kind: string, text: string>"


def _located(text: Column, regex: str, groups: list[int]) -> Column:
    """Spans of all leftmost matches, each with the texts of `groups`, in code points."""
    # \G ties each match to the end of the one before, so the skipped text is part of it.
    anchored = F.lit(rf"(?s)\G(.*?)({regex})")
    parts = F.arrays_zip(*(F.regexp_extract_all(text, anchored, F.lit(g)).alias(f"g{k}") for k, g in enumerate([1, 2, *(g + 2 for g in groups)])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, whole: string, part: string>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["g0"])
        end = begin + F.length(part["g1"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["g1"].alias("whole"), part[f"g{1 + len(groups)}"].alias("part"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(parts, start, step, lambda state: state["spans"])


def _as_spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["whole"].alias("text"))
    )


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def pattern_spans(text: Column, lowered: Column, pattern: Pattern, rank: int) -> Column:
    """Matches of a pattern whose group is long enough; too short ones still use up their text."""
    if pattern.hints:
        possible = F.lit(False)
        for hint in pattern.hints:
            possible = possible | lowered.contains(hint)
        found = _located(text, pattern.regex, [pattern.group] if pattern.group else [])
    else:
        # A run of one class is as long as it gets, so shorter runs can be left out at once.
        long_enough = pattern.regex.removesuffix("+") + f"{{{pattern.least},}}"
        possible = text.rlike(long_enough)
        found = _located(text, long_enough, [])
    kept = F.filter(found, lambda s: F.length(s["part"]) >= pattern.least)
    return F.when(possible, _as_spans(kept, pattern.kind, rank)).otherwise(_none())


def random_parts(string: Column, kind: CharacterClass, window: int = WINDOW) -> Column:
    """(first, last) of each separate random part: starts of its first and last window with the class's entropy.

    Windows that overlap belong to one part. The sum of c * log2(c) over the counts c of a
    window gives its entropy as log2(window) - sum / window. A symbol that enters or leaves
    changes one term.
    """
    logs = F.array(*(F.lit(c * log2(c) if c else 0.0) for c in range(window + 2)))
    symbols = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(kind.alphabet), c))
    zeros = F.array_repeat(F.lit(0), len(kind.alphabet))
    none = F.lit(None).cast("int")
    parts = F.array().cast("array<struct<first: int, last: int>>")
    start = F.struct(
        zeros.alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("i"), none.alias("first"), none.alias("last"), parts.alias("parts"), symbols.alias("symbols")
    )

    def term(count: Column) -> Column:
        return F.element_at(logs, count + 1)

    def with_current(state: Column) -> Column:
        return F.concat(state["parts"], F.array(F.struct(state["first"].alias("first"), state["last"].alias("last"))))

    def step(state: Column, enters: Column) -> Column:
        i, counts = state["i"] + 1, state["counts"]
        leaves = F.when(i > window, F.element_at(state["symbols"], F.greatest(i - window, F.lit(1)))).otherwise(0)
        gone = F.when(leaves > 0, F.element_at(counts, F.greatest(leaves, F.lit(1)))).otherwise(0)
        there = F.element_at(counts, enters) - (leaves == enters).cast("int")
        total = state["total"] - F.when(gone > 0, term(gone) - term(F.greatest(gone - 1, F.lit(0)))).otherwise(0.0) + term(there + 1) - term(there)
        updated = F.transform(counts, lambda c, k: c + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        hot = (i >= window) & (log2(window) - total / window >= kind.entropy)
        at = i - window
        apart = at >= state["last"] + window
        return F.struct(
            updated.alias("counts"),
            total.alias("total"),
            i.alias("i"),
            F.when(hot & (state["first"].isNull() | apart), at).otherwise(state["first"]).alias("first"),
            F.when(hot, at).otherwise(state["last"]).alias("last"),
            F.when(apart & hot, with_current(state)).otherwise(state["parts"]).alias("parts"),
            state["symbols"].alias("symbols"),
        )

    return F.aggregate(
        F.filter(symbols, lambda s: s > 0), start, step, lambda state: F.when(state["first"].isNotNull(), with_current(state)).otherwise(state["parts"])
    )


def _allowed(string: Column) -> Column:
    """Whether a string has an allowed form; of name=value, both sides must have one."""
    return F.forall(F.split(string, "="), lambda side: reduce(or_, (side.rlike(form) for form in ALLOWED)))


def _random_spans(text: Column, kind: CharacterClass, rank: int, window: int) -> Column:
    escaped = kind.alphabet.replace("-", r"\-")
    run = rf"(?<![{escaped}])[{escaped}]{{{window},}}"
    found = F.filter(_located(text, run, []), lambda s: ~_allowed(s["whole"]))

    def parts(s: Column) -> Column:
        def narrowed(part: Column) -> Column:
            first, end = part["first"], part["last"] + window
            # The names and values that the part touches, in full.
            before = F.substring_index(F.substring(s["whole"], F.lit(1), first), "=", -1)
            after = F.substring_index(F.substring(s["whole"], end + 1, F.length(s["whole"])), "=", 1)
            string = F.substring(s["whole"], first + 1, end - first)
            return F.struct(
                (s["start"] + first).alias("start"),
                F.lit(rank).alias("rank"),
                (s["start"] + end).alias("end"),
                F.lit("entropy").alias("kind"),
                string.alias("text"),
                _allowed(F.concat(before, string, after)).alias("allowed"),
            )

        return F.transform(random_parts(s["whole"], kind, window), narrowed)

    spans = F.filter(F.flatten(F.transform(found, parts)), lambda s: ~s["allowed"])
    spans = F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "end", "kind", "text"))))
    return F.when(text.rlike(run), spans).otherwise(_none())


def entropy_spans(text: Column, rank: int, window: int = WINDOW) -> Column:
    """The random-looking parts of each string of a character class, without those of an allowed form."""
    return F.array_distinct(F.concat(*(_random_spans(text, kind, rank, window) for kind in CLASSES)))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of the spans, which are ordered by start."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        blanks = F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], state["at"]), F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["done"], kept, blanks).alias("done"))

    blanked = F.aggregate(spans, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The columns of `docs` plus base_spans and spans: credentials in `text`, ordered by start.

    base_spans holds the matches of PATTERNS; spans adds random-looking strings outside of
    them. A span is (start, rank, end, kind, text), in code points from 0, end exclusive;
    rank orders kinds that start together. Null and empty texts have none. Columns of
    `docs` named like the new ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    # Keywords are ASCII, so lower-casing can only add texts to look at, not hide one.
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    base = F.array_sort(F.concat(*(pattern_spans(text, F.col("_lowered"), p, k) for k, p in enumerate(PATTERNS))))
    found = docs.drop("base_spans", "spans").withColumn("_lowered", lowered).withColumn("base_spans", base)
    found = found.withColumn("_rest", _blanked(text, F.col("base_spans")))
    found = found.withColumn("_random", entropy_spans(F.col("_rest"), len(PATTERNS)))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", "_random"))).drop("_lowered", "_rest", "_random")


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
