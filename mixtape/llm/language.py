"""Tell a text's language by how few bits each language's byte model needs for it.

Every language has a context tree over bytes: the last three, two, one or no bytes
predict the next one. A byte that a context has not seen is coded by an escape and then
by the next shorter context. After learning, the statistics are frozen, and a text's
exact code length is the sum over all of its bytes.

Letters are compared in lower case; digits count as one symbol, and so do blanks and
ASCII punctuation. The symbols in use are the 63 most frequent ones and one for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W

SYMBOLS = 64
UNDETERMINED = "und"

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[:0x80] = 0x20
_CLASS[0x30:0x3A] = 0x30
_CLASS[0x61:0x7B] = np.arange(0x61, 0x7B)
_CLASS[0x41:0x5B] = np.arange(0x61, 0x7B)


def _contexts(symbols: np.ndarray, heads: np.ndarray, blank: int) -> list[np.ndarray]:
    """The symbols one, two and three places before each; before a document's start lie blanks."""
    out = []
    for _ in range(3):
        symbols = np.r_[np.full(1, blank, symbols.dtype), symbols[:-1]]
        symbols[heads] = blank
        out.append(symbols)
    return out


def _quads(values: np.ndarray, heads: np.ndarray, blank: int, base: int) -> np.ndarray:
    one, two, three = _contexts(values, heads, blank)
    return ((three.astype(np.int64) * base + two) * base + one) * base + values


def _count_quads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in sorted(set(langs)):
            for block in W.blocks(batch["text"].filter(pa.array(langs == lang))):
                heads = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]
                quad, n = np.unique(_quads(_CLASS[block.data], heads, 0x20, 256), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(quad)), pa.array(quad), pa.array(n)], names=["lang", "quad", "n"])


def _costs(counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code lengths in nats of each symbol in each context, and each context's escape.

    counts is contexts x symbols; shorter holds the costs after dropping the oldest
    symbol, in the same shape. An unseen context costs nothing to leave.
    """
    total, kinds = counts.sum(axis=1), (counts > 0).sum(axis=1)
    escape = np.where(total > 0, np.log(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
    seen = np.log(np.maximum(total + kinds, 1))[:, None] - np.log(np.maximum(counts, 1))
    return np.where(counts > 0, seen, escape[:, None] + shorter), escape


class LanguageModel:
    """Frozen context trees of all languages, as tables of code lengths.

    `quads` and `costs` hold the four-symbol sequences seen in any language; for others,
    `escapes` (by the three symbols before) and `shorter` (by the last three) add up.
    """

    def __init__(self, langs: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.langs = langs
        frequency = np.zeros(256)
        for quad, n in counts.values():
            frequency += np.bincount(quad & 0xFF, n, 256)
        frequency[0x20] = np.inf
        common = np.argsort(-frequency, kind="stable")[: SYMBOLS - 1]
        code = np.full(256, SYMBOLS - 1, np.uint8)
        code[common] = np.arange(SYMBOLS - 1)
        self.code = code[_CLASS]
        self.blank = int(code[0x20])
        coded = {}
        for lang, (quad, n) in counts.items():
            own = np.zeros(len(quad), np.int64)
            for shift in (24, 16, 8, 0):
                own = own * SYMBOLS + code[quad >> shift & 0xFF]
            value, where = np.unique(own, return_inverse=True)
            coded[lang] = value, np.bincount(where, n)
        self.quads = np.unique(np.concatenate([q for q, _ in coded.values()])) if coded else np.zeros(0, np.int64)
        size = SYMBOLS**3
        self.costs = np.zeros((len(self.quads), len(langs)), np.float32)
        self.escapes, self.shorter = (np.zeros((size, len(langs)), np.float32) for _ in range(2))
        for k, lang in enumerate(langs):
            quad, n = coded[lang]
            cost = np.full((1, SYMBOLS), np.log(SYMBOLS))
            for order in range(3):
                own = np.bincount(quad % SYMBOLS ** (order + 1), n, SYMBOLS ** (order + 1)).reshape(-1, SYMBOLS)
                cost, _ = _costs(own, np.tile(cost, (max(1, len(own) // len(cost)), 1)))
            self.shorter[:, k] = cost.reshape(-1)
            context = quad // SYMBOLS
            total, kinds = np.bincount(context, n, size), np.bincount(context, minlength=size)
            escape = np.where(total > 0, np.log(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
            self.escapes[:, k] = escape
            self.costs[:, k] = escape[self.quads // SYMBOLS] + cost.reshape(-1)[self.quads % size]
            at = np.searchsorted(self.quads, quad)
            self.costs[at, k] = np.log(np.maximum(total + kinds, 1))[context] - np.log(n)

    def code_lengths(self, block: W.Block, row_of: np.ndarray) -> np.ndarray:
        """Nats that each language needs for each document; `row_of` is `index()`."""
        out = np.zeros((len(block), len(self.langs)))
        filled = block.offsets[:-1] < block.offsets[1:]
        heads = block.offsets[:-1][filled]
        if len(heads):
            quad = _quads(self.code[block.data], heads, self.blank, SYMBOLS)
            row = row_of[quad]
            cost = self.costs[row]
            missing = np.flatnonzero(row < 0)
            cost[missing] = self.escapes[quad[missing] // SYMBOLS] + self.shorter[quad[missing] % SYMBOLS**3]
            out[filled] = np.add.reduceat(cost, heads, axis=0, dtype=np.float64)
        return out

    def index(self) -> np.ndarray:
        """Row in `costs` of every possible four-symbol sequence, or -1."""
        row = np.full(SYMBOLS**4, -1, np.int32)
        row[self.quads] = np.arange(len(self.quads))
        return row


def fit_languages(docs: DataFrame, max_rows: int = 1500) -> LanguageModel:
    """Learn from text and lang; of each language about `max_rows` documents, chosen by a hash of doc_id."""
    named = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    chosen = None
    for lang, n in sorted(sizes.items()):
        take = (F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max_rows / n * 1_000_000)
        chosen = take if chosen is None else chosen | take
    if chosen is None:
        return LanguageModel([], {})
    counted = named.where(chosen).select("lang", "text").mapInArrow(_count_quads, "lang string, quad long, n long")
    summed = counted.groupBy("lang", "quad").agg(F.sum("n").alias("n")).toPandas()
    counts = {lang: (own["quad"].to_numpy(np.int64), own["n"].to_numpy(float)) for lang, own in summed.groupby("lang")}
    return LanguageModel(sorted(counts), counts)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of `docs` plus lang_pred and score.

    score is the predicted language's share of the probability that all languages give
    the text. Texts that are null or have no letter are "und" with score 0, as is every
    text if the model knows no language. Equal code lengths go to the first language in
    alphabetical order. Columns of `docs` named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "_has_letter")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        row_of = model.index()
        for batch in batches:
            *columns, letters = batch.columns
            pred = np.full(batch.num_rows, UNDETERMINED, object)
            score = np.zeros(batch.num_rows)
            for block in W.blocks(batch["text"]) if model.langs else ():
                lengths = model.code_lengths(block, row_of)
                own = slice(block.first, block.first + len(block))
                pred[own] = np.array(model.langs, object)[lengths.argmin(axis=1)]
                score[own] = 1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
            known = letters.to_numpy(zero_copy_only=False).astype(bool)
            pred[~known], score[~known] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pred, pa.string()), pa.array(score)], names=[*batch.schema.names[:-1], "lang_pred", "score"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    lettered = docs.withColumn("_has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return lettered.mapInArrow(run, f"{fields}, lang_pred string, score double")
