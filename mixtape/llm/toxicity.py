"""Find toxic passages as maximum-scoring segments of word log-odds.

Each word (or the start of a longer word, so that inflected forms count) has a
log-odds between toxic and clean documents, smoothed by a Dirichlet prior in
proportion to its overall frequency, minus a fixed cost per word. A linear scan
finds every maximal segment of positive score. How surprising a segment is follows
from the extreme-value distribution of such scores in clean text; the surprise of a
document's significant segments is summed and turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W
from mixtape.session import scratch_path

PREFIXES = (5, 6)  # bytes at the start of a word that count as tokens of their own
_BLOCK_BYTES = 1 << 18  # of text looked at together; a block takes some seventy times its size in memory


@dataclass
class ToxicityModel:
    """Token log-odds and the calibration of segment scores."""

    tokens: np.ndarray  # sorted hashes
    log_odds: np.ndarray
    cost: float
    scale: float = 1.0  # lambda of the extreme-value distribution
    density: float = 1e-3  # K: chance segments per clean word
    slope: float = 1.0
    intercept: float = -4.0

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * surprise, -500, 500)))


def _tokens(block: W.Block) -> tuple[W.Words, list[np.ndarray]]:
    """Hashes of every word and of its starts; a start as long as the word equals the word."""
    found = W.split_words(block, W.LETTERS_AND_DIGITS)
    starts = [W.Words(found.start, np.minimum(found.end, found.start + n), found.first) for n in PREFIXES]
    return found, [W.hash_words(block, w) for w in (found, *starts)]


def _placed_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different token of a document with a hash of the two words before it."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int32)
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for block in W.blocks(batch["text"], _BLOCK_BYTES):
            found, hashes = _tokens(block.lowered())
            row = np.repeat(np.arange(block.first, block.first + len(block)), np.diff(found.first))
            # A word no longer than a prefix yields the same hash again; it counts once.
            once = [np.ones(len(row), bool)] + [found.end - found.start > n for n in PREFIXES]
            before = np.r_[np.zeros(2, np.uint64), hashes[0]]
            before = W.mix(before[1:-1] + W.mix(before[:-2]))
            token, context, row = (np.concatenate([x[o] for x, o in zip(parts, once)]) for parts in (hashes, [before] * len(once), [row] * len(once)))
            _, first = np.unique(W.mix(token ^ context) + row.astype(np.uint64), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[first].view(np.int64)), pa.array(context[first].view(np.int64)), pa.array(ids[row[first]]), pa.array(toxic[row[first]])],
                names=["token", "context", "doc_id", "toxic"],
            )


def word_scores(model: ToxicityModel, hashes: list[np.ndarray]) -> np.ndarray:
    """Score of each word: the log-odds of whichever of its tokens says most, less the cost."""
    best = np.zeros(len(hashes[0]), np.float64)
    if len(model.tokens):
        for own in hashes:
            at = np.minimum(np.searchsorted(model.tokens, own), len(model.tokens) - 1)
            odds = np.where(model.tokens[at] == own, model.log_odds[at], 0.0)
            best = np.where(np.abs(odds) > np.abs(best), odds, best)
    return best - model.cost


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in one pass over the positive entries.

    `before` and `after` are running totals around a segment. A new segment joins
    earlier ones back to the nearest that began at a lower total, if it tops that one.
    """
    totals = np.r_[0.0, np.cumsum(scores)]
    stack: list[tuple[float, float, int, int, int]] = []  # before, after, start, end, nearest entry that began lower
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, start = totals[i], totals[i + 1], i
        j = len(stack) - 1
        while True:
            while j >= 0 and stack[j][0] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= after:
                break
            before, start = stack[j][0], stack[j][2]
            del stack[j:]
            j = len(stack) - 1
        stack.append((before, after, start, i + 1, j))
    return [(start, end, float(after - before)) for before, after, start, end, _ in stack]


def _documents(model: ToxicityModel, texts) -> Iterator[tuple[int, np.ndarray, list[tuple[int, int, float]]]]:
    """(row, word scores, segments) of every document of a batch."""
    for block in W.blocks(texts, _BLOCK_BYTES):
        found, hashes = _tokens(block.lowered())
        scores = word_scores(model, hashes)
        positive = np.r_[0, np.cumsum(scores > 0)][found.first]
        for i in range(len(block)):
            own = scores[found.first[i] : found.first[i + 1]]
            yield block.first + i, own, maximal_segments(own) if positive[i + 1] > positive[i] else []


def surprise(model: ToxicityModel, n_words: int, segments: list[tuple[int, int, float]]) -> tuple[float, list[int]]:
    """Summed -ln of expected chance segments as good as each significant one, and their positions in the list."""
    if not segments:
        return 0.0, []
    own = model.scale * np.array([s for _, _, s in segments]) - np.log(max(model.density * n_words, 1e-9))
    return float(own[own > 0].sum()), np.flatnonzero(own > 0).tolist()


def _scale_of(scores: np.ndarray) -> float:
    """The positive root of mean(exp(x * score)) = 1, or 1 where clean text has no positive word."""
    if not (scores > 0).any() or scores.mean() >= 0:
        return 1.0
    value, count = np.unique(scores.round(3), return_counts=True)
    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        top = (mid * value).max()
        low, high = (mid, high) if top + np.log((count * np.exp(mid * value - top)).sum() / count.sum()) < 0 else (low, mid)
    return max(low, 0.05)


def _calibrate(model: ToxicityModel, rows: list, weights: dict[int, float]) -> None:
    clean = [(own, segments) for toxic, own, segments in rows if not toxic]
    words = np.concatenate([own for own, _ in clean]) if clean else np.zeros(0)
    if len(words):
        model.scale = _scale_of(words)
        chance = np.array([score for _, segments in clean for _, _, score in segments])
        if len(chance):
            # The upper half of the chance segments shows how fast their number falls with the score.
            middle = np.median(chance)
            upper = chance[chance >= middle]
            model.scale = min(model.scale, 1 / max(float((upper - middle).mean()), 0.05))
            model.density = len(upper) * float(np.exp(model.scale * middle)) / len(words)
    x = np.array([surprise(model, len(own), segments)[0] for _, own, segments in rows])
    y = np.array([toxic for toxic, _, _ in rows], float)
    w = np.array([weights[t] for t, _, _ in rows])
    features, beta = np.c_[np.ones(len(x)), np.minimum(x, 50)], np.array([-2.0, 0.5])
    for _ in range(50):  # Newton steps of a logistic regression with a weak pull towards zero
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -500, 500)))
        slope = features.T @ (w * (y - p)) - 0.01 * beta
        curve = (features * (w * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    if beta[1] > 0:
        model.intercept, model.slope = float(beta[0]), float(beta[1])


def _scored_sample(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_pylist()
            rows = [
                {"toxic": toxic[i], "scores": own.astype("<f4").tobytes(), "segments": np.array([s for _, _, s in segments], "<f4").tobytes()}
                for i, own, segments in _documents(model, batch["text"])
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("scores", pa.binary()), ("segments", pa.binary())]))

    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000, prior: float = 1000.0, cost: float = 0.25
) -> ToxicityModel:
    """Learn token log-odds and their calibration from labelled documents.

    `labels` has doc_id and toxic (0 or 1); rows with a null in either are left out. Of
    each class about `max_rows` documents are used, chosen by a hash of doc_id: three quarters
    for the log-odds, the others for the calibration. `prior` is the weight
    of the Dirichlet prior in words, `cost` what every word takes off a segment.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, max_rows / sizes.get(1, 1)).otherwise(max_rows / sizes.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    path = scratch_path(spark, "toxicity-sample")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8)))
    # A token counts once for each document that has it in a place (after two words) where no earlier
    # document of its class has it. So neither a long document nor copies of one make its usual words telling.
    counts = (
        sample.where("part < 6").select("doc_id", "text", "toxic")
        .mapInArrow(_placed_tokens, "token long, context long, doc_id long, toxic int")
        .groupBy("token", "context", "toxic").agg(F.min("doc_id").alias("doc_id"))
        .select("token", "toxic", "doc_id").distinct()
        .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    n1, n0 = (float(x or 0) for x in total)
    alpha = (F.col("toxic") + F.col("clean")) * (prior / max(n1 + n0, 1.0)) + 0.5
    hits, misses = F.col("toxic") + alpha, F.col("clean") + alpha
    odds = F.log(hits / (n1 + prior - hits)) - F.log(misses / (n0 + prior - misses))
    # Rare words say less than their counts suggest: take the cautious end of a 90 % interval.
    odds = F.signum(odds) * F.greatest(F.abs(odds) - 1.64 * F.sqrt(1 / hits + 1 / misses), F.lit(0.0))
    # Likelihood ratio against a token that falls to both classes by their size; 10 is passed by chance once in about a hundred thousand.
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / ((F.col("toxic") + F.col("clean")) * (n / max(n1 + n0, 1.0))))).otherwise(0.0) for c, n in (("toxic", n1), ("clean", n0))]
    telling = (
        counts.select("token", odds.alias("odds"), (parts[0] + parts[1]).alias("evidence"))
        .where("evidence >= 10 and abs(odds) >= 0.7").toPandas()
    )
    token = telling["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token)
    model = ToxicityModel(token[order], telling["odds"].to_numpy(float)[order], cost)
    held = sample.where("part = 6 or part = 7 and toxic = 1").select("text", "toxic")
    rows = [
        (r["toxic"], np.frombuffer(r["scores"], "<f4").astype(float), [(0, 0, float(s)) for s in np.frombuffer(r["segments"], "<f4")])
        for r in held.mapInArrow(_scored_sample(model), "toxic int, scores binary, segments binary").toLocalIterator()
    ]
    if rows:
        seen = {t: max(1, sum(r[0] == t for r in rows)) for t in (0, 1)}
        everything = max(1, sum(sizes.values()))
        _calibrate(model, rows, {t: len(rows) * sizes.get(t, 0) / everything / seen[t] for t in (0, 1)})
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The columns of `docs` plus score (0 to 1), predicted (1 from `threshold` on) and passages.

    passages lists the significant segments as (start, end, score), in words counted
    from 0, end exclusive. Null and empty texts have no passages and the lowest score.
    Columns of `docs` named like the new ones are replaced.
    """
    docs = docs.drop("score", "predicted", "passages")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            totals, passages = np.zeros(batch.num_rows), []
            for i, own, segments in _documents(model, batch["text"]):
                totals[i], telling = surprise(model, len(own), segments)
                passages.append([dict(zip(("start", "end", "score"), segments[k])) for k in telling])
            score = model.probability(totals)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32)), pa.array(passages, kind)],
                names=[*batch.schema.names, "score", "predicted", "passages"],
            )

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double, predicted int, passages array<struct<start: int, end: int, score: double>>")
