import random

import numpy as np

from pyspark.sql import functions as F

from mixtape.llm.jobs import toxicity_scores
from mixtape.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.conftest import tables


def best_segments(scores, offset=0):
    """The best segment, then the best ones on either side of it."""
    best = max(((sum(scores[i:j]), -(j - i), -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=None)
    if not best or best[0] <= 0:
        return []
    total, _, _, i, j = best
    return best_segments(scores[:i], offset) + [(offset + i, offset + j, float(total))] + best_segments(scores[j:], offset + j)


def test_segments_match_the_recursive_definition():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-7, -3, -2, -1, 1, 2, 4, 5, 11]) * (1 + rng.random() / 100) for _ in range(rng.randrange(14))]
        got, want = maximal_segments(np.array(scores, float)), best_segments(scores)
        assert [s[:2] for s in got] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in got], [s[2] for s in want])


def test_finds_rude_documents_that_it_has_not_seen(spark):
    rng = random.Random(2)
    plain, rude = [f"word{i}" for i in range(400)], ["zubbish", "grumpf", "snorkwit"]  # made-up insults
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        toxic = int(i % 4 == 0)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude) + rng.choice(["", "s", "ing"]))
        rows.append((i, " ".join(words), "x", 1.5))
        if i < 600:
            labels.append((i, toxic))
    rows += [(2000, None, "x", 0.0), (2001, "", None, 0.0), (2002, "word1 " * 50_000, "x", 0.0), (None, "word2 grumpf", "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double").repartition(3)
    labels = spark.createDataFrame([*labels, (None, 1), (5000, None), (3, 0)], "doc_id long, toxic int")
    result = {r["doc_id"]: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(result) == len(rows)
    wrong = [i for i in range(600, 900) if result[i]["predicted"] != int(i % 4 == 0)]
    assert len(wrong) <= 3
    assert all(not result[i]["predicted"] and not result[i]["passages"] for i in (2000, 2001, 2002))
    assert all(0 <= r["score"] <= 1 for r in result.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).count() == 0


def test_leaves_clean_documents_of_every_language_alone(spark):
    folder = tables("sf0.1")
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    unseen = toxicity_scores(spark, folder).where("held_out").join(known, "doc_id")
    found = unseen.groupBy("lang", "toxic").agg(F.count(F.lit(1)).alias("n"), F.sum("predicted").alias("n_predicted")).collect()
    assert {r["lang"] for r in found} >= {"de", "en", "es", "fr"}
    assert all(r["n_predicted"] < 0.01 * r["n"] for r in found if r["toxic"] == 0)
    toxic = [r for r in found if r["toxic"] == 1]
    assert sum(r["n_predicted"] for r in toxic) > 0.9 * sum(r["n"] for r in toxic)
