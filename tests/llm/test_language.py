import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from mixtape.llm import language
from mixtape.llm.words import blocks

SOUNDS = {"aa": ["ka", "mo", "ti", "ran"], "bb": ["schu", "pfe", "ong", "ürt"], "cc": ["да", "ны", "ско"]}


def texts(rng, n):
    return [(lang, " ".join("".join(rng.choices(own, k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 60)))) for lang, own in SOUNDS.items() for _ in range(n)]


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, lang, text, 7) for i, (lang, text) in enumerate(texts(rng, 120))]
    odd = [(1000, "aa", None, 7), (1001, "aa", "", 7), (1002, "bb", "12 !?", 7), (1003, None, "kamo " * 40_000, 7), (None, None, "Tikamo", 7)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, score int").repartition(3)
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    got = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i]["lang_pred"] == lang for i, lang, *_ in rows if i % 5 == 0) >= 0.97 * len(rows) / 5
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "aa", "aa"]
    assert got[1000]["score"] == 0 and all(0 <= r["score"] <= 1 for r in got.values())


def test_code_length_matches_a_plain_context_tree(spark):
    rng = random.Random(8)
    learnt, other = "abra kadabra abrak" * 3, "abrakx dab"
    docs = spark.createDataFrame([(1, "aa", learnt)], "doc_id long, lang string, text string")
    model = language.fit_languages(docs)
    tree = defaultdict(Counter)
    for i, c in enumerate(learnt):
        before = ("   " + learnt)[i : i + 3]
        for order in range(4):
            tree[before[3 - order :]][c] += 1
    total = 0.0
    for i, c in enumerate(other):
        context = ("   " + other)[i : i + 3]
        while True:
            seen = tree.get(context)
            if seen and seen[c]:
                total += math.log((seen.total() + len(seen)) / seen[c])
                break
            if seen:
                total += math.log((seen.total() + len(seen)) / len(seen))
            if not context:
                total += math.log(language.SYMBOLS)
                break
            context = context[1:]
    (block,) = blocks(pa.array([other]))
    assert np.isclose(model.code_lengths(block, model.index())[0, 0], total, rtol=1e-5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert language.identify_language(docs, language.fit_languages(docs)).count() == 0
