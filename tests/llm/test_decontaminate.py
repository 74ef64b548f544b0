import random
import re

import numpy as np

from mixtape.llm import decontaminate
from mixtape.llm.fm_index import FMIndex


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, passage in items:
        if name is None or passage is None:
            continue
        w = words(passage)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            phrase = w[i : i + window]
            for j in range(len(own) - len(phrase) + 1):
                if own[j : j + len(phrase)] == phrase:
                    hit.update(range(j, j + len(phrase)))
                    found.add(name)
    return len(own), sorted(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 400):
        text = rng.integers(1, 4, size)
        for length in (1, 3):
            phrases = np.array(np.meshgrid(*[range(1, 6)] * length)).reshape(length, -1).T
            got = sorted(zip(*(x.tolist() for x in FMIndex(text).find(phrases))))
            want = [(p, i) for p, row in enumerate(phrases) for i in range(size - length + 1) if (text[i : i + length] == row).all()]
            assert got == sorted(want)


def test_same_as_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = ["Sun", "moon", "é", "día", "x1", "日", "the", "of", "İ", "lamp"]
    items = [(f"i{k}", rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(3, 12)))) for k in range(12)]
    items += [("i1", items[1][1]), ("same", items[2][1].upper() if items[2][1].isascii() else items[2][1]), ("none", None), (None, "sun"), ("blank", " ?! ")]
    texts = [None, "", "?!", items[3][1], items[4][1] + " " + items[4][1], " ".join(rng.choices(vocabulary, k=30_000))]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) + "-" + rng.choice(items[:12])[1] + "?" for _ in range(60)]
    docs = spark.createDataFrame([(i % 50, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    table = spark.createDataFrame(items, "item_id string, text string")
    for size in (16 << 20, 150):  # one pass, then several
        monkeypatch.setattr(decontaminate, "_PASS_BYTES", size)
        got = decontaminate.find_benchmark_passages(docs, table, window=4, clean=True).collect()
        assert len(got) == len(texts)
        for r in got:
            n, hit, found = brute_force(r["text"], items, 4)
            assert (r["n_words"], [i for s in r["spans"] for i in range(s["start"], s["end"])], r["item_ids"]) == (n, hit, found)
            left = [w for i, w in enumerate(words(r["text"])) if i not in set(hit)]
            assert words(r["clean_text"]) == left or r["text"] is None and r["clean_text"] is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.find_benchmark_passages(none, items).count() == 0
    assert decontaminate.find_benchmark_passages(docs, items).first()["item_ids"] == []
