import hashlib
import random
import re

from mixtape.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, own in words:
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, own in words:
        hit = set()
        for i in range(len(own) - window + 1):
            if doc is not None and first[tuple(own[i : i + window])] < doc:
                hit.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in hit)
        out.append((doc, len(own), len(hit), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_same_as_brute_force_on_odd_and_repeated_rows(spark):
    rng = random.Random(3)
    vocabulary = ["a", "bé", "c c", "日本", "dd", "😀", "e."]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = [(None, passage), (5, None), (6, ""), (7, " \n\t "), (8, passage), (8, passage), (3, "x " + passage), (8, "other words " + passage)]
    for i in range(60):
        body = " ".join(rng.choices(vocabulary, k=rng.randrange(0, 30)))
        rows.append((100 - i, body + rng.choice([" ", "\n", "\v"]) + (passage[: rng.randrange(120)] if i % 3 else "")))
    rows.append((500, " ".join(rng.choices(vocabulary, k=30_000))))
    docs = spark.createDataFrame([(d, t, 1, "n") for d, t in rows], "doc_id long, text string, n_words int, kept string")
    result = remove_repeated_passages(docs.repartition(5), window=5, width_bits=16)
    got = sorted([tuple(r)[:4] for r in result.collect()], key=str)
    assert got == brute_force(rows, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs, width_bits=16).count() == 0
