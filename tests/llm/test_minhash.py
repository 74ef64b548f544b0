import random
import re

import numpy as np

from mixtape.llm import minhash


def shingles(text, k=5):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_groups(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {g: min((d for (d, _), x in zip(rows, label) if x == g and d is not None), default=None) for g in set(label)}
    return sorted(((d, len(s), first[g], d == first[g]) for (d, _), s, g in zip(rows, sets, label)), key=str)


def varied_rows(rng):
    """Groups of texts with more and more changed words, so that some links lead through others."""
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "😀"]
    rows = [(None, "a b"), (4, None), (9, ""), (2, " \n "), (3, "One two"), (11, "ONE  two\n"), (12, "x " * 20_000), (13, "two one")]
    for i in range(25):
        words = rng.choices(vocabulary, k=rng.choice([4, 5, 6, 30, 100, 300, 2000]))
        for j in range(8):
            rows.append((1000 - 10 * i - j, rng.choice([" ", "\t\n"]).join(words)))
            words = [rng.choice(vocabulary) if rng.random() < 0.012 else w for w in words]
    return rows + rows[-2:]


def test_groups_match_brute_force(spark, monkeypatch):
    rows = varied_rows(random.Random(5))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int").repartition(4)
    want = brute_groups(rows)
    assert sorted([tuple(r) for r in minhash.minhash_groups(docs).collect()], key=str) == want
    monkeypatch.setattr(minhash, "_CELL", 700)  # groups over several cells
    assert sorted([tuple(r) for r in minhash.minhash_groups(docs).collect()], key=str) == want


def test_links_connect_all_similar_sets():
    rng = np.random.default_rng(6)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 5000, rng.integers(1, 200))
        for _ in range(10):
            sets.append(np.unique(np.r_[base[rng.random(len(base)) > 0.05], rng.integers(0, 9000, rng.integers(0, 12))]))
    sets = [s for s in sets if len(s)]
    a, b = minhash.similar_sets(np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])], 85)
    label = np.arange(len(sets))
    for x, y in zip(a, b):
        assert 100 * len(np.intersect1d(sets[x], sets[y])) >= 85 * len(np.union1d(sets[x], sets[y]))
        label[label == label[x]] = label[y]
    assert len(a) < len(sets)
    for x in range(len(sets)):
        for y in range(x):
            if 100 * len(np.intersect1d(sets[x], sets[y])) >= 85 * len(np.union1d(sets[x], sets[y])):
                assert label[x] == label[y]


def test_sets_at_the_limit_meet_and_distant_ones_do_not():
    rng = np.random.default_rng(7)
    met = {0.85: 0, 0.2: 0}
    for share in met:
        for _ in range(300):
            n = 400
            both = round(2 * n * share / (1 + share))
            values = rng.integers(0, 1 << 63, 2 * n - both, np.uint64)
            pair = np.r_[values[:n], values[n - both :]]
            halves = minhash.key_halves(pair, np.array([0, n, 2 * n]))
            equal = halves[0] == halves[1]
            met[share] += equal[: minhash.HALVES].any() and equal[minhash.HALVES :].any()
    assert met[0.85] == 300 and met[0.2] <= 3


def test_empty_table(spark):
    assert minhash.minhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
