import hashlib
import random
import re
import zlib
from math import floor, log

import numpy as np

from mixtape.llm.position_crc import DISTANCES, span_crc32
from mixtape.llm.resampling import resample_towards


def brute(docs, target, percent=5, min_words=20, buckets=10_000):
    def found(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    corpus, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((corpus, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            for b in found(text)[1]:
                counts[b] += 1
    gain = [floor(1000 * log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(corpus, wanted)]
    rows = []
    for doc_id, text in docs:
        n, own = found(text)
        weight = sum(gain[b] for b in own)
        key = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_draw_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"Wort{i}" for i in range(60)] + ["É", "naïve", "😀", "中文", "x" * 300, "y" * 9000]
    docs = [(None, "a-b"), (1, None), (2, ""), (3, " .\n"), (4, "One two"), (5, "x " * 30_000)]
    docs += [(i, rng.choice([" ", ", "]).join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(10, 300)]
    docs += docs[-3:]
    target = [" ".join(rng.choices(vocabulary[:9], k=40)) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(*d, 1, "z") for d in docs], "doc_id long, text string, weight int, part string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 100):
        got = sorted((tuple(r) for r in resample_towards(frame, wanted, percent).collect()), key=str)
        assert got == brute(docs, target, percent)


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(4)
    near, far = [f"n{i}" for i in range(40)], [f"f{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(near if i % 10 == 0 else far, k=50))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(near, k=400)),)], "text string")
    drawn = resample_towards(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank is not null")
    assert {r.doc_id % 10 for r in drawn.collect()} == {0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resample_towards(none, some).count() == 0
    assert [r["rank"] for r in resample_towards(some, none, percent=100).collect()] == [1]


def test_checksums_of_spans_of_any_length():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 200_000, np.uint8)
    for lengths in ([1, 2, 3], [DISTANCES - 1, DISTANCES, DISTANCES + 1, 2 * DISTANCES], [1, 4095, 4096, 70_000, 2]):
        start = np.cumsum([7] + [n + 1 for n in lengths])[:-1]
        end = start + lengths
        raw = data.tobytes()
        assert span_crc32(data, start, end).tolist() == [zlib.crc32(raw[a:b]) for a, b in zip(start, end)]
    assert not len(span_crc32(data, np.zeros(0, np.int64), np.zeros(0, np.int64)))
