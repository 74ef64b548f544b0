import hashlib
import random

from pyspark.sql import functions as F

from mixtape.llm import syncmers


def test_edits_and_neighbours(spark, monkeypatch):
    rng = random.Random(14)
    vocabulary = [f"word{i}é" for i in range(500)] + ["😀"]
    rows = [(None, "no id"), (5, None), (6, ""), (7, "one"), (8, "same text here"), (8, "same text here"), (9, "z " * 50_000)]
    rows += [(i * 7 + 10, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 300)))) for i in range(120)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for size in (8 << 20, 20_000):  # one range, then many
        monkeypatch.setattr(syncmers, "_BUCKET_BYTES", size)
        got = syncmers.compare_with_edits(docs).collect()
        want = []
        for (doc_id, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]]):
            text, following = text or "", following or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
        assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)
        long = [r for r in got if r["n_chars"] > 800 and r["doc_id"] != 9]
        assert sum(r["near_edited"] > r["near_next"] + 0.1 for r in long) >= 0.98 * len(long)
        assert all(0 <= r[c] <= 1 for r in got for c in ("near_edited", "near_next"))
        same = [r["fingerprint"] for r in got if r["doc_id"] == 8]
        assert same[0] == same[1] != ""


def test_next_document_across_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "_BUCKET_BYTES", 10)
    docs = spark.range(4000).select((F.col("id") * 3).alias("doc_id"), F.format_string("text %05d", "id").alias("text"))
    got = syncmers.with_next_document(docs, ["doc_id", "text"], {}).collect()
    assert sorted((r["doc_id"], r["next_doc_id"], r["next_text"]) for r in got) == [
        (i * 3, (i + 1) % 4000 * 3, f"text {(i + 1) % 4000:05d}") for i in range(4000)
    ]


def test_anchors_match_the_definition(spark):
    text = " ".join(random.Random(15).choices([f"w{i}" for i in range(40)], k=200))
    hashes = dict(spark.createDataFrame([(w,) for w in set(text.split())], "w string").select("w", F.xxhash64("w")).collect())
    h = [hashes[w] for w in text.split()]
    for k in (2, 3, 6):
        runs = [h[i : i + k] for i in range(len(h) - k + 1)]
        want = [r for r in runs if min(r) in (r[0], r[-1])]
        frame = spark.createDataFrame([(text, want)], "t string, runs array<array<bigint>>")
        ours, expected = frame.select(syncmers.anchors(F.col("t"), k), F.transform("runs", lambda r: F.xxhash64(r))).first()
        assert ours == expected


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(row[j], before[j + 1])
    return row[-1]


def test_matches_are_the_longest_common_sequence(spark):
    rng = random.Random(16)
    rows = [([], []), ([1], []), ([1, 1, 1], [1, 1]), ([1, 2, 1, 3, 1, 4], [2, 1, 3, 1, 4])]
    for _ in range(300):
        kinds = rng.choice([3, 10, 60])
        rows.append(tuple([rng.randrange(kinds) for _ in range(rng.randrange(40))] for _ in "ab"))
    frame = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")
    for a, b, n in frame.select("a", "b", syncmers.n_matched(F.col("a"), F.col("b"))).collect():
        assert n == longest_common(a, b), (a, b)


def test_contained_and_reordered_texts(spark):
    rng = random.Random(17)
    words = [f"w{i}" for i in range(3000)]
    small, before, after = (rng.choices(words, k=n) for n in (250, 9000, 11_000))
    texts = [small, before + small + after, small[125:] + small[:125]]
    frame = spark.createDataFrame([tuple(" ".join(t) for t in texts)], "small string, large string, turned string")
    a, b, c = (syncmers.fingerprint(F.col(x)) for x in frame.columns)
    n_small, n_large, inside, turned = frame.select(F.size(a), F.size(b), syncmers.likeness(a, b), syncmers.likeness(a, c)).first()
    assert n_small > 125 and n_large > 10_000
    assert inside >= 0.95 * n_small / n_large
    assert 0.2 < turned < 0.5


def test_texts_without_blanks_have_anchors_in_proportion(spark):
    rng = random.Random(18)
    scripts = {"han": range(0x4E00, 0x5600), "thai": range(0x0E01, 0x0E2F), "latin": range(0x61, 0x7B), "emoji": range(0x1F600, 0x1F640)}
    # Random characters, made up for this test.
    rows = [(name, *("".join(map(chr, rng.choices(letters, k=600))) for _ in "ab")) for name, letters in scripts.items()]
    frame = spark.createDataFrame(rows, "name string, text string, other string")
    edited = F.concat(F.substring("text", 1, 300), F.substring("other", 1, 300))
    a, b, c = (syncmers.fingerprint(x) for x in (F.col("text"), edited, F.col("other")))
    for name, n, near, far in frame.select("name", F.size(a), syncmers.likeness(a, b), syncmers.likeness(a, c)).collect():
        assert n > 300, name
        assert 0.25 < near < 0.45 and far < 0.05, name


def test_empty_table(spark):
    assert syncmers.compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
