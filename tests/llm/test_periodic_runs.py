import random

import numpy as np

from mixtape.llm.periodic_runs import collapse_periodic_runs, periodic_run_report, periodic_runs


def brute_runs(words, min_length=24):
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_length, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def brute_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_text(rng, size):
    """Words with repeats inside repeats, so that runs overlap and have periods of all sizes."""
    words = []
    while len(words) < size:
        piece = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 12, 13, 17, 25, 31, 33, 50]))]
        if words and rng.random() < 0.4:
            at = rng.randrange(len(words))
            piece = words[at : at + rng.randrange(1, 80)]
        turns = rng.choice([1, 1, 2, 3, 4, 10])
        words += (piece * turns)[: len(piece) * turns - rng.randrange(len(piece))]
    return words


def test_runs_match_brute_force_for_all_periods():
    rng = random.Random(8)
    for trial in range(300):
        words = repetitive_text(rng, rng.randrange(1, 500))
        min_length = rng.choice([3, 10, 24, 40])
        symbols = np.array([ord(w) for w in words] + [0])
        start, end, period = periodic_runs(symbols, min_length)
        assert list(zip(start, end - start, period)) == brute_runs(words, min_length), (trial, min_length)


def test_every_period_is_found_at_exactly_three_turns():
    for q in range(1, 120):
        for shift in (0, 1, 5, q // 2, q - 1):
            length = max(24, 3 * q)
            symbols = np.r_[1000 + np.arange(shift), np.arange(length) % q, 5000]
            start, end, period = periodic_runs(symbols)
            assert (start.tolist(), end.tolist(), period.tolist()) == ([shift], [shift + length], [q])


def test_documents_match_brute_force(spark):
    rng = random.Random(9)
    docs = [(None, "a b"), (1, None), (2, ""), (3, " \n"), (4, "x " * 30_000), (5, "É😀 É😀\t" * 20 + "end")]
    docs += [(i, rng.choice([" ", "\n", " \t "]).join(repetitive_text(rng, 200))) for i in range(10, 80)]
    docs += docs[-4:]
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, runs int").repartition(3)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_periodic_runs(frame).collect()), key=str)
    want = []
    for doc_id, text in docs:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 30_000, 1)] if doc_id == 4 else brute_runs(words)
        want.append((doc_id, len(words), runs, brute_collapse(words, runs)))
    assert got == sorted(want, key=str)


def test_report_names_the_run_with_most_turns(spark):
    text = " ".join(["a b c"] * 8 + ["|"] + ["d e"] * 12 + ["|"] + ["f g"] * 12)
    rows = periodic_run_report(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0])[:6] == (1, 3, 25, 24, 2, 12_000)
    assert tuple(rows[1])[:6] == (2, 0, None, None, None, None)


def test_empty_table(spark):
    assert periodic_run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
