import random
from pathlib import Path

from mixtape.llm.similar_lines import remove_similar_lines
from mixtape.session import shared_dir


def brute_force(rows, threshold):
    unique = sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, out = [], {}
    for doc_id, text in unique:
        kept = []
        for line in text.split("\n"):
            own = set(line.split())
            if not own or all(len(own & s) < threshold * len(own | s) for s in seen):
                kept.append(line)
            seen += [own] * bool(own)
        out[doc_id, text] = "\n".join(kept)
    return sorted(((d, out.get((d, t))) for d, t in rows), key=str)


def test_same_as_comparing_every_line_with_all_before(spark):
    rng = random.Random(16)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "😀"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(25)]

    def line():
        words = rng.choice(base).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return rng.choice(["  ", " "]).join(words) if rng.random() < 0.9 else rng.choice(["", " ", "\t"])

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 8)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (5, rows[5][1]), (None, base[0]), (300, "\n".join(f"line {i} is here once only" for i in range(3000)))]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, gone string, n_lines int").repartition(6)
    for threshold in (0.8, 0.6):
        result = remove_similar_lines(docs, threshold)
        assert result.columns == ["doc_id", "text", "gone", "n_lines", "n_removed"]
        got = result.collect()
        assert sorted(((r["doc_id"], r["text"]) for r in got), key=str) == brute_force(rows, threshold)
        assert all(r["n_removed"] <= r["n_lines"] for r in got)


def test_one_changed_word_in_a_short_line(spark):
    first = "a short line of twelve words that another document repeats nearly whole"
    swapped_one, swapped_two = first.replace("short", "brief"), first.replace("short", "brief").replace("twelve", "some")
    docs = spark.createDataFrame([(1, first), (2, swapped_one), (3, "x\n" + first), (4, "nothing alike")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_similar_lines(docs).collect()} == {1: first, 2: "", 3: "x", 4: "nothing alike"}
    docs = spark.createDataFrame([(1, first), (2, swapped_two)], "doc_id long, text string")
    assert {r["text"] for r in remove_similar_lines(docs).collect()} == {first, swapped_two}


def test_repeated_words_count_where_asked(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcd", [1, rng.randrange(1, 9), 2, 1], k=rng.randrange(1, 40)))) for i in range(60)]
    words = [text.split() for _, text in rows]
    sets = [{(own[i - 1], w) if w in own[:i] else w for i, w in enumerate(own)} for own in words]
    like = [any(len(a & b) >= 0.8 * len(a | b) for a in sets[:i]) for i, b in enumerate(sets)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in remove_similar_lines(docs, repeats=True).collect() if r["n_removed"]} == {i for i, x in enumerate(like) if x}
    assert 10 < sum(like) < 50


def test_empty_table(spark):
    assert remove_similar_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_steps_leave_no_scratch_tables_behind_but_the_one_in_use(spark):
    def tables():
        folder = Path(shared_dir(spark).removeprefix("file:")) / "mixtape"
        return {p.name for p in folder.iterdir()} if folder.exists() else set()

    before = tables()
    docs = spark.createDataFrame([(i, f"line {i} of some words\nand the same one again") for i in range(40)], "doc_id long, text string")
    result = remove_similar_lines(docs)
    left = tables() - before
    assert len(left) == 1 and left.pop().startswith("removed-lines-")
    assert sum(r["n_removed"] for r in result.collect()) >= 39


def test_long_lines_are_told_apart_by_both_halves_of_the_signature(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 60, 2):
        words = [f"v{n}" for n in rng.sample(range(400), rng.randrange(50, 200))]
        swapped = [f"z{w}" if rng.random() < 0.11 else w for w in words]
        rows += [(i, " ".join(words)), (i + 1, " ".join(swapped))]
    result = remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in result), key=str) == brute_force(rows, 0.8)
    assert 5 < sum(r["n_removed"] for r in result) < 30
