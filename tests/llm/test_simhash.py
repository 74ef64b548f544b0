import random
import re

import numpy as np
import xxhash

from mixtape.llm import simhash


def brute_fingerprint(text, k):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows, k, radius):
    prints = [brute_fingerprint(t, k) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {g: min((d for (d, _), x in zip(rows, label) if x == g and d is not None), default=None) for g in set(label)}
    return sorted(((d, f"{p:016x}", first[g]) for (d, _), p, g in zip(rows, prints, label)), key=str)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "İx", "😀"]
    rows = [(None, "a b"), (4, None), (9, ""), (2, " \n "), (2, "One two"), (11, "ONE  two\n"), (12, "x " * 20_000)]
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(1, 400))
        for j in range(4):
            changed = [rng.choice(vocabulary) if rng.random() < 0.01 * j else w for w in words]
            rows.append((1000 - 10 * i - j, rng.choice([" ", "\t\n"]).join(changed)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int").repartition(4)
    got = sorted([tuple(r) for r in simhash.simhash_groups(docs).collect()], key=str)
    assert got == brute_groups(rows, 4, 4)


def test_no_link_is_lost_for_any_number_of_blocks_or_in_full_buckets(spark, monkeypatch):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(120)]
    for v in list(values):
        for flips in (1, 4, 5):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    prints = np.array(values, np.uint64)
    near = {(a, b) for a in values for b in values if a > b and (a ^ b).bit_count() <= 4}
    frame = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "fingerprint long")
    for bucket, cell in ((512, 4096), (0.0001, 4096), (1e-5, 4096), (512, 50)):
        monkeypatch.setattr(simhash, "_BUCKET", bucket)
        monkeypatch.setattr(simhash, "_CELL", cell)
        links = {tuple(x % (1 << 64) for x in r) for r in simhash.fingerprint_links(frame).collect()}
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[root(a)] = root(b)
        assert all(root(a) == root(b) for a, b in near)


def test_distant_blocks_are_dropped_early(monkeypatch):
    rng = np.random.default_rng(7)
    prints = rng.integers(0, 2**64, 700, np.uint64)
    prints[:100] = prints[400:500] ^ np.uint64(9)
    compared, above = [], simhash._above
    monkeypatch.setattr(simhash, "_above", lambda counters, radius: compared.append(counters[0].size) or above(counters, radius))
    near = np.unpackbits(simhash.near_rows(prints, 4).view(np.uint8), axis=1, bitorder="little")[:, :700]
    assert (near == (np.bitwise_count(prints[:, None] ^ prints) <= 4)).all()
    assert min(compared) < max(compared) / 4


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
