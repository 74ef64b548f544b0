import os
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mixtape.llm.packing import hilbert_keys, pack_documents
from mixtape.llm.token_store import PackedIds, pack_ids, read_token_shards, write_token_shards

FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(rng, n):
    parts = [" ", "  ", "\n", "\n ", " \n", "\t", " ", "\x1c", "  ", "don't", "We'LL", "'s", "İstanbul", "é", "日本語", "😀", "<|endoftext|>", "x" * 40, "3.14", "the", " of", "Ünder", "\r\n", "ΟΔΟΣ"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(n)]


def test_packed_ids_give_any_id_and_any_span():
    rng = np.random.default_rng(2)
    for size in (0, 1, 511, 512, 513, 5000):
        ids = (rng.integers(0, 1 << 32, size, dtype=np.uint64) >> rng.integers(0, 32, size, dtype=np.uint64)).astype(np.uint32)
        packed = PackedIds(pack_ids(ids))
        assert len(packed) == size and (packed.span(0, size) == ids).all()
        for at in rng.integers(0, size, 40).tolist() if size else ():
            end = int(rng.integers(at, size + 1))
            assert packed[at] == ids[at] and (packed.span(at, end) == ids[at:end]).all()


def corpus(spark):
    rng = random.Random(10)
    rows = [(i * 3 % 101, t) for i, t in enumerate([None, "", "word " * 30_000, *odd_texts(rng, 98)])] + [(None, "no id"), (7, "again"), (7, "again")]
    return rows, spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, ids string").repartition(4)


def encoded(name, rows):
    whole = Tokenizer.from_file(tokenizer_file(name))
    return [(d, np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for d, t in rows]


def test_token_shards_round_trip(spark, scratch):
    rows, docs = corpus(spark)
    path = os.path.join(scratch, f"shards-{uuid.uuid4().hex}")
    write_token_shards(docs, path, tokenizer_file("word_bpe_49k.json"))
    got = sorted(read_token_shards(spark, path).collect(), key=lambda r: r["start"])
    assert sorted(((r["doc_id"], bytes(r["ids"])) for r in got), key=str) == sorted(encoded("word_bpe_49k.json", rows), key=str)
    assert [r["doc_id"] for r in got[1:]] == sorted(d for d, _ in rows if d is not None)
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and 4 * r["n_tokens"] == len(r["ids"]) for r in got)


def test_every_id_is_packed_once(spark):
    rows, docs = corpus(spark)
    pieces = pack_documents(docs.where("doc_id is null or doc_id <> 7"), tokenizer_file("byte_bpe_50k.json"), length=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for doc_id, ids in encoded("byte_bpe_50k.json", [r for r in rows if r[0] != 7]):
        own = sorted(documents.pop(doc_id), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == ids
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert all(p["doc_tokens"] * 4 == len(ids) and p["ids_crc32"] == zlib.crc32(p["ids"]) for p in own)
    assert not documents
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        size = sum(p["length"] for p in own)
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert size <= 64 and size & (size - 1) == 0


def test_curve_visits_every_cell_one_step_at_a_time():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(np.meshgrid(*[range(1 << bits)] * dimensions)).reshape(dimensions, -1).T
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(scratch, f"shards-{uuid.uuid4().hex}")
    write_token_shards(docs, path, tokenizer_file("word_bpe_49k.json"))
    assert read_token_shards(spark, path).count() == 0
    assert pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
