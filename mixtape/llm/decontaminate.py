"""Find and remove passages of evaluation items from training documents.

Every shard of documents gets an FM-index, and all windows of the evaluation items are
searched in it. Only stretches that could hold a window are indexed: words that no item
has, and runs of item words shorter than any window with these words, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm import words as W
from mixtape.llm.fm_index import FMIndex
from mixtape.session import scratch_path

_PASS_BYTES = 16 << 20  # text of evaluation items searched in one pass
_SHARD_BYTES = 4 << 20  # text of documents under one index
_GAP = 1  # symbol between indexed stretches


@dataclass
class ItemWindows:
    """Windows of a bounded share of the evaluation items, as rows of word symbols by length."""

    vocabulary: np.ndarray  # sorted word hashes; word k has symbol k + 2
    shortest: np.ndarray  # by symbol: length of the shortest window that has it
    phrases: list[np.ndarray]  # one array for each window length
    items: list[list[np.ndarray]]  # by length and phrase: items that have the window
    names: list[str]


def item_windows(items: list[tuple[str, str]], window: int) -> ItemWindows:
    """All runs of `window` words of each item; an item of fewer words, but not none, is one window."""
    names = sorted({name for name, _ in items})
    number = {name: k for k, name in enumerate(names)}
    hashes = W.hash_text_words([text for _, text in items], W.LETTERS_AND_DIGITS, lower=True)
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    shortest = np.full(len(vocabulary) + 2, np.iinfo(np.int64).max)
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for (name, _), own in zip(items, hashes):
        if len(own):
            symbols = np.searchsorted(vocabulary, own) + 2
            length = min(window, len(own))
            shortest[symbols] = np.minimum(shortest[symbols], length)
            rows = np.lib.stride_tricks.sliding_window_view(symbols, length)
            by_length.setdefault(length, []).append((rows, np.full(len(rows), number[name])))
    phrases, owners = [], []
    for _, parts in sorted(by_length.items()):
        rows, owner = (np.concatenate(x) for x in zip(*parts))
        distinct, where = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(where.reshape(-1), kind="stable")
        cuts = np.cumsum(np.bincount(where.reshape(-1)))[:-1]
        phrases.append(distinct)
        owners.append([np.unique(o) for o in np.split(owner[order], cuts)])
    return ItemWindows(vocabulary, shortest, phrases, owners, names)


def _candidates(symbols: np.ndarray, first: np.ndarray, shortest: np.ndarray) -> np.ndarray:
    """Words in a run of item words that is as long as the shortest window with that word."""
    known = symbols > 0
    heads = np.zeros(len(symbols), bool)
    heads[first[:-1][first[:-1] < first[1:]]] = True
    run = np.cumsum(heads | ~known | np.r_[True, ~known[:-1]])
    return known & (np.bincount(run, known)[run] >= shortest[symbols])


def search(block: W.Block, windows: ItemWindows) -> tuple[W.Words, np.ndarray, dict[int, set[int]]]:
    """Words of a shard, which of them lie in an occurrence, and the items found in each document."""
    found = W.split_words(block, W.LETTERS_AND_DIGITS)
    hashes = W.hash_words(block, found)
    hit, items = np.zeros(len(hashes), bool), {}
    if not len(windows.vocabulary) or not len(hashes):
        return found, hit, items
    at = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    symbols = np.where(windows.vocabulary[at] == hashes, at + 2, 0)
    kept = np.flatnonzero(_candidates(symbols, found.first, windows.shortest))
    if not len(kept):
        return found, hit, items
    document = np.searchsorted(found.first, kept, side="right") - 1
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(document) > 0)) + 1
    text, origin = np.insert(symbols[kept], breaks, _GAP), np.insert(kept, breaks, -1)
    index = FMIndex(text)
    steps = np.zeros(len(hashes) + 1, np.int64)
    for phrases, owners in zip(windows.phrases, windows.items):
        phrase, position = index.find(phrases)
        start = origin[position]
        np.add.at(steps, start, 1)
        np.add.at(steps, start + phrases.shape[1], -1)
        pairs = np.unique(np.stack([np.searchsorted(found.first, start, side="right") - 1, phrase]), axis=1)
        for doc, which in pairs.T.tolist():
            items.setdefault(doc, set()).update(owners[which].tolist())
    return found, np.cumsum(steps[:-1]) > 0, items


def _without(data: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Text with spans cut out; of the blanks on both sides of a cut, one side's stay."""
    out, at = [], 0
    for start, end in zip(starts, ends):
        out.append(data[at:start])
        at = end
        while at < len(data) and data[at] in b" \t" and (not out[-1] or out[-1][-1:] in b" \t\n"):
            at += 1
    return b"".join([*out, data[at:]])


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


_SPANS = "array<struct<start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _searcher(held, cleaned: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = held.value
        for batch in batches:
            spans, item_ids = batch["spans"].to_pylist(), batch["item_ids"].to_pylist()
            n_words, clean = [], []
            for block in W.blocks(batch["text"], _SHARD_BYTES):
                found, hit, items = search(block.lowered(), windows)
                edges = np.diff(np.r_[0, hit, 0])
                starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
                data = block.data.tobytes() if cleaned else b""
                n_words += np.diff(found.first).tolist()
                own = np.searchsorted(found.first, starts, side="right") - 1
                for i, a, b in zip(own.tolist(), starts.tolist(), ends.tolist()):
                    # Neighbouring documents can be hit up to their border; a span ends with its document.
                    while b > found.first[i + 1]:
                        spans[block.first + i].append((a - int(found.first[i]), int(found.first[i + 1] - found.first[i])))
                        a, i = int(found.first[i + 1]), int(np.searchsorted(found.first, found.first[i + 1], side="right") - 1)
                    spans[block.first + i].append((a - int(found.first[i]), b - int(found.first[i])))
                for i, which in items.items():
                    item_ids[block.first + i] = sorted({*item_ids[block.first + i], *(windows.names[k] for k in which)})
                for i in range(len(block)) if cleaned else ():
                    row, at = block.first + i, int(found.first[i])
                    own_data = data[block.offsets[i] : block.offsets[i + 1]]
                    merged = _merge([(s["start"], s["end"]) if isinstance(s, dict) else s for s in spans[row]])
                    clean.append(
                        _without(own_data, [int(found.start[at + s] - block.offsets[i]) for s, _ in merged], [int(found.end[at + e - 1] - block.offsets[i]) for _, e in merged])
                        if merged
                        else own_data
                    )
            merged = [[{"start": a, "end": b} for a, b in _merge([(s["start"], s["end"]) if isinstance(s, dict) else s for s in own])] for own in spans]
            columns = {
                "n_words": pa.array(n_words, pa.int64()),
                "spans": pa.array(merged, _SPAN_TYPE),
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            }
            if cleaned:
                texts = pa.array(clean, pa.binary()).cast(pa.string())
                columns["clean_text"] = pa.array([t if v else None for t, v in zip(texts.to_pylist(), batch["text"].is_valid().to_pylist())], pa.string())
            names = [n for n in batch.schema.names if n not in columns]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *columns.values()], names=[*names, *columns])

    return run


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, clean: bool = False) -> DataFrame:
    """The columns of `docs` plus what its texts share with evaluation items.

    `items` has item_id and text. Added are n_words; spans, the (start, end) of words in
    any occurrence of a window; item_ids, sorted, of the items found; and, if `clean`,
    clean_text, the text without these spans. Words are runs of letters, digits and
    characters outside ASCII, A-Z in lower case. Null and empty texts have no words and
    match nothing; items with a null id or text are left out, repeated ones count once.
    Columns of `docs` named like the new ones are replaced.

    The items are searched in passes of about 16 MB of text, so what each task holds of
    them is bounded however many there are.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "spans", "item_ids", "clean_text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _PASS_BYTES + 1
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema]
    added = ["n_words long", f"spans {_SPANS}", "item_ids array<string>", *["clean_text string"] * clean]
    result = docs.withColumns({"spans": F.array().cast(_SPANS), "item_ids": F.array().cast("array<string>")})
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        held = spark.sparkContext.broadcast(item_windows([tuple(r) for r in own], window))
        result = result.drop("n_words", "clean_text").mapInArrow(_searcher(held, clean), ", ".join(fields + added))
        if k < passes - 1:
            path = scratch_path(spark, "benchmark-passages")
            result.write.parquet(path)
            result = spark.read.parquet(path)
    return result
