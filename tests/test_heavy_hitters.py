"""The bounded heavy-hitter summary keeps its guarantees, also with a small capacity."""

from __future__ import annotations

import random
from collections import Counter


from mixtape.streaming import heavy_hitters as H


def test_summary_bounds_over_many_merges(spark):
    rng = random.Random(7)
    # Made-up skewed item stream: a few hot items and a long tail, in ten batches.
    items = [f"hot{rng.randint(0, 4)}" if rng.random() < 0.4 else f"tail{rng.randint(0, 2000)}" for _ in range(20_000)]
    capacity = 50
    summary = H.empty_summary(spark)
    truth = Counter()
    for b in range(10):
        chunk = items[b * 2000 : (b + 1) * 2000]
        truth.update(chunk)
        counts = spark.createDataFrame(list(Counter(chunk).items()), "item string, n bigint")
        summary = spark.createDataFrame(H.merge_counts(summary, counts, capacity).collect(), H.SUMMARY)
    rows = summary.collect()
    meta = [r for r in rows if r.item is None][0]
    counters = {r.item: r.counter for r in rows if r.item is not None}
    total = meta.total
    assert total == len(items) and len(counters) <= capacity
    assert meta.subtracted <= total / (capacity + 1)
    for item, c in truth.items():
        est = counters.get(item, 0)
        assert est <= c <= est + meta.subtracted
    share = 0.05
    found = {r.item: r.estimate for r in H.heavy_hitters(summary, share).collect()}
    for item, c in truth.items():
        if c >= share * total:
            assert item in found and c <= found[item] <= c + total / (capacity + 1)
        if c < share * total - total / (capacity + 1):
            assert item not in found
