"""Plain-Python versions of set-based analytics, for checking small inputs."""

from __future__ import annotations

import itertools
from collections import defaultdict

from mixtape.schema import PLAYLIST_RAW


def item_sets(rows, field: str) -> dict[str, set]:
    sets: dict[str, set] = defaultdict(set)
    idx = [f.name for f in PLAYLIST_RAW["tracks"].dataType.elementType.fields].index(field)
    for r in rows:
        sets[r.pid]
        for e in r.tracks or []:
            if e[idx] is not None:
                sets[r.pid].add(e[idx])
    return dict(sets)


def pair_weights(sets: dict[str, set]) -> dict[tuple[str, str], int]:
    weights: dict[tuple[str, str], int] = defaultdict(int)
    for items in sets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            weights[(a, b)] += 1
    return dict(weights)
