"""Sort the suffixes of many texts at once, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each power of two the ranks of stretches of so
    many symbols.

    Texts stand one behind the other; ``ends`` tells for each symbol where its text
    ends. A stretch that a text is too short for equals no other. Sorting stops once
    all suffixes differ, or at stretches of ``longest`` symbols.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    opens = np.r_[True, symbols[order][1:] != symbols[order][:-1]][:n]
    rank = np.full(n + 1, -1, np.int32)
    slots, levels, width = np.arange(n), [], 1
    while len(slots):
        # Ranks are the first slots of groups; only groups of several get sorted on.
        first = slots[np.flatnonzero(opens)]
        sizes = np.diff(np.r_[np.flatnonzero(opens), len(slots)])
        rank[order[slots]] = np.repeat(first, sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        levels.append(rank.copy())
        if longest and 2 * width > longest:
            break
        suffixes = order[slots]
        beyond = suffixes + width
        following = np.where(beyond < ends[suffixes], rank[np.minimum(beyond, n)], -1)
        keys = rank[suffixes].astype(np.int64) * (n + 1) + following + 1
        by = np.argsort(keys, kind="stable")
        order[slots], keys = suffixes[by], keys[by]
        opens = np.r_[True, keys[1:] != keys[:-1]][: len(slots)]
        width *= 2
    return order, levels
