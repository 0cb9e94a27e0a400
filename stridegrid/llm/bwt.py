"""Repeated windows of a text from its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF
"""Stands between texts; no byte of UTF-8 text has this value."""


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``text`` sorted by at least their first ``depth`` bytes, by prefix doubling."""
    n = len(text)
    around = np.concatenate([text, np.resize(text, 8)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | around[i : i + n]
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    slots, sorted_key = np.arange(n), key[order]
    reach = 8
    while True:
        head = np.ones(len(slots), bool)
        head[1:] = sorted_key[1:] != sorted_key[:-1]
        first = np.flatnonzero(head)
        rank[order[slots]] = np.repeat(slots[first], np.diff(np.append(first, len(slots))))
        alone = head & np.append(head[1:], True)
        slots = slots[~alone]
        if reach >= depth or not len(slots):
            return order
        at = order[slots]
        key = (rank[at] << 32) | rank[(at + reach) % n]
        resort = np.argsort(key)
        order[slots], sorted_key = at[resort], key[resort]
        reach *= 2


def repeated_windows(text: np.ndarray, window: int) -> np.ndarray:
    """Whether the ``window`` bytes that start at each place of ``text`` also start elsewhere in it.

    ``text`` holds texts with ``SEPARATOR`` after each. Intervals of suffixes with a common prefix
    are extended backwards, breadth first, so common prefixes of neighbouring suffixes appear by
    increasing length. The search stops at ``window``: neighbours not told apart by then share it.
    """
    n = len(text)
    order = _suffix_order(text, window)
    last = text[order - 1].astype(np.int64)  # the transform
    by_byte = np.argsort(last.astype(np.uint8), kind="stable")
    before = np.empty(n, np.int64)  # place of the suffix that is one byte longer
    before[by_byte] = np.arange(n)
    keys = last[by_byte] * (n + 1) + by_byte
    letters = np.flatnonzero(np.bincount(last))
    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(window):
        size = high - low
        wide = np.flatnonzero(size > len(letters))
        base = np.tile(letters, len(wide)) * (n + 1)
        lower = np.searchsorted(keys, base + np.repeat(low[wide], len(letters)))
        upper = np.searchsorted(keys, base + np.repeat(high[wide], len(letters)))
        narrow = np.flatnonzero(size <= len(letters))
        if len(narrow):
            count = size[narrow]
            member = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row = np.repeat(low[narrow], count)
            runs = (row << 17) | (last[row + member] << 9) | member  # members by interval and byte
            runs.sort()
            head = np.append(True, runs[1:] >> 9 != runs[:-1] >> 9)
            place = before[(runs >> 17) + (runs & 511)]
            lower = np.append(lower, place[head])
            upper = np.append(upper, place[np.append(head[1:], True)] + 1)
        new = (lower < upper) & ~apart[upper]
        low, high = lower[new], upper[new]
        if not len(low):
            break
        apart[high] = True
    same = np.flatnonzero(~apart)
    found = np.zeros(n, bool)
    found[order[same]] = True
    found[order[same - 1]] = True
    return found
