"""Text columns of Arrow batches as flat byte arrays, and 64-bit substring hashes over them.

Operators that look at every byte or word of a corpus work on whole batches with numpy instead
of one Python object per word. Hashes of all substrings of one length cost a few array
operations: with ``prefix[i]`` the sum of ``value[j] * BASE**j`` for ``j < i`` (modulo 2**64),
the hash of ``[i, e)`` is ``(prefix[e] - prefix[i]) * BASE**-i``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20
"""Units (bytes or words) looked at together; bounds a task's memory whatever a text's length."""

_BASE = 0x9E3779B97F4A7C15
_SPAN = CHUNK + (1 << 16)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS: list[np.ndarray] = []


def powers(size: int = _SPAN) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for at least ``size`` values of ``i``; built again in a process only if too short."""
    if not _POWERS or len(_POWERS[0]) < size:
        size = max(size, _SPAN)
        _POWERS[:] = (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
    return _POWERS[0], _POWERS[1]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
"""A random-looking 64-bit value for each byte."""


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets of their bounds. Null: empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (run without separators: ASCII white space), and each text's first word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    opens, closes = inside & ~before, ~inside & before
    cut = bounds[1:-1]
    cut = cut[inside[cut] & before[cut]]  # texts that touch are still two words
    opens[cut] = closes[cut] = True
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes), np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    up, down = powers()
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, origin + CHUNK, side="right")))
        if ends[upto - 1] - origin > CHUNK:  # one word longer than a chunk
            out[at] = _long_hash(data[origin : ends[at]])
            at += 1
            continue
        values = BYTE_VALUES[data[origin : ends[upto - 1]]]
        prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=prefix[1:])
        s, e = starts[at:upto] - origin, ends[at:upto] - origin
        out[at:upto] = mix((prefix[e] - prefix[s]) * down[s])
        at = upto
    return out


def _long_hash(word: np.ndarray) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")


def pieces(batches, column: int, most: int = 8 << 20):
    """Record batches again, cut so that the texts of each hold about ``most`` bytes (one text at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            limit = (ends[at - 1] if at else 0) + most
            upto = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
