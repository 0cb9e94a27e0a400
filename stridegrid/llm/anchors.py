"""Cuts texts into segments that equal passages share, so that a shuffle brings them together.

Every window of ``window`` units (bytes or words) holds ``window - gram + 1`` shorter grams; the
one with the smallest hash is its anchor. Equal windows have equal anchors, so whatever repeats
anywhere in a corpus meets under one anchor, and neighbouring windows mostly share theirs: a
segment, the run of windows with one anchor, stands for many windows in one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stridegrid.llm.arrowtext import CHUNK, mix, powers

_PLACE = np.uint64((1 << 22) - 1)


class Segments(NamedTuple):
    """Parallel arrays: a segment's first window, its number of windows, where in it the anchor stands, anchor and content hash."""

    start: np.ndarray
    windows: np.ndarray
    at: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def segments(values, bounds: np.ndarray, window: int, gram: int) -> Iterator[Segments]:
    """Segments of texts laid end to end; ``values(i, j)`` gives the hashes of units ``i`` to ``j``.

    Works through the units in chunks that overlap by a window. A chunk's edge may cut a segment
    in two, which makes more rows but loses no window.
    """
    total = int(bounds[-1])
    up, down = powers()
    for base in range(0, total - window + 1, CHUNK):
        n = min(CHUNK + window - 1, total - base)
        prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(values(base, base + n) * up[:n], out=prefix[1:])
        grams = mix((prefix[gram:] - prefix[:-gram]) * down[: n - gram + 1])
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, span = window - gram + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        count = n - window + 1
        least = np.minimum(least[:count], least[width - span : width - span + count])
        whole = np.ones(count + 2, bool)  # windows that lie in one text; padded on both sides
        whole[0] = whole[-1] = False
        cuts = bounds[np.searchsorted(bounds, base, "right") : np.searchsorted(bounds, base + n, "left")] - base
        steps = np.zeros(count + 1, np.int32)
        np.add.at(steps, np.clip(cuts - window + 1, 0, count), 1)
        np.add.at(steps, np.clip(cuts, 0, count), -1)
        whole[1:-1] = np.cumsum(steps[:-1]) == 0
        change = np.ones(count + 1, bool)
        change[1:-1] = least[1:] != least[:-1]
        first = np.flatnonzero(whole[1:-1] & (change[:-1] | ~whole[:-2]))
        last = np.flatnonzero(whole[1:-1] & (change[1:] | ~whole[2:]))
        at = (least[first] & _PLACE).astype(np.int64)
        yield Segments(
            first + base,
            last - first + 1,
            at - first,
            grams[at],
            mix((prefix[last + window] - prefix[first]) * down[first]),
        )
