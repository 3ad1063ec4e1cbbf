"""Content-defined anchors: which parts of long texts can possibly repeat elsewhere."""

from __future__ import annotations

import numpy as np

#: Bytes that an anchor's own hash covers.
GRAM = 40
#: Texts are hashed in blocks of this many bytes, which bounds memory.
BLOCK = 1 << 22


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every position, by joining halves."""
    level, have, out, done = _mix(data.astype(np.uint64) + np.uint64(1)), 1, None, 0
    while True:
        if width & have:
            if out is None:
                out, done = level, have
            else:
                n = len(data) - done - have + 1
                out, done = _mix(out[:n] * np.uint64(0x9E3779B97F4A7C15) + level[done:done + n]), done + have
        have *= 2
        if have > width:
            return out
        half = have // 2
        level = _mix(level[:-half] * np.uint64(0xD6E8FEB86659FD93) + level[half:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of the ``width`` values from every position."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if have < width else values


def segments(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start, anchor hash and content hash of each run of windows.

    Each window of ``width`` bytes has as its anchor the place, among those
    inside it, whose hash of ``GRAM`` bytes is smallest.  Equal windows thus
    have equal anchors, wherever they stand, and one comparison of anchors tells
    which windows may repeat.  Neighbouring windows with one anchor make a run.
    """
    grams = _hashes(data, GRAM)
    # The low bits give way to the position, so of equal hashes the leftmost wins.
    low = np.uint64(BLOCK * 2 - 1)
    keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_smallest(keyed, width - GRAM + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.concatenate([first[1:], [len(anchor)]]) - 1
    whole = _hashes(data, width)
    # Two windows that overlap cover the run from end to end.
    content = _mix(whole[first] * np.uint64(0x9E3779B97F4A7C15) + whole[last])
    return first, last, grams[anchor[first]], content
