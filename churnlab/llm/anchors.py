"""Content-defined anchors: equal strings of a given length have an anchor at the same place.

Every window of ``length`` bytes picks the K-byte string in it with the smallest hash, so two equal
windows pick the same one. Neighbouring windows mostly pick the same too; a run of windows with one
anchor is a segment. Repeats can therefore be looked for among segments with equal anchors, of which
there is one for about every (length - K) / 2 bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from churnlab.llm.words import mixed

K = 32
#: Bytes looked at together; longer texts are cut into overlapping parts.
PART = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
#: An odd number and its inverse modulo 2^64, whose powers weigh the bytes of a rolling hash.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of BASE and of its inverse, grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            step = lambda x: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)]))
            cls.up, cls.down = step(BASE), step(INVERSE)
        return cls.up[:n], cls.down[:n]


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    up, down = Powers.to(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * down[:-1])])
    return mixed((total[length:] - total[:-length]) * up[:len(data) - length + 1])


def smallest_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbours the index of the smallest, the leftmost of equal ones."""
    found = [np.zeros(0, np.int64)]
    for s in range(0, len(hashes) - width + 1, PART):
        part = hashes[s:s + PART + width - 1]
        low, span = part & ~_PLACE | np.arange(len(part), dtype=np.uint64), 1  # the place in the low bits
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
        found.append((low & _PLACE).astype(np.int64) + s)
    return np.concatenate(found)


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (text, start, windows, anchor hash, content hash) of the segments of texts ends[i]:ends[i + 1] in ``data``.

    ``start`` counts from the text's begin; the segment's windows begin at start, start + 1, ... and
    its content is all bytes that they cover.
    """
    if len(data) > PART + length:  # texts come in slices, so this is one long text, or a few
        for text, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            for s in range(int(a), max(int(b) - length + 1, int(a)), PART):
                part = data[s:min(s + PART + length - 1, int(b))]
                for _, start, *rest in _segments(part, np.array([0, len(part)]), length):
                    yield np.full(len(start), text), start + s - a, *rest
    else:
        yield from _segments(data, ends, length)


def _segments(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    if len(data) < length:
        return
    up, down = Powers.to(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * down[:-1])])
    grams = mixed((total[K:] - total[:-K]) * up[:len(data) - K + 1])
    anchor = smallest_in_windows(grams, length - K + 1)
    fits = np.zeros(len(data) + 1, np.int64)
    long_ = np.flatnonzero(np.diff(ends) >= length)
    np.add.at(fits, ends[long_], 1)
    np.add.at(fits, ends[long_ + 1] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(fits)[:len(anchor)])
    if not len(at):
        return
    first = np.flatnonzero((np.diff(anchor[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    n = np.diff(np.append(first, len(at)))
    start = at[first]
    content = mixed((total[start + n - 1 + length] - total[start]) * up[start] + n.astype(np.uint64))
    text = np.searchsorted(ends, start, "right") - 1
    yield text, start - ends[text], n, grams[anchor[start]], content
