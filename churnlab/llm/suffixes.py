"""Longest-previous-factor arrays of a set of strings, with NumPy.

For every position, the longest string starting there that also starts at an earlier position. The
earlier position is one of two: going up or down from the position in suffix order, the first suffix
that starts earlier in the text. Lengths are cut at ``depth``, which keeps sorting to a few passes
and leaves one question: whether the factor reaches ``depth``.
"""

from __future__ import annotations

import numpy as np

FIRST = 8


def rank_strings(data: np.ndarray, depth: int) -> np.ndarray:
    """The place of the string of ``depth`` bytes at each position among all such strings.

    Ranks of strings of 8 bytes give those of 16, then 32 and so on. Strings that would run past the
    end take zeros there; callers start none so late.
    """
    padded = np.concatenate([data, np.zeros(FIRST, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(FIRST):
        key = key << np.uint64(8) | padded[k:k + len(data)]
    rank, length = _ranks(key), FIRST
    while length < depth:
        step = min(length, depth - length)  # the second half may overlap the first
        key = rank.astype(np.uint64) << np.uint64(32)
        key[:max(0, len(rank) - step)] |= rank[step:]
        rank, length = _ranks(key), length + step
    return rank


def _ranks(key: np.ndarray) -> np.ndarray:
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(len(key), np.uint32)
    rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0, dtype=np.uint32)
    return rank


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each index the nearest one before it with a smaller value, or -1.

    Whatever lies between an index and its current candidate is greater, so a candidate that is too
    great can hand over its own candidate, and all indexes advance together.
    """
    padded = np.append(values, values.min(initial=0) - 1)  # index -1 is smaller than all
    before = np.arange(-1, len(values))
    before[-1] = -1
    open_ = np.flatnonzero(padded[before[:-1]] > values)
    while len(open_):
        before[open_] = before[before[open_]]
        open_ = open_[padded[before[open_]] > values[open_]]
    return before[:-1]


def suffix_order(ranks: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Order of suffixes by rank; equal ones by age."""
    return np.argsort(ranks.astype(np.uint64) << np.uint64(32) | age.astype(np.uint64))


def has_previous(ranks: np.ndarray, age: np.ndarray) -> np.ndarray:
    """For suffixes in suffix order, whether the longest previous factor reaches the depth of ``ranks``.

    ``age`` numbers them in text order; negated, it finds later copies instead.
    """
    up = nearest_smaller(age)
    down = len(age) - 1 - nearest_smaller(age[::-1])[::-1]
    reaches = lambda near: np.append(ranks, np.iinfo(ranks.dtype).max)[near] == ranks  # -1 and n: no such suffix
    return reaches(up) | reaches(down)
