"""Words of many texts at once, as NumPy arrays, for functions that run on the workers.

A batch of texts is one byte buffer. Words are found, lower-cased and told apart without a Python
loop over them; only what depends on the spelling of a word runs once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once; arrays of several times this size are held meanwhile.
SLICE_BYTES = 4 << 20
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Words:
    """``codes`` has a number for each word, an index into ``distinct``; text i has words ends[i] to ends[i + 1]."""

    codes: np.ndarray
    distinct: list[bytes]
    ends: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of at most ``size`` bytes, or of one longer text."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text begins and ends. A null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def words_in(texts: pa.Array) -> Words:
    """Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    data, ends = buffer_of(texts)
    letter = ~SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = ends[:-1][np.diff(ends) > 0]
    first[begins] = letter[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, np.int64), [], np.zeros(len(ends), np.int64))
    packed = LOWER[data[letter]]
    offsets = np.append(np.cumsum(letter)[starts] - 1, len(packed)).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist(), np.searchsorted(starts, ends))


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes from numbers that may lie close together."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``size`` words within a text, and where each text's runs end.

    A text with fewer words has one run of all its words; one without words has none.
    """
    spelled = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64, len(words.distinct))
    h, counts = spelled[words.codes] if len(words.codes) else np.zeros(0, np.uint64), np.diff(words.ends)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(words.ends[:-1] - ends[:-1], runs) + np.arange(ends[-1])
    last = np.repeat(words.ends[1:], runs)
    out = np.zeros(len(starts), np.uint64)
    padded = np.append(h, np.uint64(0))
    for k in range(size):
        at = starts + k
        out = mixed(out + np.where(at < last, padded[np.minimum(at, len(h))], np.uint64(0)) + np.uint64(1))
    return out, ends
