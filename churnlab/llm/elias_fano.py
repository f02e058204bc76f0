"""Elias-Fano coding of non-decreasing integers with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each: the low bits are stored as they
are, the high bits in unary, value ``i`` setting bit ``high(i) + i``. Finding the i-th set bit gives
value ``i``; the position of every SAMPLE-th set bit is kept, so a lookup scans a few bytes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 512


@dataclass
class EliasFano:
    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` are non-negative and never fall."""
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, low_bits, pack(low), pack(high), places[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The i-th value, from the nearest sample on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, at = i % SAMPLE, place >> 3
        byte = self.high[at] >> (place & 7) << (place & 7)
        while (found := byte.bit_count()) <= left:
            left, at = left - found, at + 1
            byte = self.high[at]
        for _ in range(left):
            byte &= byte - 1
        place = 8 * at + (byte & -byte).bit_length() - 1
        first = i * self.low_bits
        raw = int.from_bytes(self.low[first >> 3:(first + self.low_bits + 7) >> 3], "little") >> (first & 7)
        return (place - i) << self.low_bits | raw & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values."""
        bits = lambda data: np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")
        high = np.flatnonzero(bits(self.high)) - np.arange(self.n)
        low = bits(self.low)[:self.n * self.low_bits].reshape(self.n, self.low_bits).astype(np.int64)
        return (high << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)
