"""Encoding whole texts with a tokenizer file, each distinct word once.

Byte-level tokenizers never join what stands before a space with what stands after it, nor letters
with the punctuation behind them, so a text splits into pieces whose ids, one after the other, are
the ids of the text. A corpus repeats its words, and looking a piece up is far cheaper than encoding it.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Distinct pieces that a process remembers; beyond this it starts anew, which costs time only.
MAX_CACHED = 1_500_000
#: A single word, which the tokenizer's model takes directly, without the steps that find words in a text.
WORD = re.compile(rb"[ ]?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: Byte-level models write printable Latin-1 bytes as they are and the others as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
UNPRINTABLE = sorted(set(range(256)) - PRINTABLE)
BYTE_CHARS = "".join(chr(b if b in PRINTABLE else 256 + UNPRINTABLE.index(b)) for b in range(256))


class Growing:
    """An array that grows by doubling."""

    def __init__(self, kind: type):
        self.values, self._n = np.zeros(1 << 16, kind), 0

    def append(self, more: np.ndarray) -> None:
        if self._n + len(more) > len(self.values):
            self.values = np.concatenate([self.values[:self._n], np.zeros(self._n + 2 * len(more), more.dtype)])
        self.values[self._n:self._n + len(more)] = more
        self._n += len(more)


class PieceEncoder:
    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self._slot: dict[bytes, int] = {}
        self._start, self._length, self._ids, self._used = Growing(np.int64), Growing(np.int64), Growing(np.uint32), 0

    def _learn(self, pieces: list[bytes]) -> None:
        encoded: list[list[int] | None] = []
        rest: list[str] = []
        model = self._tokenizer.model
        for piece in pieces:
            if WORD.fullmatch(piece):
                encoded.append([t.id for t in model.tokenize(charmap_decode(piece, "strict", BYTE_CHARS)[0])])
            else:
                encoded.append(None)
                rest.append(piece.decode())
        others = iter(self._tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        encoded = [next(others).ids if ids is None else ids for ids in encoded]

        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first, flat = len(self._slot), np.fromiter(chain.from_iterable(encoded), np.uint32, length.sum())
        self._start.append(self._used + np.cumsum(length) - length)
        self._length.append(length)
        self._ids.append(flat)
        self._used += len(flat)
        self._slot.update(zip(pieces, range(first, first + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has. A null text has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or ends[-1] == ends[0]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        begins = piece_begins(data)
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(begins)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._slot) + len(distinct) > MAX_CACHED:
            self._forget()
        self._learn([p for p in distinct if p not in self._slot])
        slots = np.fromiter(map(self._slot.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        length = self._length.values[slots]
        after = np.cumsum(length)
        ids = self._ids.values[np.repeat(self._start.values[slots] - after + length, length) + np.arange(after[-1])]
        upto = np.concatenate([[0], after])[np.searchsorted(bounds, ends)]
        return ids, np.diff(upto)


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACE, LETTER, VISIBLE = _bytes_in((10, 10), (32, 32)), _bytes_in((65, 90), (97, 122)), _bytes_in((33, 126))
#: The second byte of an accented Latin letter, after 0xC3; the two left out are signs.
ACCENTED = _bytes_in((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
#: Punctuation that ends words. The rest may belong to a special token such as <|endoftext|>.
PUNCTUATION = _bytes_in(*[(b, b) for b in b".,;:!?)#$%&*"])


def piece_begins(data: np.ndarray) -> np.ndarray:
    """Marks a space or line feed after a byte that surely ends a word, punctuation after a letter, and a letter after a single line feed.

    A non-ASCII byte counts only after 0xC3 (accented Latin letters): others may end a Unicode space.
    """
    accent = np.zeros(len(data), bool)
    accent[1:] = data[:-1] == 0xC3
    space, letter = SPACE[data], LETTER[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (VISIBLE[data] | accent)[:-1] & space[1:] | (letter | accent & ACCENTED[data])[:-1] & PUNCTUATION[data[1:]]
    begins[1:] |= (begins & (data == 10))[:-1] & letter[1:]
    return begins
