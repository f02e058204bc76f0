"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. How a line looks, and how its neighbours look, speaks for one or the
other; a chain of transition weights lets runs of like lines support each other. Forward-backward
gives each line's probability of being good, and a document's score is their mean, weighted by line
length, so that a stray caption does not weigh as much as a paragraph.

The field is trained on the driver from a bounded sample of labelled documents, whose lines take the
document's label; scoring is a function of the text alone and runs over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, ship_code
from churnlab.llm.words import buffer_of, slices, words_in
from churnlab.sources.tables import read_named

#: Labelled documents that the field is trained on, chosen by a hash of the doc_id.
SAMPLE = 4000
STEPS, RATE, PENALTY = 200, 0.1, 1e-3
GOOD = 0.7
_of = lambda chars: np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
CLASSES = [_of(bytes(range(65, 91))), _of(b"0123456789"), _of(b".,;:'\"()-"), _of(b"!?"), _of(b"#*$%&|<>=+~^_\\/@{}[]"),
           np.arange(256) >= 128]


@dataclass
class Lines:
    """One row of ``looks`` per line; text i has lines ends[i] to ends[i + 1], one at least."""

    looks: np.ndarray
    length: np.ndarray
    ends: np.ndarray


def lines_in(texts: pa.Array) -> Lines:
    """Lines with their own features, then the previous and the next line's (0 beyond the text)."""
    data, text_ends = buffer_of(texts)
    breaks = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(breaks, text_ends)) + 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(texts)), counts)
    # a text's lines begin at its start and after each line feed in it
    starts = np.concatenate([text_ends[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(text_ends, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts = starts[order]
    stops = np.append(starts[1:], len(data))
    stops[ends[1:] - 1] = text_ends[1:]

    words = words_in(texts)
    letter = np.concatenate([[0], np.cumsum(data > 32)])
    n_chars = letter[stops] - letter[starts]
    begins = np.flatnonzero((data > 32) & np.append(True, data[:-1] <= 32)) if len(data) else np.zeros(0, np.int64)
    n_words = np.searchsorted(begins, stops) - np.searchsorted(begins, starts)
    share = [(lambda c: c[stops] - c[starts])(np.concatenate([[0], np.cumsum(k[data])])) / np.maximum(n_chars, 1) for k in CLASSES]
    # how much of the text's wording is new: distinct words over words, the same for all lines of a text
    if len(words.codes):
        owner = np.repeat(np.arange(len(texts)), np.diff(words.ends))
        distinct = np.bincount(np.unique(owner * len(words.distinct) + words.codes) // len(words.distinct), minlength=len(texts))
    else:
        distinct = np.zeros(len(texts))
    total = np.diff(words.ends)
    fresh = (np.maximum(distinct, 1) / np.maximum(total, 1) ** 0.8)[text]
    own = np.column_stack([np.log1p(n_words), np.log1p(total)[text], n_chars / np.maximum(n_words, 1), fresh, n_words == 0, *share]).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ends[:-1]], after[ends[1:] - 1] = 0, 0
    return Lines(np.column_stack([own, before, after]), np.maximum(n_chars, 1), ends)


@dataclass
class LineField:
    """Weights for a line being good, and of each pair of neighbouring states (bad 0, good 1)."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def untrained(cls) -> LineField:
        """A field that knows nothing: every text scores 0.5."""
        size = lines_in(pa.array([""])).looks.shape[1]
        return cls(np.zeros(size), np.ones(size), np.zeros(size + 1), np.zeros((2, 2)))

    def evidence(self, looks: np.ndarray) -> np.ndarray:
        return np.clip((looks - self.mean) / self.spread, -8, 8) @ self.weights[1:] + self.weights[0]

    def chain(self, evidence: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of either state, and the summed probabilities of neighbouring pairs.

        All texts move one line on at a time, longest first, so the loop is as long as the longest text.
        """
        size = np.diff(ends)
        order = np.argsort(-size, kind="stable")
        starts, size = ends[:-1][order], size[order]
        active = np.searchsorted(-size, -np.arange(size[0]) if len(size) else np.zeros(0), "left")
        own = np.exp(np.column_stack([-evidence, evidence]).clip(-40, 40) / 2)
        forward, backward, move = np.empty_like(own), np.ones_like(own), np.exp(self.moves)
        norm = lambda x: x / x.sum(axis=1, keepdims=True)
        for t, n in enumerate(active):
            at = starts[:n] + t
            forward[at] = norm(own[at] * (forward[at - 1] @ move if t else 1.0))
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            ahead = own[at] * backward[at]
            backward[at - 1] = norm(ahead @ move.T)
            joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return norm(forward * backward), pairs

    @classmethod
    def fit(cls, lines: Lines, good: np.ndarray) -> LineField:
        """Maximizes the likelihood of the line labels ``good`` by gradient ascent with momentum and adaptive steps."""
        spread = lines.looks.std(axis=0) + 1e-3
        field = cls(lines.looks.mean(axis=0), spread, np.zeros(lines.looks.shape[1] + 1), np.zeros((2, 2)))
        scaled = np.column_stack([np.ones(len(good)), np.clip((lines.looks - field.mean) / spread, -8, 8)])
        inner = np.ones(len(good), bool)
        inner[lines.ends[:-1]] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[np.flatnonzero(inner) - 1], good[inner]), 1)
        first, second = np.zeros(field.weights.size + 4), np.zeros(field.weights.size + 4)
        for step in range(1, STEPS + 1):
            chance, pairs = field.chain(scaled @ field.weights, lines.ends)
            slope = np.concatenate([scaled.T @ (good - chance[:, 1]), (seen - pairs).ravel()]) / len(good)
            slope -= PENALTY * np.concatenate([field.weights, field.moves.ravel()])
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            change = RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            field.weights, field.moves = field.weights + change[:-4], field.moves + change[-4:].reshape(2, 2)
        return field

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean probability of a good line, weighted by the line's length."""
        out = [np.zeros(0)]
        for part in slices(texts):
            lines = lines_in(part)
            chance, _ = self.chain(self.evidence(lines.looks), lines.ends)
            out.append(np.add.reduceat(chance[:, 1] * lines.length, lines.ends[:-1]) / np.add.reduceat(lines.length, lines.ends[:-1]))
        return np.concatenate(out)


def train(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> LineField:
    """A field trained on at most SAMPLE rows with a label of 0 or 1, taken in the order of a hash of ``key``."""
    rows = (labelled.where(F.col(label).isin(0, 1)).orderBy(F.xxhash64(key), key).limit(SAMPLE)
            .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).toArrow().combine_chunks())
    if not rows.num_rows:
        raise ValueError("no labelled documents to train on")
    texts = rows.column("text").combine_chunks()
    lines = lines_in(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
    return LineField.fit(lines, np.repeat(rows.column("label").to_numpy(), np.diff(lines.ends)))


def quality(text: Column, field: LineField) -> Column:
    """The score of a text, from 0 to 1. A null or empty text is one empty line."""
    return F.arrow_udf(lambda texts: pa.array(field.scores(texts), pa.float64()), "double")(text)


def score_documents(docs: DataFrame, field: LineField, into: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``into``; repeated rows score alike and other columns pass through."""
    ship_code(docs.sparkSession)
    return docs.withColumn(into, quality(F.col(f"`{text}`"), field))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document. A quarter of the doc_ids is held out and never trained on.

    Without labelled documents every score is 0.5; without documents there are no rows.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_named(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out & F.col("quality").isin(0, 1))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    known = docs.join(F.broadcast(chosen), "doc_id")  # SAMPLE rows at most
    field = LineField.untrained() if known.isEmpty() else train(known)
    scored = score_documents(docs, field, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
