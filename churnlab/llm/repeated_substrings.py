"""Removing long strings that a corpus repeats, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere else, in the same or
another document; or, to keep one copy, if it starts earlier.

Suffix-sorting a whole corpus would move every byte many times. Equal strings have equal anchors (see
``anchors``), and segments tell most of the text apart: one whose anchor is unique repeats nothing, and
one whose whole content occurs twice is a repeat throughout. What is left, the edges of copied
passages, is brought together by anchor, and longest-previous-factor arrays over its suffixes show,
position by position, which strings occur before (or after).

At the edge of a passage that very many documents share, each has its own segment with the same anchor.
Such a group is not sorted in one place: its strings are counted one by one, by hash, on all machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.anchors import segments, window_hashes
from churnlab.llm.common import documents, map_batches, saved
from churnlab.llm.suffixes import has_previous, rank_strings, suffix_order
from churnlab.llm.words import buffer_of, slices

#: Segments sorted together hold about so many bytes.
SORT_BYTES = 1 << 18
#: Segments of one anchor that are still sorted together.
GROUP = 1_000
SPANS = "doc_id long, start long, stop long"


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column(1), 1 << 20):
            ids = batch.column(0).slice(at, len(part)).to_numpy()
            for text, start, n, anchor, content in segments(*buffer_of(part), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(start), pa.array(n.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["doc_id", "start", "windows", "anchor", "content"])
            at += len(part)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments, from (doc_id, text, segments)."""
    for batch in batches:
        for i in range(batch.num_rows):
            text, wanted = batch.column(1)[i].as_buffer(), batch.column(2)[i].values
            start, windows = wanted.field("start").to_numpy(), wanted.field("windows").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [wanted.field("anchor"), pa.array(np.full(len(wanted), batch.column(0)[i].as_py())), wanted.field("start"), wanted.field("windows"),
                 pa.array([text[s:s + n + length - 1].to_pybytes() for s, n in zip(start.tolist(), windows.tolist())], pa.binary())],
                names=["anchor", "doc_id", "start", "windows", "bytes"])


def _repeats(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Spans that repeat, from segments in the order of their anchors. Groups of an anchor stay together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        # cut where the anchor changes, once SORT_BYTES are together
        anchors = batch.column("anchor").to_numpy()
        begins = np.flatnonzero(np.append(not held or held[-1].column("anchor")[-1].as_py() != anchors[0], np.diff(anchors) != 0))
        sizes = np.append(0, np.cumsum(pc.binary_length(batch.column("bytes")).to_numpy()))
        at = 0
        for k in begins:
            if size + sizes[k] - sizes[at] >= SORT_BYTES:
                held.append(batch.slice(at, k - at))
                yield from _repeats_among(pa.Table.from_batches(held), length, keep_first)
                held, size, at = [], 0, k
        held.append(batch.slice(at))
        size += int(sizes[-1] - sizes[at])
    if held:
        yield from _repeats_among(pa.Table.from_batches(held), length, keep_first)


def _repeats_among(table: pa.Table, length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    table = table.combine_chunks()
    if not table.num_rows:
        return
    data, ends = buffer_of(table["bytes"].chunk(0))
    windows, start, doc_id = (table[c].to_numpy().astype(np.int64) for c in ("windows", "start", "doc_id"))
    first = np.cumsum(windows) - windows
    within = np.arange(windows.sum()) - np.repeat(first, windows)
    place = np.repeat(ends[:-1], windows) + within
    order = np.empty(len(windows), np.int64)
    order[np.lexsort((start, doc_id))] = np.arange(len(windows))  # segments do not share a start
    base = np.zeros(len(windows), np.int64)
    base[np.argsort(order)] = np.concatenate([[0], np.cumsum(windows[np.argsort(order)])[:-1]])
    age = np.repeat(base, windows) + within
    ranks = rank_strings(data, length)[place]
    order = suffix_order(ranks, age)
    ranks, age = ranks[order], age[order]
    found = np.empty(len(order), bool)
    found[order] = has_previous(ranks, age) if keep_first else has_previous(ranks, age) | has_previous(ranks, -age)
    # one span for each run of neighbouring windows
    hit = np.flatnonzero(found)
    if len(hit):
        owner = np.searchsorted(first, hit, "right") - 1
        begins = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        stops = np.append(begins[1:], len(hit)) - 1
        at = start[owner[begins]]
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[owner[begins]]), pa.array(at + within[hit[begins]]),
                                          pa.array(at + within[hit[stops]] + length)], names=["doc_id", "start", "stop"])


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """anchor, hash, doc_id and start of every string of ``length`` bytes in the segments."""
    for batch in batches:
        at = 0
        for part in slices(batch.column("bytes"), 1 << 20):
            data, ends = buffer_of(part)
            anchor, doc_id, start, windows = (batch.column(c).slice(at, len(part)).to_numpy() for c in ("anchor", "doc_id", "start", "windows"))
            at += len(part)
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            hashes = window_hashes(data, length)[np.repeat(ends[:-1], windows) + within]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(anchor, windows)), pa.array(hashes.view(np.int64)), pa.array(np.repeat(doc_id, windows)),
                                              pa.array(np.repeat(start, windows) + within)], names=["anchor", "hash", "doc_id", "start"])


def counted_spans(edges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans that repeat among segments, without bringing those of an anchor together."""
    strings = saved(map_batches(edges, lambda b: _strings(b, length), "anchor long, hash long, doc_id long, start long"), "segment_strings")
    copied = (strings.groupBy("anchor", "hash").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
              .where("copies > 1"))
    found = strings.join(copied, ["anchor", "hash"])
    if keep_first:
        found = found.where("doc_id <> first.doc_id OR start <> first.start")
    return found.select("doc_id", "start", (F.col("start") + F.lit(length)).alias("stop"))


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """doc_id, start, stop of byte ranges to remove, from (doc_id, text); ranges may overlap."""
    docs = docs.where("doc_id IS NOT NULL")
    found = saved(map_batches(docs, lambda b: _segments(b, length), "doc_id long, start long, windows int, anchor long, content long"), "segments")
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    contents = saved(contents, "segment_contents")
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("copies").alias("fewest")).where("contents > 1")

    copied = contents.where("copies > 1").select("anchor", "content", "first")
    whole = found.join(copied, ["anchor", "content"])
    if keep_first:
        whole = whole.where("doc_id <> first.doc_id OR start <> first.start")
    else:  # where every content of an anchor is copied, nothing is left to find
        anchors = anchors.where("fewest = 1")
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("windows") + F.lit(length - 1)).alias("stop"))

    def edges(of: DataFrame) -> DataFrame:
        wanted = saved(contents.join(of, "anchor").groupBy("first.doc_id")
                       .agg(F.collect_list(F.struct("anchor", "first.start", "first.windows")).alias("wanted")), "segment_edges")
        return map_batches(docs.join(wanted, "doc_id"), lambda b: _cut(b, length), "anchor long, doc_id long, start long, windows int, bytes binary")

    few = edges(anchors.where(F.col("contents") <= GROUP)).repartition("anchor").sortWithinPartitions("anchor")
    spans = whole.union(map_batches(few, lambda b: _repeats(b, length, keep_first), SPANS))
    many = saved(anchors.where(F.col("contents") > GROUP), "segment_crowds")
    return spans if many.isEmpty() else spans.union(counted_spans(edges(many), length, keep_first))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, removed bytes, removed runs and the bytes kept, from (doc_id, text, spans)."""
    for batch in batches:
        removed, runs, kept = [], [], []
        for i in range(batch.num_rows):
            text, spans = batch.column(1)[i].as_buffer() or b"", batch.column(2)[i].values
            if spans is None or not len(spans):
                removed.append(0), runs.append(0), kept.append(bytes(text))
                continue
            start, stop = spans.field("start").to_numpy(), spans.field("stop").to_numpy()
            order = np.argsort(start)
            start, stop = start[order], np.maximum.accumulate(stop[order])
            first = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
            begin, end = start[first], stop[np.append(first[1:], len(start)) - 1]
            removed.append(int((end - begin).sum())), runs.append(len(first))
            edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(text)]
            kept.append(b"".join(bytes(text[a:b]) for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["doc_id", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_removed and n_spans of the removed byte runs, and the bytes ``kept``, for every row of ``docs``.

    Texts are UTF-8 bytes, a null text has none, and repeats are judged on the input, not on what is
    left. A doc_id stands for one text: rows that repeat both share their result. A row without
    doc_id is left whole and counts as no one's copy. Other columns are not looked at.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    spans = repeated_spans(rows, length, keep_first).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return map_batches(rows.join(spans, "doc_id", "left"), _without, "doc_id long, n_removed long, n_spans long, kept binary")


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    clean = remove_repeats(documents(spark, data_dir), keep_first=False)
    return clean.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
