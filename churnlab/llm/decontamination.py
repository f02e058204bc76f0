"""Finding benchmark items in training text.

The benchmark is the small side, so it is what gets indexed: an inverted index of its items with
BM25 weights, scaled so that an item scores 1 against itself. Every passage of every document is a
query, and block-max WAND returns all items above a threshold without scoring the others: terms'
greatest weights bound what a passage can reach, greatest weights per block of postings bound it
more closely. A retrieved item counts as leaked if the passage repeats runs of words from both its
question and its answer.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, saved, ship_code, unused_name
from churnlab.llm.words import slices, words_in
from churnlab.sources.tables import read_named

K1, B = 1.2, 0.75
THRESHOLD = 0.5
#: Share of the question's and of the answer's five-word runs that a passage must repeat. A shorter part is one run.
OVERLAP, RUN = 0.5, 5
POSTING_BLOCK = 32
GROUPS = 64
#: Most items, and characters of them, in one index, which every worker holds. A larger benchmark is searched in
#: several passes over the documents, with one index at a time.
INDEX_ITEMS, INDEX_LENGTH = 50_000, 50_000_000
PUNCTUATION = string.punctuation.encode()
HITS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:bigint>>"
HIT = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                          ("answer_overlap", pa.float64()), ("first_word", pa.int64())]))


def plain(word: bytes) -> bytes:
    """A lower-case word without punctuation at its ends; empty for punctuation alone."""
    word = word.strip(PUNCTUATION)
    if word.isascii():
        return word
    text = word.decode(errors="replace").lower()
    begins = next((i for i, c in enumerate(text) if c.isalnum()), len(text))
    ends = next((i for i in range(len(text), begins, -1) if text[i - 1].isalnum()), begins)
    return text[begins:ends].encode()


def plain_words(text: str | None) -> list[bytes]:
    found = words_in(pa.array([text], pa.string()))
    return [w for c in found.codes if (w := plain(found.distinct[c]))]


def runs(words: list, size: int = RUN) -> set[tuple]:
    """All runs of ``size`` words; shorter parts count as one run."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def repeated_share(part: set[tuple], passage: list, known: dict[int, set[tuple]]) -> float:
    """The share of a part's runs that the passage has too; ``known`` keeps the passage's runs by length."""
    if not part:
        return 1.0
    size = len(next(iter(part)))
    if size not in known:
        known[size] = runs(passage, size)
    return len(part & known[size]) / len(part)


def rarity(items: int, spread: int) -> float:
    """BM25's weight of a term in ``spread`` of the items: near 0 once half the items have it."""
    return max(math.log((items - spread + 0.5) / (spread + 0.5)), 0.01)


class ItemIndex:
    """An inverted index over (item_id, question words, answer words)."""

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes]]]):
        self.term: dict[bytes, int] = {}
        for _, question, answer in items:
            for word in question + answer:
                self.term.setdefault(word, len(self.term))
        self.ids = [i for i, _, _ in items]
        coded = [([self.term[w] for w in q], [self.term[w] for w in a]) for _, q, a in items]
        self.parts = [(runs(q), runs(a)) for q, a in coded]
        counts = [Counter(q + a) for q, a in coded]
        self.longest = max((c.total() for c in counts), default=0)
        mean = sum(c.total() for c in counts) / max(1, len(counts))
        spread = Counter(t for c in counts for t in c)
        postings: list[list[tuple[int, float]]] = [[] for _ in self.term]
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * c.total() / mean)
            weight = {t: rarity(len(items), spread[t]) * n * (K1 + 1) / (n + norm) for t, n in c.items()}
            full = sum(weight.values())
            for t, w in weight.items():
                postings[t].append((item, w / full))
        self.items = [[i for i, _ in p] for p in postings]
        self.weights = [[w for _, w in p] for p in postings]
        self.block_max = [[max(w[k:k + POSTING_BLOCK]) for k in range(0, len(w), POSTING_BLOCK)] for w in self.weights]
        self.most = [max(w) for w in self.weights]
        #: Greatest weight of each term within each of GROUPS stretches of the items.
        self.group_max = np.zeros((len(self.term), GROUPS), np.float32)
        for t, (own, weights) in enumerate(zip(self.items, self.weights)):
            np.maximum.at(self.group_max[t], np.array(own) * GROUPS // len(items), weights)

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All (item number, score) of at least ``threshold`` for a passage with these terms: block-max WAND."""
        found, end = [], len(self.ids)
        at = {t: 0 for t in terms}
        here = sorted((self.items[t][0], t) for t in terms)
        while here:
            bound, pivot = 0.0, None
            for k, (item, t) in enumerate(here):
                bound += self.most[t]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while k + 1 < len(here) and here[k + 1][0] == pivot:
                k += 1
            group = [t for _, t in here[:k + 1]]
            # postings before the pivot cannot reach the threshold, nor can the pivot if its blocks do not
            for t in group:
                at[t] = bisect_left(self.items[t], pivot, at[t])
            near = [t for t in group if at[t] < len(self.items[t])]
            if sum(self.block_max[t][at[t] // POSTING_BLOCK] for t in near) >= threshold:
                score = sum(self.weights[t][at[t]] for t in near if self.items[t][at[t]] == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                beyond = pivot + 1
            else:  # no item can before one of these blocks ends or another term's postings begin
                ends = [self.items[t][min(len(self.items[t]), (at[t] // POSTING_BLOCK + 1) * POSTING_BLOCK) - 1] + 1 for t in near]
                beyond = max(pivot + 1, min([*ends, here[k + 1][0] if k + 1 < len(here) else end], default=end))
            for t in near:
                at[t] = bisect_left(self.items[t], beyond, at[t])
            here = sorted([(self.items[t][at[t]], t) for t in near if at[t] < len(self.items[t])] + here[k + 1:])
        return found

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the items that one of its passages repeats."""
        return [hits for part in slices(texts) for hits in self._leaks(part)] if self.ids else [[] for _ in texts]

    def _leaks(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in texts]
        words = words_in(texts)
        plain_forms = list(map(plain, words.distinct))
        term = np.array([self.term.get(w, -1) if w else -2 for w in plain_forms] + [-2])[words.codes]
        # words without letters are passed over, so what counts as a run does not depend on loose punctuation
        kept = term > -2
        upto = np.concatenate([[0], np.cumsum(kept)])
        term, ends = term[kept], upto[words.ends]
        counts = np.diff(ends)
        # Passages are twice as long as the longest item and overlap by half, so each item lies in one of them.
        step = max(self.longest, 2 * RUN)
        first_passage = np.concatenate([[0], np.cumsum(counts // step + 1)])
        known = np.flatnonzero(term >= 0)
        text = np.searchsorted(ends, known, "right") - 1
        passage = first_passage[text] + (known - ends[text]) // step
        earlier = (known - ends[text]) >= step
        key = np.unique(np.concatenate([passage, passage[earlier] - 1]) * len(self.term)
                        + np.concatenate([term[known], term[known[earlier]]]))
        passage, own = np.divmod(key, len(self.term))
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(begins):
            return out
        reach = np.add.reduceat(self.group_max[own], begins, axis=0).max(axis=1)
        stops = np.append(begins[1:], len(key))
        best: dict[tuple[int, int], dict] = {}
        for k in np.flatnonzero(reach >= THRESHOLD):
            hits = self.search(set(own[begins[k]:stops[k]].tolist()), THRESHOLD)
            if not hits:
                continue
            i = int(np.searchsorted(first_passage, passage[begins[k]], "right")) - 1
            start = int(ends[i] + (passage[begins[k]] - first_passage[i]) * step)
            words_here, known_runs = term[start:min(start + 2 * step, ends[i + 1])].tolist(), {}
            for item, score in hits:
                question, answer = (repeated_share(x, words_here, known_runs) for x in self.parts[item])
                if min(question, answer) >= OVERLAP and score > best.get((i, item), {"score": 0})["score"]:
                    best[i, item] = {"item_id": self.ids[item], "score": float(score), "question_overlap": question,
                                     "answer_overlap": answer, "first_word": start - int(ends[i])}
        for (i, _), hit in sorted(best.items(), key=lambda x: x[0]):
            out[i].append(hit)
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text") -> DataFrame:
    """``docs`` with the array column ``into``: the benchmark items that a passage of the document repeats.

    ``benchmark`` has item_id and text, and may have an answer; without one, the second half of the
    text is what must be repeated besides the first, or, under ten words, the text as a whole: an item
    of one word is then found wherever that word is. Items without words are left out, a null or
    empty text repeats none, repeated items count once, repeated documents are searched alike, and
    other columns pass through.
    """
    ship_code(docs.sparkSession)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).distinct()
    n, length = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text") + F.coalesce(F.length("answer"), F.lit(0))), F.lit(0))).first()
    shards = max(1, math.ceil(n / INDEX_ITEMS), math.ceil(length / INDEX_LENGTH))
    if shards == 1:
        return docs.withColumn(into, _searched(items, text)[0])
    row, of, hits = (unused_name(docs, c) for c in ("row", "found_in", "found"))
    docs = saved(docs.withColumn(row, F.monotonically_increasing_id()), "decontamination")
    parts = []
    for k in range(shards):
        search, index = _searched(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == k), text)
        parts.append(saved(docs.select(F.col(row).alias(of), search.alias(hits)).where(F.size(hits) > 0), "decontamination"))
        index.destroy()
    found = reduce(DataFrame.unionByName, parts).groupBy(of).agg(F.flatten(F.collect_list(hits)).alias(hits))
    return (docs.join(found, F.col(row) == F.col(of), "left")
            .withColumn(into, F.coalesce(hits, F.array().cast(HITS))).drop(row, of, hits))


def _searched(items: DataFrame, text: str) -> tuple[Column, Broadcast]:
    """The hits of each document's text among ``items``, and the index that every worker gets for it."""
    known = []
    for row in items.orderBy("item_id", "text", "answer").collect():
        question, reply = plain_words(row.text), plain_words(row.answer)
        if not reply and len(question) >= 2 * RUN:
            question, reply = question[:(len(question) + 1) // 2], question[(len(question) + 1) // 2:]
        if question:
            known.append((row.item_id, question, reply))
    index = items.sparkSession.sparkContext.broadcast(ItemIndex(known))
    return F.arrow_udf(lambda texts: pa.array(index.value.leaks(texts), HIT), HITS)(F.col(f"`{text}`")), index


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it repeats."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_leaks(docs, read_named(spark, data_dir, "benchmark"), "hits")
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
