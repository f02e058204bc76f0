"""Phrases whose words stand together more often than apart, counted exactly by Toivonen's method.

A phrase can only be frequent if all phrases inside it are, so few phrases need counting:

1. A sample of the documents proposes phrases that are probably frequent.
2. One pass over all documents counts every phrase whose parts are proposed. Those are the proposed
   phrases and their negative border: the phrases just beyond them, single words included.
3. If phrases of the border turn out frequent, phrases that contain them may be frequent too. A further
   pass counts all that do. The counts are then complete and exact, whatever the sample was: a frequent
   phrase that was not counted before contains one of the border, the shortest part that was not proposed.

Proposed phrases travel to the workers as one bitmap of fixed size, a bit for each hash. Two phrases
with the same bit only cause some counting that was not needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import documents, map_batches, saved
from churnlab.llm.words import LOWER, buffer_of, mixed, slices

#: Bytes that end a piece of text, and those that separate words, the former included.
BREAKS = b".,;:!?\n\x0b\x0c\r"
GAPS = BREAKS + b" \t"
#: For each byte: 0 in a word, 1 between words, 2 at the end of a piece.
KINDS = bytes((b in GAPS) + (b in BREAKS) for b in range(256))
#: Share of the documents that proposes phrases.
SAMPLE = 0.1
#: The bitmap has 2^27 bits (16 MB). With more phrases than that it lets more of them be counted.
BITS = 27
#: Text counted at once; a worker holds about forty times as much meanwhile.
PART_BYTES = 2 << 20
COUNTS = "lang string, words int, phrase string, n long"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _holds(bitmap: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set; all of them without a bitmap."""
    if bitmap is None:
        return np.ones(len(hashes), bool)
    at = _slots(hashes)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _spelled(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _longer(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of the phrase without its last word and that of the last word."""
    return mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + last)


def _strings(values: pa.Array) -> pa.Array:
    return pc.cast(values, options=pc.CastOptions(target_type=pa.string(), allow_invalid_utf8=True))


class _Text:
    """The words of some texts: their spelling, language and hash, and whether the next one follows in the same piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, ends = buffer_of(texts)
        raw = data.tobytes()
        kind = np.frombuffer(raw.translate(KINDS), np.uint8)
        letter = kind == 0
        first, last = letter.copy(), letter.copy()
        first[1:] &= ~letter[:-1]
        begins = ends[:-1][np.diff(ends) > 0]
        first[begins] = letter[begins]
        last[:-1] &= ~letter[1:] | first[1:]
        starts = np.flatnonzero(first)
        text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, ends)))
        broken = np.logical_or.reduceat(kind == 2, starts) if len(starts) else np.zeros(0, bool)
        self.follows = ~broken & np.append(text[1:] == text[:-1], False)[:len(starts)]
        offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)])
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw.translate(LOWER.tobytes(), GAPS))])
        coded, lang = packed.dictionary_encode(), langs.dictionary_encode()
        self.spelling, self.word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.langs, self.lang = lang.dictionary, lang.indices.to_numpy().astype(np.int64)[text]
        own = mixed(_spelled([x.encode(errors="surrogatepass") for x in self.langs.to_pylist()]))
        self.hash = mixed(_spelled(self.spelling.to_pylist())[self.word] + own[self.lang]) if len(starts) else np.zeros(0, np.uint64)

    def counted(self, at: np.ndarray, size: int) -> pa.RecordBatch:
        """A row for each distinct phrase of ``size`` words among those that begin at ``at``."""
        codes, distinct = self.lang[at], self.langs
        for k in range(size):
            codes, distinct = pd.factorize(codes * len(self.spelling) + self.word[at + k])
        first = np.zeros(len(distinct), np.int64)
        first[codes] = at
        words = [self.spelling.take(pa.array(self.word[first + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())) if size > 1 else words[0]
        return self.rows(self.lang[first], size, _strings(phrase), np.bincount(codes, minlength=len(distinct)))

    def sizes(self) -> pa.RecordBatch:
        """A row for each language: the number of its words, as a phrase of none."""
        n = np.bincount(self.lang, minlength=len(self.langs))
        return self.rows(np.arange(len(n)), 0, pa.array([""] * len(n)), n)

    def rows(self, lang: np.ndarray, size: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(lang)), pa.array(np.full(len(n), size, np.int32)), phrase, pa.array(n)],
                                          names=["lang", "words", "phrase", "n"])


def _both(x: np.ndarray) -> np.ndarray:
    """Whether something holds for the phrase without its last word and for that without its first."""
    return x & np.append(x[1:], False)


def _either(x: np.ndarray) -> np.ndarray:
    return x | np.append(x[1:], False)


def count_phrases(batches: Iterator[pa.RecordBatch], longest: int, known, missed=None) -> Iterator[pa.RecordBatch]:
    """Phrases of (text, lang) whose parts are all in the bitmap ``known``, and how often they occur.

    With ``missed``, instead all phrases that contain one of that bitmap and more words.
    """
    bits = None if known is None else known.value
    for batch in batches:
        at = 0
        for part in slices(batch.column(0), PART_BYTES):
            text = _Text(part, batch.column(1).slice(at, len(part)))
            at += len(part)
            n = len(text.word)
            if not missed:
                yield text.sizes()
                yield text.counted(np.arange(n), 1)
            exists, hashes = np.ones(n, bool), text.hash
            wanted = np.full(n, not missed)
            for size in range(2, longest + 1):
                exists = _both(exists) & text.follows if size == 2 else _both(exists)
                wanted = _either(wanted | _holds(missed.value, hashes)) if missed else _both(wanted & _holds(bits, hashes))
                where = np.flatnonzero(wanted & exists)
                if len(where):
                    yield text.counted(where, size)
                hashes = _longer(hashes, np.append(text.hash[size - 1:], np.zeros(min(n, size - 1), np.uint64)))


def phrase_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit of each phrase of (lang, phrase)."""
    for batch in batches:
        out = np.zeros(len(batch), np.uint64)
        for i, (lang, phrase) in enumerate(zip(*(x.cast(pa.binary()).to_pylist() for x in batch.columns))):
            words = mixed(_spelled(phrase.split(b" ")) + mixed(_spelled([lang])))
            out[i:i + 1] = words[:1]
            for k in range(1, len(words)):
                out[i:i + 1] = _longer(out[i:i + 1], words[k:k + 1])
        yield pa.RecordBatch.from_arrays([pa.array(_slots(out))], names=["slot"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase: bitmaps of 4 KB are built where the phrases are and put together here."""
    bits = map_batches(phrases.select("lang", "phrase"), phrase_slots, "slot long").select((F.col("slot") + 1).alias("slot"))
    parts = bits.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(1 << BITS - 3, np.uint8)
    for part, found in parts.collect():
        out[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4) -> DataFrame:
    """(lang, words, phrase, n): every phrase of at most ``longest`` words that occurs ``least`` times in its language.

    Also one row of no words per language with the number of its words. Phrases are lower-cased (A-Z) and
    don't cross punctuation or lines. A null text is empty; a null language is ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))

    def counts(of: DataFrame, size: int, enough: int, known=None, missed=None) -> DataFrame:
        found = map_batches(of, partial(count_phrases, longest=size, known=known, missed=missed), COUNTS)
        return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where("n > 0").where((F.col("n") >= enough) | (F.col("words") == 0))

    parts = F.col("words").between(1, longest - 1)
    share = spark.sparkContext.broadcast
    known = _bitmap(counts(texts.sample(SAMPLE, 1), longest - 1, max(2, int(least * SAMPLE / 2))).where(parts))
    found = saved(counts(texts, longest, least, share(known)), "frequent_phrases")
    missed = _bitmap(found.where(parts)) & ~known
    return found.union(saved(counts(texts, longest, least, missed=share(missed)), "frequent_phrases")) if missed.any() else found


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4,
                 top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how often their words occur together rather than apart.

    A phrase that occurs ``a`` times is cut in two; its parts occur ``l`` and ``r`` times. The score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest. A phrase is left out if a longer one
    around it occurs at least 80% as often. Returns lang, rank, phrase, a, l, r, n (words of the language)
    and score. Repeated documents count each time; a table without such phrases gives no rows.
    """
    found = frequent_phrases(docs, text, lang, least, longest)
    big = lambda c: F.col(c).cast("decimal(19,0)")
    part = lambda begin, size: F.concat_ws(" ", F.slice("w", begin, size))
    phrases = found.where("words > 1").withColumn("w", F.split("phrase", " "))
    counts = found.where("words > 0").select("lang", "phrase", "n")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("both", big("l") + big("r")).withColumn("more", big("a") * 2_000_000)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("more div both").alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda begin: part(begin, size))))
    around = (phrases.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (big("longer") * 100 < big("a") * 80)).select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = found.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents table."""
    return collocations(documents(spark, data_dir))
