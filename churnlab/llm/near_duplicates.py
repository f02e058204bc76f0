"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of word shingles; two are linked if their sets' Jaccard similarity reaches a
threshold, and what links connect, directly or not, is one group.

1. Each document gets a MinHash signature. Documents with equal sets form a class, and only one of
   a class goes on.
2. Signatures are cut into bands. Documents that agree in a band are candidates: all pairs where at
   most SMALL agree. Beyond that, all pairs would take the square of the group's size, so each is
   compared with the band's hub: the member that shares bands with the most documents, as the text
   from which the others were copied does. Two copies that are closer to each other than to the hub
   share edits, and so bands that few others have.
3. Candidates' signatures are compared batch by batch. After each batch, a pair whose posterior
   probability of reaching the threshold is below MISS is dropped.
4. Survivors are verified on their full shingle sets, and links give groups.
5. A document may be similar to some copies of a text but not to the hub. Members of large bands that
   are outside the hub's group are compared with all that can reach the threshold: with shingles ordered
   from rare to common, the first that two similar sets share lies near the beginning of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, map_batches, saved, ship_code
from churnlab.llm.components import connected
from churnlab.llm.words import buffer_of, mixed, shingle_hashes, slices, words_in

#: With 32 bands of 4, a pair of similarity 0.8 shares none with probability 5e-8.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
SMALL = 16
MISS = 1e-4
#: Shingles are counted by the first bits of their hashes, so the counts fit every worker.
COUNT_BITS = 20


def _bytes(values: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in values]


def sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """doc_id, set size, a digest of the set, band keys and signature, from (doc_id, text)."""
    salts = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        at = 0
        for part in slices(batch.column(1)):
            hashes, ends = shingle_hashes(words_in(part), size)
            n = np.zeros(len(part), np.int64)
            digests: list[bytes | None] = [None] * len(part)
            full = np.flatnonzero(np.diff(ends))
            for i in full:
                own = np.unique(hashes[ends[i]:ends[i + 1]])
                n[i], digests[i] = len(own), xxhash.xxh3_128_digest(own)
            signature = np.zeros((len(full), HASHES), np.uint64)
            for k, salt in enumerate(salts):
                if len(full):
                    signature[:, k] = np.minimum.reduceat(hashes * salt, ends[full])
            keys = np.zeros((len(full), BANDS), np.uint64)
            for k in range(ROWS):
                keys = mixed(keys + signature[:, k::ROWS] + np.uint64(k + 1))
            bands: list = [None] * len(part)
            signs: list = [None] * len(part)
            for i, k, s in zip(full, keys.view(np.int64), _bytes((mixed(signature) & np.uint64(255)).astype(np.uint8))):
                bands[i], signs[i] = k, s
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(part)), pa.array(n), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signs, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "bands", "signature"])
            at += len(part)


def fewest_matches(threshold: float) -> dict[int, int]:
    """Hashes compared -> fewest matches with which a pair stays.

    With a uniform prior on the similarity, the posterior after m matches in n is proportional to
    p^m (1-p)^(n-m), where p also counts chance matches of one-byte hashes.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    p = s + (1 - s) / 256
    least = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        like = m * np.log(p) + (n - m) * np.log1p(-p)
        like = np.exp(like - like.max(axis=1, keepdims=True))
        chance = like[:, s >= threshold].sum(axis=1) / like.sum(axis=1)
        least[n] = int(np.argmax(chance >= MISS))
    return least


def likely_similar(left: pa.Array, right: pa.Array, least: dict[int, int]) -> pa.Array:
    """Compares signatures batch by batch, each batch only for the pairs that are left."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, HASHES) for x in (left, right))
    open_, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, fewest in least.items():
        matches[open_] += (a[open_, n - BATCH:n] == b[open_, n - BATCH:n]).sum(axis=1)
        open_ = open_[matches[open_] >= fewest]
    out = np.zeros(len(a), bool)
    out[open_] = True
    return pa.array(out)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column(1)):
            hashes, ends = shingle_hashes(words_in(part), size)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])
            at += len(part)


def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Intersection sizes of sorted shingle sets."""
    of = lambda x: np.frombuffer(x.as_buffer(), np.uint64)
    return pa.array([len(np.intersect1d(of(a), of(b), assume_unique=True)) for a, b in zip(left, right)], pa.int64())


def shared_bands(classes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bands that few share, bands that many share with each member's reach, and the hubs of the latter."""
    members = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(members.join(buckets, ["band", "key"]), "near_duplicate_bands")
    small, large = shared.where(F.col("n") <= SMALL), shared.where(F.col("n") > SMALL)
    large = saved(large.join(large.groupBy("doc_id").agg(F.sum("n").alias("reach")), "doc_id"), "near_duplicate_large_bands")
    hubs = (large.groupBy("band", "key").agg(F.max(F.struct("reach", -F.col("doc_id"))).alias("hub"))
            .select("band", "key", (-F.col("hub.col2")).alias("hub")))
    return small, large, hubs


def candidates(small: DataFrame, large: DataFrame, hubs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b): each document with the hubs of its large bands and all members of its small ones."""
    with_hub = (large.join(hubs, ["band", "key"]).where("doc_id <> hub")
                .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")))
    few = small.groupBy("band", "key").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).select("ids").distinct()
    among = few.select("ids", F.explode("ids").alias("a")).select("a", F.explode(F.filter("ids", lambda x: x > F.col("a"))).alias("b"))
    return with_hub.union(among).distinct()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the shingles, from (doc_id, shingles), begin with the same bits."""
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        hashes = buffer_of(batch.column(1))[0].view(np.uint64)
        total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bits", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, with how many of the set are left from there on.

    Two similar sets share at least ``percent`` of either, so the first shingle they share comes before
    fewer than that are left. Shingles that no other set has are passed over.
    """
    for batch in batches:
        ids, shingles, sizes, lefts = [], [], [], []
        for doc_id, own in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(own.as_buffer(), np.uint64)
            spread = counts[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            order = np.lexsort((own, spread))[:len(own) - -(-percent * len(own) // 100) + 1]
            at = np.flatnonzero(spread[order] > 1)
            ids.append(np.full(len(at), doc_id)), sizes.append(np.full(len(at), len(own)))
            shingles.append(own[order[at]].view(np.int64)), lefts.append(len(own) - at)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in (ids, shingles, sizes, lefts)],
                                             names=["doc_id", "shingle", "n", "left"])


def stray_candidates(large: DataFrame, hubs: DataFrame, groups: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of different groups that can be similar: members of large bands outside the hub's group with all members."""
    group = F.coalesce("component", "doc_id")
    members = large.join(groups, "doc_id", "left").select("band", "key", "doc_id", group.alias("group"))
    homes = hubs.withColumnRenamed("hub", "doc_id").join(groups, "doc_id", "left").select("band", "key", group.alias("home"))
    members = members.join(homes, ["band", "key"]).withColumn("stray", F.col("group") != F.col("home"))
    mixed_bands = members.where("stray").select("band", "key").distinct()
    members = saved(members.join(mixed_bands, ["band", "key"], "left_semi").groupBy("doc_id", "group").agg(F.max("stray").alias("stray")),
                    "near_duplicate_strays")

    sets = saved(map_batches(rows.join(members, "doc_id", "left_semi"), lambda b: _sets(b, size),
                             "doc_id long, shingles binary"), "near_duplicate_stray_sets")
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counted = map_batches(sets, _counts, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts[counted["bits"].to_numpy()] = counted["n"].to_numpy()
    counts = rows.sparkSession.sparkContext.broadcast(counts)
    rarest = saved(map_batches(sets, lambda b: _rarest(b, counts.value, percent), "doc_id long, shingle long, n long, left long")
                   .join(members, "doc_id"), "near_duplicate_rarest")

    # the smaller set of a pair shares more of itself, so fewer of its shingles can be the first shared one
    smaller = rarest.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n"))
    met = lambda x, y: (x.alias("x").join(y.alias("y"), "shingle")
                        .where("x.group <> y.group AND x.n <= y.n")
                        .where((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n")))
                        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")))
    return met(smaller.where("stray"), rarest).union(met(smaller.where("NOT stray"), rarest.where("stray"))).distinct()


def links_among(pairs: DataFrame, classes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidates (a, b) that are similar: signatures are compared first, then the full sets of those left."""
    least = fewest_matches(percent / 100)
    similar = F.arrow_udf(lambda a, b: likely_similar(a, b, least), "boolean")
    sign = lambda side: classes.select(F.col("doc_id").alias(side), F.col("signature").alias(f"sign_{side}"), F.col("n_shingles").alias(f"n_{side}"))
    pairs = (pairs.join(sign("a"), "a").join(sign("b"), "b")
             # sets that differ too much in size cannot be similar
             .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
             .where(similar("sign_a", "sign_b")).select("a", "b", "n_a", "n_b"))
    pairs = saved(pairs, "near_duplicate_pairs")

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = saved(map_batches(rows.join(needed, "doc_id", "left_semi"), lambda b: _sets(b, size), "doc_id long, shingles binary"),
                 "near_duplicate_sets")
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    common = F.arrow_udf(shared_shingles, "long")
    return (pairs.join(of("a"), "a").join(of("b"), "b").withColumn("common", common("set_a", "set_b"))
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b"))


def find_groups(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id, kept: one row per row of ``docs``.

    Documents are linked if 100 times their common shingles reach ``percent`` times those of both
    together. component_id is the smallest doc_id that links reach, and only that document is kept.
    Texts without words have no shingles and are linked with nothing. Rows that repeat a doc_id share
    its group; a row without doc_id has no group and is kept. Other columns are not looked at.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    sketches = saved(map_batches(rows, lambda b: sketch(b, size), "doc_id long, n_shingles long, digest binary,"
                                 " bands array<long>, signature binary"), "near_duplicate_sketches")
    with_words = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = with_words.groupBy("digest").agg(F.min("doc_id").alias("first"))
    same = with_words.select("doc_id", "digest").join(firsts, "digest").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    classes = with_words.join(firsts.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")

    small, large, hubs = shared_bands(classes)
    links = links_among(candidates(small, large, hubs), classes, rows, size, percent)
    groups = connected(links.union(same))
    strays = links_among(stray_candidates(large, hubs, groups, rows, size, percent), classes, rows, size, percent)
    of = lambda side: groups.select(F.col("doc_id").alias(side), F.col("component").alias(f"group_{side}"))
    joined = connected(strays.join(of("a"), "a", "left").join(of("b"), "b", "left")
                       .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))

    found = (sketches.select("doc_id", "n_shingles").join(groups.toDF("doc_id", "group"), "doc_id", "left")
             .withColumn("group", F.coalesce("group", "doc_id")).join(joined.toDF("group", "component"), "group", "left"))
    component = F.coalesce("component", "group")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that a similar one with a smaller doc_id stands for."""
    dropped = find_groups(docs, size, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, by runs of four words and a similarity of 0.8."""
    return find_groups(documents(spark, data_dir), size=4)
