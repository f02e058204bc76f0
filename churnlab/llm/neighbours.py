"""Nearest vectors by inner product, through multi-index hashing of learned binary codes.

Vectors become codes of a few hundred bits: the signs of their coordinates after rotations that were
fitted on a sample, so that signs lose little. Codes are cut into bytes, and each byte position has an
index of its own. Two codes that differ in few bits differ in fewer still in at least one byte, so a
search that looks up near values of each byte meets every code within a given distance.

* A row gets one more coordinate that makes all rows equally long; then the greatest inner product is
  the smallest angle, and the share of differing bits estimates the angle.
* For each query, rows that agree with it in a byte give a first guess of the score to beat. Codes of
  rows that can beat it lie within a radius, up to a small chance of missing one. All codes within the
  radius are retrieved and their vectors compared in full.
* Rows are searched in blocks, each with all queries, and only the best of each block meet again.

Work grows with the number of queries times that of rows, unless neighbours are much closer than the
rest: then few codes lie within the radius.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import saved, ship_code
from churnlab.sources.tables import read_named

BITS = 256
#: Vectors that the rotations are fitted on, at most.
SAMPLE = 20_000
#: Standard deviations by which the radius exceeds the expected distance: under 3% of rows just at the score to beat are missed.
MARGIN = 2.0
#: Rows and queries that meet in one task, at most. Small tables are cut into a few smaller blocks.
ROWS, QUERIES = 1 << 16, 1 << 14
SMALL_ROWS, SMALL_BLOCKS = 1 << 11, 16

#: Byte values in order of their number of set bits, and how many have at most so many.
MASKS = np.argsort(np.bitwise_count(np.arange(256, dtype=np.uint8)), kind="stable")
WITHIN = np.cumsum([math.comb(8, k) for k in range(9)])


def lengthened(rows: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, float]:
    """Rows around their centre with one more coordinate that makes them equally long, and that length."""
    own = rows - centre
    squares = (own * own).sum(axis=1)
    longest = squares.max(initial=0.0)
    return np.column_stack([own, np.sqrt(longest - squares)]), math.sqrt(longest)


def fit_rotations(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre of a sample, and rotations side by side that bring its vectors near the corners of a cube.

    Each begins at random. Signs and the rotation that fits them best are found in turn.
    """
    centre = sample.mean(axis=0)
    rows, _ = lengthened(sample, centre)
    rng, size = np.random.default_rng(0), rows.shape[1]
    found = []
    for _ in range(-(-BITS // size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(rows.T @ np.where(rows @ turn > 0, 1.0, -1.0))
            turn = left @ right
        found.append(turn)
    turns = np.hstack(found)
    return centre, turns[:, :turns.shape[1] // 64 * 64]


def codes_of(rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
    return np.packbits(rows @ turns > 0, axis=1)


class CodeIndex:
    """Codes indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.words, self.bytes = np.ascontiguousarray(codes).view(np.uint64), codes.shape[1]
        self.order = np.argsort(codes, axis=0, kind="stable").T
        counts = np.stack([np.bincount(column, minlength=256) for column in codes.T])
        self.ends = np.cumsum(np.pad(counts, ((0, 0), (1, 0))), axis=1)

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows among which all codes are that differ from ``code`` in at most ``radius`` bits.

        If none of the first radius % bytes + 1 bytes differed in at most radius // bytes bits, and no other
        in fewer, all together would differ in more than the radius.
        """
        near, more = divmod(radius, self.bytes)
        if near >= 8:
            return np.arange(len(self.words))
        takes = np.where(np.arange(self.bytes) <= more, WITHIN[near], WITHIN[near - 1] if near else 0)
        table = np.repeat(np.arange(self.bytes), takes)
        value = code[table] ^ MASKS[np.arange(len(table)) - np.repeat(np.cumsum(takes) - takes, takes)]
        begin, end = self.ends[table, value], self.ends[table, value + 1]
        sizes = end - begin
        if sizes.sum() >= len(self.words):  # as many look-ups as rows: take them all
            return np.arange(len(self.words))
        at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        return np.unique(self.order[np.repeat(table, sizes), at])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = self.probe(code, radius)
        return found[np.bitwise_count(self.words[found] ^ code.view(np.uint64)).sum(axis=1) <= radius]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def search(rows: pa.Table, queries: pa.Table, centre: np.ndarray, turns: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each query: (query_id, vec_id, score).

    ``rows`` has each distinct vector once, with the smallest of its ids.
    """
    out: list[tuple] = []
    if len(rows) and len(queries):
        vectors, ids = _matrix(rows["vector"]), rows["ids"].to_pylist()
        least = np.array([own[0] for own in ids])
        long, length = lengthened(vectors, centre)
        index, bits = CodeIndex(codes_of(long, turns)), turns.shape[1]
        asked = _matrix(queries["vector"])
        codes = codes_of(np.column_stack([asked, np.zeros(len(asked))]), turns)
        sizes = np.linalg.norm(asked, axis=1)
        for query, q, size, code in zip(queries["id"].to_pylist(), asked, sizes, codes):
            guess, radius = index.probe(code, index.bytes - 1), bits
            if len(guess) > k and length:
                beat = -np.partition(-(vectors[guess] @ q), k)[k]
                differ = math.acos(max(-1.0, min(1.0, (beat - centre @ q) / (length * size)))) / math.pi
                radius = min(bits, math.ceil(bits * differ + MARGIN * math.sqrt(bits * differ * (1 - differ))))
            found = index.within(code, radius)
            if len(found) <= k:
                found = np.arange(len(vectors))
            scores = (vectors[found] * q).sum(axis=1)
            best = np.lexsort((least[found], -scores))[:k + 1]
            own = sorted((-scores[i], x) for i in best for x in ids[found[i]] if x != query)[:k]
            out += [(query, x, -score) for score, x in own]
    columns = zip(*out) if out else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows with the greatest inner product found.

    Both tables have whole-number ids and arrays of numbers. A query is not its own neighbour: rows with its
    id are left out. Ties go to the smaller id. Null and zero vectors, those with null or non-finite
    components and rows without id take no part; shorter vectors count as ending in zeros. Rows that repeat an
    id and vector count once. With ``k`` other rows or more, a query gets ``k``; with fewer, all.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
        return (df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).distinct()
                .where(F.col("id").isNotNull() & F.forall("vector", whole) & F.exists("vector", lambda x: x != 0)))

    rows, asked = saved(usable(vectors), "vectors"), saved(usable(queries), "vector_queries")
    n, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_asked, asked_size = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = max(size, asked_size)
    pad = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.coalesce(F.get("vector", i - 1), F.lit(0.0))).alias("vector")
    sample = rows.select("id", pad).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    centre, turns = fit_rotations(_matrix(sample["vector"]))

    blocks = max(-(-n // ROWS), min(SMALL_BLOCKS, -(-n // SMALL_ROWS)))
    asked_blocks = -(-n_asked // QUERIES)
    own = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.select("id", pad).withColumn("place", F.row_number().over(own)).where(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.select("ids", "vector", F.pmod(F.xxhash64(F.get("ids", 0)), F.lit(blocks)).cast("int").alias("block"), every(asked_blocks).alias("part"))
    right = asked.select("id", pad, F.pmod(F.xxhash64("id"), F.lit(asked_blocks)).cast("int").alias("part"), every(blocks).alias("block"))
    ship_code(spark)
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(lambda rows, queries: search(rows, queries, centre, turns, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one in the embeddings table."""
    vectors = read_named(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
