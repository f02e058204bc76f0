"""Nearest vectors against a comparison with all of them."""

from __future__ import annotations

import numpy as np
import pytest

from churnlab.llm import neighbours

ROWS = "vec_id long, embedding array<float>, id string, vector int"


def frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in zip(ids, vectors)], ROWS)


def compare_all(vectors, asked, k):
    found = {}
    for q in asked:
        scores = (vectors * vectors[q]).sum(axis=1)
        found[q] = [(i, scores[i]) for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
    return found


@pytest.mark.parametrize("radius", [0, 5, 31, 32, 70, 128, 300])
def test_index_finds_every_code_within_a_radius(radius):
    rng = np.random.default_rng(radius)
    codes = rng.integers(0, 256, (3000, 32), dtype=np.uint8)
    codes[1000:2000] = codes[0] ^ (rng.random((1000, 32)) < 0.3).astype(np.uint8) * rng.integers(0, 256, (1000, 32), dtype=np.uint8)
    want = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1, dtype=int) <= radius)
    assert neighbours.CodeIndex(codes).within(codes[0], radius).tolist() == want.tolist()


@pytest.mark.parametrize("kind", ["even", "groups", "lengths", "shifted"])
def test_recall(spark, kind):
    """Made-up vectors: evenly spread, in tight groups, of very different lengths, and all on one side."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(6000, 48))
    if kind == "groups":
        vectors = rng.normal(size=(30, 48))[rng.integers(0, 30, 6000)] + 0.2 * vectors
    if kind == "lengths":
        vectors *= rng.lognormal(0, 1, (6000, 1))
    if kind == "shifted":
        vectors += 3
    vectors = vectors.astype(np.float32).astype(float)
    df = frame(spark, vectors)
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0")).toPandas()
    want = compare_all(vectors, range(0, 6000, 20), 20)
    assert got.groupby("query_id").size().eq(20).all() and len(got) == 20 * len(want)
    hits = sum(len({i for i, _ in own} & set(got.vec_id[got.query_id == q])) for q, own in want.items())
    assert hits >= 0.95 * len(got)
    np.testing.assert_allclose(got.score, [vectors[q] @ vectors[i] for q, i in zip(got.query_id, got.vec_id)], rtol=1e-9, atol=1e-9)


def test_ties_copies_and_odd_vectors(spark):
    """Made-up rows: a vector that most rows repeat, and vectors that take no part."""
    same = [1.0, 2.0, 2.0]
    rows = [same] * 60 + [[2.0, 2.0, 1.0], [0, 0, 0], None, [1, None, 0], [float("nan"), 1, 1], [float("inf"), 1, 1], [3.0], []]
    df = frame(spark, rows).union(frame(spark, [same], [None])).union(frame(spark, [same], [5]))
    got = {}
    for r in neighbours.nearest(df, df, 3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {*range(61), 66}
    assert got[0] == [(1, 1, 9.0), (2, 2, 9.0), (3, 3, 9.0)] and got[2] == [(1, 0, 9.0), (2, 1, 9.0), (3, 3, 9.0)]
    assert got[66] == [(1, 60, 6.0), (2, 0, 3.0), (3, 1, 3.0)]
    few = df.where("vec_id in (0, 60, 61)")
    assert sorted(map(tuple, neighbours.nearest(few, few).collect())) == [(0, 1, 60, 8.0), (60, 1, 0, 8.0)]
    assert neighbours.nearest(df.limit(0), df).count() == neighbours.nearest(df, df.limit(0)).count() == 0
