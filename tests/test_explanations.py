"""Contributions against all orders of features, and columns missing together against all sets."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlab.operators import explanation, gaps, models
from churnlab.plans import modeling, profiling


def test_contributions_are_the_mean_over_all_orders(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4)).round(1)
    y = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(0, 0.5, 600) > 0).astype(int)
    df = spark.createDataFrame([(row.tolist(), int(label)) for row, label in zip(x, y)], "x array<double>, label int").withColumn("features", array_to_vector("x"))
    model = models.fit_classifier(df, "gbt", maxIter=3, maxDepth=4)
    model.save(f"{tmp_path}/model")
    leaves = explanation.read_leaves(spark, f"{tmp_path}/model", list(model.treeWeights))

    def worth(row, known):
        return sum(leaf.value * math.prod((low < row[f] <= high) if f in known else share for f, (low, high, share) in leaf.path.items()) for leaf in leaves)

    rows = explanation.explain(model.transform(df), leaves, "x").select("x", "base", "contributions", F.col("rawPrediction")).collect()
    for r in rows[:15]:
        want = np.zeros(4)
        for order in itertools.permutations(range(4)):
            for k, f in enumerate(order):
                want[f] += (worth(r.x, order[:k + 1]) - worth(r.x, order[:k])) / 24
        assert r.contributions == pytest.approx(want.tolist(), abs=1e-12)
    margins = np.array([r.rawPrediction[1] for r in rows])
    assert np.allclose([r.base + sum(r.contributions) for r in rows], margins) and rows[0].base == pytest.approx(margins.mean())


def test_explained_customers(spark, sf0001):
    rows = modeling.explain_churn_scores(spark, sf0001).toPandas()
    parts = np.array(rows.contributions.tolist())
    assert rows.customer_id.is_unique and parts.shape[1] == 95 and rows.base.nunique() == 1
    assert np.allclose(rows.base + parts.sum(axis=1), rows.margin) and np.allclose(rows.score, 1 / (1 + np.exp(-2 * rows.margin)))
    assert rows.margin[rows.split == "train"].mean() == pytest.approx(rows.base[0])


def plain_sets(rows, names, share):
    found = {}
    for size in range(2, len(names) + 1):
        for own in itertools.combinations(range(len(names)), size):
            hit = [r for r in rows if all(r[i] is None for i in own)]
            if hit and len(hit) >= share * len(rows) and not any(all(r[i] is None for r in hit) for i in range(len(names)) if i not in own):
                expected = len(rows) * math.prod(sum(r[i] is None for r in rows) / len(rows) for i in own)
                found[",".join(names[i] for i in own)] = (size, len(hit), pytest.approx(expected), pytest.approx(len(hit) / expected))
    return found


@pytest.mark.parametrize("share, always", [(0.0, False), (0.05, True)])
def test_columns_missing_together(spark, monkeypatch, share, always):
    monkeypatch.setattr(gaps, "WIDTH", 4)
    rng, names = random.Random(2), list("abcdefg")
    rows = []
    for _ in range(200):
        gone = {i for i in range(7) if rng.random() < 0.15} | ({1, 2, 5} if rng.random() < 0.1 else set()) | ({6} if always else set())
        rows.append(tuple(None if i in gone else 1 for i in range(7)))
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in names))
    assert {r[0]: tuple(r)[1:] for r in gaps.missing_sets(df, share).collect()} == plain_sets(rows, names, share)


def test_nothing_missing(spark, sf0001):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert gaps.missing_sets(df).isEmpty() and gaps.missing_sets(df.limit(0)).isEmpty()
    assert profiling.missing_together(spark, sf0001).where("n_columns = 9").count() >= 1
