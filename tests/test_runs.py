"""Model-run evaluation jobs against DuckDB SQL of the expected result and brute force."""

from __future__ import annotations

import itertools

import pytest

from churnlab.operators import evaluation as ev


def _brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_edge_cases(spark):
    # Made-up scored rows: ties everywhere, one-class group, NaN and null scores.
    rows = [("a", 1, 0.5), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 0, 0.5),
            ("b", 1, 0.9), ("b", 1, 0.1),
            ("c", 1, 0.9), ("c", 0, 0.1), ("c", 0, 0.9), ("c", 1, float("nan")), ("c", None, 0.3),
            ("c", 0, None), ("c", 1, -3.0), ("c", 0, 1e300), ("c", 0, -1e300)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r["g"]: r for r in ev.roc_auc(df, "g").collect()}
    assert got["a"]["auc"] == 0.5
    assert got["b"]["auc"] is None and got["b"]["n_pos"] == 2 and got["b"]["n_neg"] == 0
    usable = [(l, s) for g, l, s in rows if g == "c" and l is not None and s is not None and s == s]
    assert got["c"]["auc"] == pytest.approx(_brute_auc(usable))


@pytest.mark.parametrize("points_per_range", [7, 200_000])
def test_auc_many_ranges_matches_brute_force(spark, monkeypatch, points_per_range):
    monkeypatch.setattr(ev, "POINTS_PER_RANGE", points_per_range)
    import random
    rnd = random.Random(7)
    rows = [("g%d" % (i % 3), rnd.randint(0, 1), float(rnd.randint(0, 300))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r["g"]: r["auc"] for r in ev.roc_auc(df, "g").collect()}
    curve = {(r["g"], r["score"]): r for r in ev.score_points(df, "g").collect()}
    for (g, s), r in curve.items():
        below = [(l, x) for gg, l, x in rows if gg == g and x < s]
        assert r["neg_below"] == sum(1 for l, _ in below if l == 0)
        assert r["pos_below"] == sum(1 for l, _ in below if l == 1)
    for g in ("g0", "g1", "g2"):
        want = _brute_auc([(l, s) for gg, l, s in rows if gg == g])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_binned_auc_thins_large_curves(spark):
    import random
    rnd = random.Random(3)
    rows = [("g", rnd.randint(0, 1), rnd.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    exact = ev.roc_auc(df, "g").first()["auc"]
    binned = ev.binned_roc_auc(df, "g", num_bins=100).first()["auc"]
    assert abs(exact - binned) < 0.01


def test_confusion_zero_cells(spark):
    df = spark.createDataFrame([("r", 0, 1.0), ("r", 1, 1.0), ("r", 1, 1.0)],
                               "g string, label int, prediction double")
    got = sorted(tuple(r) for r in ev.confusion_matrix(df, "g").collect())
    assert got == [("r", 0, 0, 0), ("r", 0, 1, 1), ("r", 1, 0, 0), ("r", 1, 1, 2)]
