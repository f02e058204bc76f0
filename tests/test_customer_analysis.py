"""Survival curves, comparison of runs, calibration and binning against plain computations."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from churnlab.operators import binning, calibration, survival


def plain_curve(customers):
    """Kaplan-Meier, one month after the other."""
    out, share = {}, 1.0
    for t in sorted({t for t, left in customers if left}):
        risk, left = sum(x >= t for x, _ in customers), sum(x == t and y for x, y in customers)
        share *= 1 - left / risk
        out[t] = (risk, left, share)
    return out


def plain_test(group, base):
    """Log-rank: expected leavers and chi-square of a group within its column."""
    expected = variance = 0.0
    for t in sorted({t for t, left in base if left}):
        N, n, D = sum(x >= t for x, _ in base), sum(x >= t for x, _ in group), sum(x == t and y for x, y in base)
        expected += D * n / N
        if N > 1:
            variance += D * (n / N) * (1 - n / N) * (N - D) / (N - 1)
    left = sum(y for _, y in group)
    return expected, (left - expected) ** 2 / variance if variance else None


@pytest.fixture(scope="module")
def customers(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz") if i % 9 else None, "one", rng.choice(["", "b"]), rng.randint(0, 12), int(rng.random() < 0.4)) for i in range(300)]
    return rows + [("late", "one", "b", 40, 0), ("early", "one", "", 0, 0)]


def test_survival(spark, customers):
    df = spark.createDataFrame(customers, "a string, b string, c string, months int, gone int")
    table = survival.life_table(df, ["a", "b", "c"], "months", "gone")
    groups, columns = defaultdict(list), defaultdict(list)
    for *values, t, left in customers:
        for column, value in zip("abc", values):
            if value is not None:
                groups[column, value].append((t, left))
                columns[column].append((t, left))
    curves = defaultdict(dict)
    for r in survival.survival_curves(table).collect():
        curves[r.column_name, r.value][r.time] = (r.at_risk, r.n_left, pytest.approx(r.survival))
    assert curves == {g: own for g, rows in groups.items() if (own := plain_curve(rows))}
    tests = {(r.column_name, r.value): r for r in survival.compare_with_column(table).collect()}
    assert set(tests) == set(groups)
    for g, rows in groups.items():
        expected, chi = plain_test(rows, columns[g[0]])
        assert tests[g].n_customers == len(rows) and tests[g].expected_left == pytest.approx(expected)
        assert tests[g].chi_square == (chi if chi is None else pytest.approx(chi))
    assert tests["b", "one"].chi_square is None


def plain_places(a, labels):
    pos, neg = a[labels == 1], a[labels == 0]
    share = lambda x, others: ((others < x).sum() + (others == x).sum() / 2) / len(others)
    return np.array([share(x, neg) for x in pos]), np.array([1 - share(x, pos) for x in neg])


def plain_isotonic(points):
    """The rising curve closest to (score, label) pairs: at each score the greatest of the least means around it."""
    scores = sorted({s for s, _ in points})
    mean = lambda a, b: np.mean([y for s, y in points if a <= s <= b])
    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_calibration(spark):
    rng = random.Random(5)
    rows = [(g, round(rng.gauss(0, 1), 1), rng.choice([0, 1, None])) for g in ("x", "y") for _ in range(150)]
    rows = [(g, s, int(rng.random() < 1 / (1 + math.exp(-2 * s))) if y is not None else None) for g, s, y in rows]
    rows += [("none", 1.0, None), ("x", -99.0, None), ("x", 99.0, None), ("x", float("inf"), 0)]
    df = spark.createDataFrame(rows, "run string, score double, label int")
    got = calibration.calibrate(df, "run").collect()
    assert len(got) == len(rows)
    for g in ("x", "y"):
        curve = plain_isotonic([(s, y) for r, s, y in rows if r == g and y is not None])
        for r in (r for r in got if r.run == g):
            below = [s for s in curve if s <= r.score]
            assert r.probability == pytest.approx(curve[max(below) if below else min(curve)])
    assert [r.probability for r in got if r.run == "none"] == [None]


def test_best_ranges_against_all_choices():
    rng = random.Random(6)
    for _ in range(60):
        parts = [(rng.choice([0, rng.randint(0, 9)]), rng.choice([0, rng.randint(0, 9)])) for _ in range(rng.randint(1, 8))]
        pos, neg = sum(p for p, _ in parts) + 3, sum(q for _, q in parts) + 2

        def value(ends):
            bins = [parts[a:b] for a, b in zip([0, *ends], ends)]
            sums = [(sum(p for p, _ in b), sum(q for _, q in b)) for b in bins]
            return sum(binning.evidence(p, q, pos, neg)[1] for p, q in sums) if len(ends) == 1 or all(p and q for p, q in sums) else -1
        choices = [[*c, len(parts)] for k in range(4) for c in itertools.combinations(range(1, len(parts)), k)]
        assert value(binning.best_ranges(parts, pos, neg, 4)) == pytest.approx(max(map(value, choices)))


def test_binned_measures(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        x = rng.gauss(0, 1)
        rows += [("m", x, int(rng.random() < (0.8 if x > 1 else 0.2))), ("m", rng.choice([None, float("nan")]), i % 2), ("flat", 1.0, i % 2), ("gone", None, 1)]
    got = defaultdict(list)
    for r in binning.bin_measures(spark.createDataFrame(rows, "column_name string, value double, churn int"), "churn").orderBy("column_name", "bin").collect():
        got[r.column_name].append(r)
    assert [(r.bin, r.upper, r.n, r.woe) for r in got["flat"]] == [(1, None, 900, 0.0)]
    assert [(r.bin, r.n, r.n_churned, r.woe, r.iv) for r in got["gone"]] == [(0, 900, 900, None, 0.0)]
    m = got["m"]
    assert [r.bin for r in m] == list(range(len(m))) and 3 <= len(m) <= 6 and sum(r.n for r in m) == 1800
    assert any(r.upper is not None and 0.8 < r.upper < 1.2 for r in m) and m[-1].woe > 1 and m[0].upper is None
    values = [(x, y) for c, x, y in rows if c == "m" and x is not None and x == x]
    low = None
    for r in m[1:]:
        inside = [y for x, y in values if (low is None or x > low) and (r.upper is None or x <= r.upper)]
        assert (len(inside), sum(inside)) == (r.n, r.n_churned)
        low = r.upper
