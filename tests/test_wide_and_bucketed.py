"""Sketched components against the exact ones; the table stored by customer."""

from __future__ import annotations

import numpy as np

from churnlab.operators.sketching import sketch_rows, variance_bounds
from churnlab.plans import modeling, profiling
from tests.conftest import assert_same_rows, duck


def test_sketch_keeps_its_bound(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3_000, 60)) * 0.9 ** np.arange(60) @ np.linalg.qr(rng.normal(size=(60, 60)))[0]
    df = spark.createDataFrame([(r.tolist(),) for r in rows], "v array<double>").repartition(20)
    found = sketch_rows(df, "v", 20).first()
    axes = np.frombuffer(found["axes"]).reshape(-1, 60)
    missing = np.linalg.eigvalsh(rows.T @ rows - axes.T @ axes)
    assert len(axes) <= 20 and missing.min() > -1e-6 and missing.max() <= found["lost"] + 1e-6
    energy = np.linalg.svd(rows, compute_uv=False) ** 2
    assert found["lost"] <= energy[10:].sum() / 10 and np.isclose(found["energy"], energy.sum())
    shares = energy / energy.sum()
    for r in variance_bounds(df, "v", 10).collect():
        assert r["least"] - 1e-9 <= shares[r["component"] - 1] <= r["most"] + 1e-9
    assert variance_bounds(df.limit(0), "v", 10).count() == 0 and variance_bounds(df.limit(1), "v", 10).first()["least"] > 0.999


def test_bounds_hold_the_exact_shares(spark, sf001):
    exact = {r["component"]: r["ratio"] for r in modeling.pca_explained_variance(spark, sf001).collect()}
    got = modeling.sketched_explained_variance(spark, sf001).collect()
    assert len(got) == len(exact) == 30
    assert all(r["least"] - 1e-9 <= exact[r["component"]] <= r["most"] + 1e-9 for r in got)


def test_latest_records_need_no_shuffle(spark, sf001):
    latest = profiling.latest_subscriber_records(spark, sf001)
    assert "Exchange" not in latest._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(latest, duck(sf001), profiling.LATEST_SUBSCRIBER_RECORDS_SQL)
    table = [t.name for t in spark.catalog.listTables() if t.name.startswith("subscribers_by_customer")]
    spark.sql(f"DROP TABLE {table[0]}")  # as in a new session: the files stay
    assert profiling.latest_subscriber_records(spark, sf001).count() == latest.count()
