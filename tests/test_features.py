"""Feature preparation: dictionaries, indexing, scaling, PCA, and the leak-free study."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.operators import cleaning, features as fe
from churnlab.plans import modeling
from churnlab.plans.study import ChurnStudy
from churnlab.schema import feature_names


def test_dictionary_order_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    d = {r["value"]: r["idx"] for r in fe.category_dictionary(train, ["v"]).collect()}
    assert d == {"c": 0, "a": 1, "b": 2}
    state = fe.fit_features(train.withColumn("y", F.lit(1)), label="y", exclude=(), scale=False)
    test = spark.createDataFrame([("z",), ("a",)], "v string")
    got = [r["vIndex"] for r in state.index(test).orderBy("v").collect()]
    assert got == [1.0, 3.0]


def test_dictionary_compares_text_exactly(spark):
    # Made-up codes: case, edge spaces, empty string and two Unicode forms of one name.
    values = ["Y", "y", " Y", "", "Montaña", "Montaña", "Y"]
    train = spark.createDataFrame([(v,) for v in values], "v string")
    d = {r["value"]: r["idx"] for r in fe.category_dictionary(train, ["v"]).collect()}
    assert len(d) == 6 and d["Y"] == 0
    rest = sorted(v for v in set(values) if v != "Y")
    assert [d[v] for v in rest] == [1, 2, 3, 4, 5]


def test_large_dictionary_is_numbered_over_many_tasks(spark):
    # Made-up codes: 30,000 of them, the first 100 twice as frequent.
    codes = [f"code-{i:05d}" for i in range(30_000)]
    train = spark.createDataFrame([(c,) for c in codes + codes[:100]], "v string").repartition(16)
    got = {r["value"]: r["idx"] for r in fe.category_dictionary(train, ["v"]).collect()}
    assert got == {c: i for i, c in enumerate(codes)}


def test_values_beyond_the_first_are_joined(spark, monkeypatch):
    monkeypatch.setattr(fe, "FIRST_VALUES", 2)
    values = ["a"] * 9 + ["b"] * 5 + ["c", "c", "c", "d", "d", ""]
    df = spark.createDataFrame([(v, w, 1.0) for v, w in zip(values, "xy" * 10)], "v string, w string, m double").withColumn("y", F.lit(0))
    state = fe.fit_features(df, label="y", exclude=(), scale=False)
    rows = spark.createDataFrame([(v, v) for v in ["a", "b", "c", "d", "", "new", None, "x", "y"]], "v string, w string")
    got = {r["v"]: (r["vIndex"], r["wIndex"]) for r in state.index(rows).collect()}
    assert got == {"a": (0, 2), "b": (1, 2), "c": (2, 2), "d": (3, 2), "": (4, 2), "new": (5, 2), None: (5, 2), "x": (5, 0), "y": (5, 1)}


def test_scaler_constant_feature(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    state = fe.fit_features(df.withColumn("y", F.lit(0)), label="y", exclude=(), k=None)
    scaled = [list(r["scaled"]) for r in state.transform(df.withColumn("y", F.lit(0)))
              .orderBy("a").collect()]
    assert scaled == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    stats = fe.vector_stats(state.transform(df), "assembled", ["a", "b"]).orderBy("pos").collect()
    assert [(r["mean"], r["std"]) for r in stats] == [(2.0, 1.0), (5.0, 0.0)]
    one = fe.vector_stats(spark.createDataFrame([(Vectors.dense([1.0]),)], ["v"]), "v", ["v"])
    assert one.first()["std"] is None


def test_pca_small_and_too_wide(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    state = fe.fit_features(df.withColumn("y", F.lit(0)), label="y", exclude=(), k=1)
    proj = [r["pca"][0] for r in state.transform(df).orderBy("a").collect()]
    assert np.allclose(np.abs(proj), [1.0, 0.0, 1.0]) and proj[0] == -proj[2]
    with pytest.raises(ValueError, match="2 positions"):
        fe.fit_features(df.withColumn("y", F.lit(0)), label="y", exclude=(), k=3)


def test_pca_matches_numpy(spark, sf001):
    scaled = np.array([r["scaled"] for r in modeling.standard_scale(spark, sf001).collect()])
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
    eigval, eigvec = np.linalg.eigh(np.cov(scaled, rowvar=False))
    order = np.argsort(eigval)[::-1]
    eigval, eigvec = eigval[order], eigvec[:, order]
    ratios = [r["ratio"] for r in modeling.pca_explained_variance(spark, sf001).orderBy("component").collect()]
    assert np.allclose(ratios, eigval[:30] / eigval.sum(), atol=1e-9)
    loadings = modeling.pca_components(spark, sf001).toPandas().pivot(
        index="pos", columns="component", values="loading").to_numpy()
    assert np.allclose(loadings.T @ loadings, np.eye(30), atol=1e-9)
    for j in range(10):
        assert min(np.abs(loadings[:, j] - eigvec[:, j]).max(),
                   np.abs(loadings[:, j] + eigvec[:, j]).max()) < 1e-6
    proj = np.array([r["pca"] for r in modeling.pca_project(spark, sf001).collect()])
    assert np.allclose(proj.mean(axis=0), 0, atol=1e-8)


def test_assembled_vector_excludes_label_and_ids(spark, sf001):
    names = feature_names(spark.read.parquet(f"{sf001}/subscriber_extract.parquet").schema)
    assert len(names) == 95
    assert not {"churn", "customer_id", "account_id"} & set(names)
    row = modeling.assemble_features(spark, sf001).first()
    assert len(row["features"]) == 95
    stats = modeling.scaler_stats(spark, sf001).orderBy("pos").collect()
    assert [r["feature"] for r in stats] == names


def test_split_is_keyed_and_stable(spark, sf001):
    a = {r["customer_id"]: r["split"] for r in modeling.train_test_split(spark, sf001).collect()}
    reordered = modeling.train_test_split(spark, sf001)
    b = {r["customer_id"]: r["split"] for r in reordered.repartition(3).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.6 < share < 0.8
    counts = {r["split"]: r["n"] for r in modeling.random_split_counts(spark, sf001).collect()}
    n = sum(counts.values())
    assert abs(counts["train"] - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1


def test_test_rows_never_change_fitted_state(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/subscriber_extract.parquet")
    base = ChurnStudy(spark, table, state_dir=str(tmp_path / "a"))
    # Corrupt every test row's measures and categories; training rows stay as they are.
    test_ids = base.test.select("customer_id")
    noisy = (table.join(test_ids.withColumn("t", F.lit(True)), "customer_id", "left")
             .withColumn("rev_avg", F.when(F.col("t"), F.lit(1e6)).otherwise(F.col("rev_avg")))
             .withColumn("area", F.when(F.col("t"), F.lit("NOWHERE")).otherwise(F.col("area")))
             .drop("t").select(*table.columns))
    other = ChurnStudy(spark, noisy, state_dir=str(tmp_path / "b"))
    s1 = fe.scaler_stats(spark, base.features).toPandas()
    s2 = fe.scaler_stats(spark, other.features).toPandas()
    assert np.allclose(s1["mean"], s2["mean"]) and np.allclose(s1["std"], s2["std"])
    r1 = fe.explained_variance(spark, base.features).toPandas()["ratio"]
    r2 = fe.explained_variance(spark, other.features).toPandas()["ratio"]
    assert np.allclose(r1, r2)
    unseen = other.features.index(other.test).select("areaIndex").distinct().collect()
    size = other.features.dictionary.where("column_name = 'area'").count()
    assert [r[0] for r in unseen] == [float(size)]


def test_unseen_categories_get_dictionary_size(spark, sf001):
    got = modeling.category_index_unseen(spark, sf001).toPandas()
    study = modeling.study(spark, sf001)
    d = study.features.dictionary.toPandas()
    sizes = d.groupby("column_name").size()
    lookup = {(r.column_name, r.value): r.idx for r in d.itertuples()}
    for r in got.itertuples():
        assert r.idx == lookup.get((r.column_name, r.value), sizes.get(r.column_name, 0))
    n_test = study.test.count()
    assert len(got) == n_test * 21


def test_prepared_features_shape(spark, sf001):
    prepared = modeling.prepare_features(spark, sf001).toPandas()
    assert prepared.customer_id.is_unique
    assert set(prepared.split) == {"train", "test"}
    assert all(len(v) == 30 for v in prepared.features)
    counts = {r["split"]: r["n"] for r in modeling.split_counts(spark, sf001).collect()}
    assert counts == prepared.split.value_counts().to_dict()


def test_saved_state_reloads(spark, sf001):
    study = modeling.study(spark, sf001)
    again = modeling.study(spark, sf001)
    a = fe.scaler_stats(spark, study.features).toPandas()
    b = fe.scaler_stats(spark, again.features).toPandas()
    assert a.equals(b)


def test_latest_record_counts_only_if_usable(spark):
    rows = [(1, 1, 5.0, "a", 0), (1, 2, None, "b", 1), (2, 1, None, "a", 0), (2, 2, 7.0, "b", 1), (2, 2, 7.0, "b", 1),
            (3, 1, 1.0, "c", 0), (4, 1, float("inf"), "c", 0), (None, 1, 2.0, "d", 1)]
    df = spark.createDataFrame(rows, "id bigint, version int, measure double, code string, churn int")
    latest = cleaning.latest_usable(df, "id", "version", exclude=("id", "version"))
    assert latest.columns == df.columns
    assert {tuple(r) for r in latest.collect()} == {(2, 2, 7.0, "b", 1), (3, 1, 1.0, "c", 0), (None, 1, 2.0, "d", 1)} and latest.count() == 3


def test_tables_are_written_and_features_fitted_by_compiled_code(spark, tmp_path, monkeypatch):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before, seen = spark.conf.get(limit), []
    workspace.written_table(spark, str(tmp_path / "t"), lambda: seen.append(spark.conf.get(limit)) or spark.range(3))
    counted = fe.category_dictionary
    monkeypatch.setattr(fe, "category_dictionary", lambda *a: seen.append(spark.conf.get(limit)) or counted(*a))
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "measure double, code string")
    fe.fit_features(df, k=None, numeric=["measure"], categorical=["code"])
    assert seen == ["8000", "8000"] and spark.conf.get(limit) == before
