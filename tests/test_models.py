"""Classifiers: settings, laws of the comparison, leakage and scoring consistency."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlab.operators import evaluation as ev, models
from churnlab.plans import modeling
from churnlab.plans.study import ChurnStudy, TrainingDataError


def test_default_settings(spark):
    lr = models.make_classifier("logistic")
    assert (lr.getMaxIter(), lr.getRegParam(), lr.getFitIntercept()) == (10, 0.0, True)
    dt = models.make_classifier("tree")
    assert (dt.getMaxDepth(), dt.getMaxBins(), dt.getImpurity(), dt.getSeed()) == (5, 32, "gini", 42)
    rf = models.make_classifier("forest")
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getBootstrap()) == (100, 5, True)
    gbt = models.make_classifier("gbt")
    assert (gbt.getMaxIter(), gbt.getStepSize(), gbt.getLossType()) == (10, 0.1, "logistic")
    svc = models.make_classifier("svc")
    assert (svc.getMaxIter(), svc.getRegParam()) == (10, 0.1)
    with pytest.raises(ValueError):
        models.make_classifier("knn")


def test_forest_keeps_places_of_rows_and_grows_the_same_trees(spark):
    rows = spark.range(400).select(F.array([F.pmod(F.hash("id", F.lit(i)), F.lit(50)).cast("double") for i in range(4)]).alias("x"))
    train = rows.select(array_to_vector("x").alias("features"), (F.col("x")[0] + F.col("x")[1] > 50).cast("int").alias("label"))
    assert models.make_classifier("forest").getCacheNodeIds()
    kept, walked = (models.fit_classifier(train, "forest", numTrees=5, **more) for more in ({}, {"cacheNodeIds": False}))
    splits = [[tree.toDebugString.split("\n", 1)[1] for tree in forest.trees] for forest in (kept, walked)]
    assert splits[0] == splits[1] and "If" in splits[0][0]


def test_per_model_outputs(spark, sf001):
    study = modeling.study(spark, sf001)
    n_test = study.test.count()
    for kind, job in [("logistic", modeling.logistic_regression), ("tree", modeling.decision_tree),
                      ("forest", modeling.random_forest), ("gbt", modeling.gradient_boosted_trees),
                      ("svc", modeling.linear_svc)]:
        df = job(spark, sf001)
        assert df.columns == ["customer_id", "label", "score", "prediction"]
        pdf = df.toPandas()
        assert len(pdf) == n_test and pdf.customer_id.is_unique
        if kind == "svc":
            assert ((pdf.score > 0) == (pdf.prediction == 1.0)).all()
        else:
            assert pdf.score.between(0, 1).all()
            assert ((pdf.score > 0.5) == (pdf.prediction == 1.0)).all()
        if kind == "tree":
            assert pdf.score.nunique() <= 32


def test_score_current_matches_test_predictions(spark, sf001):
    scores = modeling.score_current_subscribers(spark, sf001).toPandas().set_index("customer_id")
    test = modeling.logistic_regression(spark, sf001).toPandas().set_index("customer_id")
    joined = test.join(scores, rsuffix="_all")
    assert (joined.split == "test").all()
    assert (joined.score == joined.score_all).all() and (joined.prediction == joined.prediction_all).all()
    assert len(scores) == modeling.study(spark, sf001).usable.count()


def test_signal_free_label_gives_chance_auc(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/subscriber_extract.parquet")
    # Replace the label by a coin flip from the key hash: no feature can predict it.
    noise = table.withColumn("churn", (F.abs(F.hash("customer_id", F.lit("noise"))) % 2).cast("int"))
    study = ChurnStudy(spark, noise, state_dir=str(tmp_path / "noise"))
    preds = study.predictions("logistic")
    auc = ev.roc_auc(preds.withColumn("g", F.lit(1)), "g").first()["auc"]
    assert 0.4 < auc < 0.6


def test_training_rows_must_hold_two_classes(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/subscriber_extract.parquet")
    one_class = ChurnStudy(spark, table.withColumn("churn", F.lit(1)), state_dir=str(tmp_path / "a"))
    with pytest.raises(TrainingDataError, match="one class"):
        one_class.compare()
    empty = ChurnStudy(spark, table.withColumn("churn", F.lit(None).cast("int")),
                       state_dir=str(tmp_path / "b"))
    with pytest.raises(TrainingDataError, match="no usable training rows"):
        empty.compare()


def test_replayed_flow_leaks_the_label(spark, sf001):
    rows = {r["model"]: r for r in modeling.replay_original_flow(spark, sf001).collect()}
    assert set(rows) == set(models.KINDS)
    assert rows["logistic"]["auc"] > 0.95


def test_logistic_coefficients(spark, sf001):
    rows = modeling.logistic_coefficients(spark, sf001).collect()
    assert [r["term"] for r in rows] == ["intercept"] + [f"pc{i}" for i in range(1, 31)]


def test_tables_without_complete_records(spark, tmp_path):
    # Made-up extract where one measure is always null, so no record is complete.
    import os
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "subscriber_extract.parquet")
    table = spark.read.parquet(src).withColumn("rev_avg", F.lit(None).cast("double"))
    folder = str(tmp_path / "holey")
    table.write.parquet(f"{folder}/subscriber_extract.parquet")
    assert modeling.prepare_features(spark, folder).count() == 0
    assert modeling.logistic_regression(spark, folder).count() == 0
    assert modeling.pca_explained_variance(spark, folder).count() == 0
    stats = modeling.scaler_stats(spark, folder).collect()
    assert len(stats) == 95 and all(r["mean"] is None for r in stats)
    with pytest.raises(TrainingDataError):
        modeling.compare_models(spark, folder)
