"""Scores of incomplete subscribers, revenue at risk, groups of subscribers and the exact split, against pandas and DuckDB."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlab.operators.evaluation import evaluate_categories
from churnlab.operators.ranking import ranked
from churnlab.operators.splitting import stratified_split
from churnlab.plans import churn_reports, modeling
from churnlab.schema import SUBSCRIBER_SCHEMA, categorical_columns, numeric_measures
from tests.conftest import assert_same_rows, duck
from tests.test_monitoring import auc_of, same

MEASURES, CODES = numeric_measures(SUBSCRIBER_SCHEMA), categorical_columns(SUBSCRIBER_SCHEMA)


@pytest.fixture(scope="module")
def newest(sf001) -> pd.DataFrame:
    df = pd.read_parquet(f"{sf001}/subscriber_extract.parquet")
    return df.sort_values("extracted_at").drop_duplicates("customer_id", keep="last").set_index("customer_id").sort_index()


def test_incomplete_subscribers_are_scored(spark, sf001, newest):
    gaps = (~np.isfinite(newest[MEASURES].astype(float))).sum(axis=1) + newest[CODES].isna().sum(axis=1)
    got = modeling.score_incomplete_subscribers(spark, sf001).toPandas().set_index("customer_id").sort_index()
    want = gaps[(gaps > 0) | newest.churn.isna()]
    assert len(got) > 50 and got.n_filled.to_dict() == want.to_dict()
    scored = modeling.score_current_subscribers(spark, sf001).toPandas().customer_id
    assert sorted([*scored, *got.index]) == list(newest.index)
    assert got.score.between(0, 1).all() and ((got.score > 0.5) == (got.prediction == 1)).all()


def test_gaps_take_what_is_usual_in_training(spark, sf001):
    s = modeling.study(spark, sf001)
    train = s.train.toPandas()
    row = s.usable.limit(1).withColumns({"rev_avg": F.lit(float("inf")), "adults": F.lit(None).cast("int"), "area": F.lit(None).cast("string")})
    got = s.features.fill(row, "gaps").first()
    counts = train.area.value_counts()
    assert got["gaps"] == 3 and got["area"] == min(counts[counts == counts.max()].index)
    assert (got["rev_avg"], got["adults"]) == (pytest.approx(train.rev_avg.mean()), pytest.approx(train.adults.mean()))
    assert got["mou_avg"] == row.first()["mou_avg"]


def test_revenue_at_risk(spark, sf001, newest):
    scores = pd.concat([modeling.score_current_subscribers(spark, sf001).toPandas(), modeling.score_incomplete_subscribers(spark, sf001).toPandas()])
    lines = newest[["account_id", "rev_avg"]].join(scores.set_index("customer_id").score)
    usual = modeling.study(spark, sf001).train.agg(F.avg("rev_avg")).first()[0]
    lines["rev_avg"] = lines.rev_avg.where(np.isfinite(lines.rev_avg), usual)
    lines["at_risk"] = lines.rev_avg * lines.score
    want = lines.groupby("account_id").agg(n=("score", "size"), revenue=("rev_avg", "sum"), leavers=("score", "sum"), at_risk=("at_risk", "sum"))
    got = churn_reports.account_revenue_at_risk(spark, sf001).toPandas().set_index("account_id")
    assert len(got) == len(want) and got.n_lines.sum() == len(newest)
    np.testing.assert_allclose(got.sort_index()[["n_lines", "revenue", "expected_leavers", "revenue_at_risk"]], want.sort_index(), rtol=1e-9)
    in_order = got.reset_index().sort_values(["revenue_at_risk", "account_id"], ascending=[False, True])
    assert list(in_order["rank"]) == list(range(1, len(got) + 1))


def test_ranks_go_on_from_part_to_part(spark):
    rows = ranked(spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("x")).repartition(7), "place", F.desc("x")).collect()
    assert sorted((r.place, r.x) for r in rows) == [(i + 1, 4_999 - i) for i in range(5_000)]


def test_categories_of_rows_in_many_batches(spark):
    """Made-up scores with many ties, in batches of seven rows, against a count of all pairs."""
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"run": rng.integers(0, 3, 900), "label": rng.integers(0, 2, 900), "score": rng.integers(-9, 9, 900) / 8 * rng.integers(0, 2, 900),
                         "prediction": rng.integers(0, 2, 900), "a": rng.choice(["x", "y", "", None], 900), "b": rng.choice(["x", "z"], 900)})
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "run long, label int, score double, prediction int, a string, b string")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.run, r.column_name, r.value): r for r in evaluate_categories(df, "run", ["a", "b"]).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(got) == 3 * 5
    for (run, name, value), r in got.items():
        own = rows[(rows.run == run) & (rows[name] == value)]
        pos, neg = own[own.label == 1], own[own.label == 0]
        assert (r.n_pos, r.n_neg, r.fn, r.fp) == (len(pos), len(neg), (pos.prediction == 0).sum(), (neg.prediction == 1).sum())
        assert same(r.auc, auc_of(pos.score.to_numpy(), neg.score.to_numpy()))


def test_exact_split(spark, sf001):
    assert_same_rows(modeling.stratified_train_test_split(spark, sf001), duck(sf001), modeling.STRATIFIED_TRAIN_TEST_SPLIT_SQL)


def test_exact_split_of_small_and_unlabelled_classes(spark):
    rows = spark.range(3_013).selectExpr("id", "CASE WHEN id < 3000 THEN 'many' WHEN id < 3010 THEN 'few' WHEN id < 3011 THEN 'one' END AS label")
    taken = lambda parts: {r.id for r in stratified_split(rows.repartition(parts), "id", "label").where("split = 'train'").collect()}
    assert taken(3) == taken(8)
    counts = stratified_split(rows, "id", "label").groupBy("label", "split").count().collect()
    assert {tuple(r) for r in counts} == {("many", "train", 2100), ("many", "test", 900), ("few", "train", 7), ("few", "test", 3),
                                          ("one", "train", 1), (None, "train", 1), (None, "test", 1)}
