"""Validation by month and by settings: row sets against pandas, laws of the choice."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlab.plans import modeling, validation
from churnlab.schema import ID_COLUMNS, KEY, LABEL, SUBSCRIBER_SCHEMA, feature_columns


def usable_count(df: pd.DataFrame) -> int:
    numeric, codes = feature_columns(SUBSCRIBER_SCHEMA, LABEL, (KEY, *ID_COLUMNS))
    df = df.sort_values("extracted_at").drop_duplicates("customer_id", keep="last")
    values = df[numeric + [LABEL]].astype(float).to_numpy()
    return int((np.isfinite(values).all(axis=1) & df[codes].notna().all(axis=1)).sum())


def test_each_month_is_predicted_from_what_was_known(spark, sf001):
    df = pd.read_parquet(f"{sf001}/subscriber_extract.parquet")
    df["extracted_at"] = pd.to_datetime(df.extracted_at, utc=True)
    got = validation.walk_forward_validation(spark, sf001).toPandas().sort_values("snapshot_month")
    assert got.snapshot_month.tolist() == sorted(df.snapshot_month.unique())
    for r in got.itertuples():
        end = (pd.Timestamp(r.snapshot_month) + pd.offsets.MonthBegin(1)).tz_localize("UTC")
        known = df[(df.snapshot_month < r.snapshot_month) & (df.extracted_at < end)]
        assert (r.n_train, r.n_test) == (usable_count(known), usable_count(df[df.snapshot_month == r.snapshot_month]))
    assert got.n_train.iloc[0] == 0 and np.isnan(got.auc.iloc[0])
    assert got.auc.iloc[1:].dropna().between(0, 1).all()


def test_a_single_month_has_nothing_to_learn_from(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/subscriber_extract.parquet")
    first = table.agg(F.min("snapshot_month")).first()[0]
    table.where(F.col("snapshot_month") == first).write.parquet(f"{tmp_path}/subscriber_extract.parquet")
    rows = validation.walk_forward_validation(spark, str(tmp_path)).collect()
    assert [(r["n_train"], r["auc"]) for r in rows] == [(0, None)]


def test_one_setting_is_chosen_by_its_folds(spark, sf0001, monkeypatch):
    monkeypatch.setattr(validation, "DEPTHS", (2, 3))
    monkeypatch.setattr(validation, "ROUNDS", (2,))
    got = validation.tune_boosted_trees(spark, sf0001).toPandas()
    assert got[["max_depth", "rounds"]].values.tolist() == [[2, 2], [3, 2]]
    best = got.sort_values(["mean_auc", "max_depth"], ascending=[False, True]).iloc[0]
    assert got.chosen.sum() == 1 and best.chosen and best.test_auc == pytest.approx(got.test_auc.dropna().iloc[0])
    assert (got.n_test == modeling.study(spark, sf0001).test.count()).all()
