"""Monitoring jobs against pandas and DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from churnlab.plans import modeling, profiling
from churnlab.schema import SUBSCRIBER_SCHEMA, categorical_columns


def auc_of(pos: np.ndarray, neg: np.ndarray) -> float | None:
    """Share of pairs in which the positive ranks higher, ties half."""
    if not len(pos) or not len(neg):
        return None
    neg = np.sort(neg)
    return float((np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).sum() / 2 / len(pos) / len(neg))


def same(a, b) -> bool:
    return (a is None or a != a) and (b is None or b != b) or a == pytest.approx(b)


def latest(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return df.sort_values("extracted_at").drop_duplicates(keys, keep="last")


def test_codes_have_one_spelling(spark, tmp_path, sf001):
    import unicodedata
    got = profiling.standardize_codes(spark, sf001)
    codes = categorical_columns(SUBSCRIBER_SCHEMA)
    raw = spark.read.parquet(f"{sf001}/subscriber_extract.parquet").select("customer_id", "extracted_at", *codes).collect()
    form = lambda v: None if v is None else unicodedata.normalize("NFC", v.strip(" ").upper())
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple([*r[:2], *map(form, r[2:])]) for r in raw), key=key) == sorted((tuple(r) for r in got.collect()), key=key)


def test_model_outputs(spark, sf001):
    got = modeling.predict(spark, sf001).toPandas()
    assert set(got.model) == {"logistic", "tree", "forest", "gbt", "svc"} and not got.duplicated(["model", "customer_id"]).any()
    assert (got.prediction == (got.raw.str[1] > got.raw.str[0])).all()
    assert got[got.model == "svc"].probability.isna().all()
    assert np.allclose(got[got.model != "svc"].probability.map(sum), 1)


def test_delivered_files_are_scored_without_labels(spark, sf001):
    got = modeling.score_delivered_files(spark, sf001).toPandas()
    assert len(got) and got.customer_id.is_unique and got.score.between(0, 1).all()
    assert ((got.score > 0.5) == (got.prediction == 1.0)).all()
