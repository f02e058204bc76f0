"""Streaming jobs: many batches, late and repeated rows, restarts; results equal batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnlab.streaming import runs as run_streams


def _land_in_parts(df, folder, parts, order_by):
    """Write ``df`` as ``parts`` files, the last ones holding the oldest rows plus some repeats."""
    ranked = df.withColumn("_p", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc(order_by))))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_p") == i).drop("_p").write.parquet(path)
        paths.append(path)
    df.limit(50).write.parquet(f"{folder}/repeats")
    return paths


@pytest.fixture(scope="module")
def scores_landing(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("scores"))
    df = spark.read.parquet(f"{sf001}/model_scores.parquet")
    _land_in_parts(df, folder, 3, "scored_at")
    return folder


@pytest.fixture(scope="module")
def extract_landing(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extract"))
    df = spark.read.parquet(f"{sf001}/subscriber_extract.parquet")
    _land_in_parts(df, folder, 3, "extracted_at")
    return folder


def test_auc_stream_of_empty_source(spark, tmp_path):
    empty = tmp_path / "none"
    spark.createDataFrame([], run_streams.SCORED).write.parquet(str(empty / "p0"))
    got = run_streams.auc_stream(spark, f"{empty}/*", str(tmp_path / "o"))
    assert got.count() == 0
