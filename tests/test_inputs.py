"""Jobs read exactly the named tables, as they are now, and cope with very small and very large ones."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from churnlab.operators import evaluation as ev
from churnlab.plans import churn_reports, modeling, profiling
from churnlab.plans.end_to_end import run_churn_study
from churnlab.schema import SUBSCRIBER_SCHEMA
from churnlab.sources.tables import stream_source


@pytest.fixture
def folder(tmp_path, sf0001):
    for name in ("subscriber_extract", "extract_lines"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_a_second_delivery_reaches_the_study(spark, tmp_path, sf001):
    # Made-up deliveries: the lines of the extract files in two parts.
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    later = F.pmod(F.hash("file_name"), F.lit(2)) == 1
    source, work = f"{tmp_path}/in/extract_lines.parquet", f"{tmp_path}/work"
    lines.where(~later).write.parquet(source)
    count = lambda: sum(run_churn_study(spark, stream_source(f"{tmp_path}/in", "extract_lines"), work).select("n_train", "n_test").first())
    first = count()
    lines.where(later).write.mode("append").parquet(source)
    assert count() > first


def test_auc_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("g", 0.1, 0, 8 * 10**9), ("g", 0.5, 4 * 10**9, 10**9), ("g", 0.9, 4 * 10**9, 0)], "g string, s double, pos bigint, neg bigint")
    row = ev.auc_from_counts(counts, counts.select("g").distinct(), "g").first()
    assert (row["n_pos"], row["n_neg"]) == (8 * 10**9, 9 * 10**9)
    assert row["auc"] == pytest.approx((4 * (8 + 0.5) + 4 * 9) / (8 * 9))


def test_thinned_curve_keeps_to_its_thresholds(spark):
    rows = spark.range(1999).select(F.lit(1).alias("g"), (F.col("id") % 2).cast("int").alias("label"), F.col("id").cast("double").alias("score"))
    exact = ev.roc_auc(rows, "g").first()["auc"]
    assert ev.binned_roc_auc(rows, "g", num_bins=1000).first()["auc"] == pytest.approx(exact, abs=0.01)
    # one threshold for all rows leaves a straight line
    assert ev.binned_roc_auc(rows, "g", num_bins=1).first()["auc"] == pytest.approx(0.5)


def test_one_complete_record_can_be_scaled(spark, folder, tmp_path):
    df = profiling.extract(spark, folder)
    modeling.finite_rows(spark, folder).limit(1).select(*df.columns).write.parquet(f"{tmp_path}/one/subscriber_extract.parquet")
    one = f"{tmp_path}/one"
    stats = modeling.scaler_stats(spark, one).collect()
    assert len(stats) == 95 and all(r["mean"] is not None and r["std"] is None for r in stats)
    assert modeling.standard_scale(spark, one).first()["scaled"] == [0.0] * 95


def test_published_table_has_its_name(spark, folder):
    n = profiling.publish_subscriber_table(spark, folder, "published_subscribers").count()
    assert spark.table("published_subscribers").count() == n
    with pytest.raises(Exception, match="already exists"):
        profiling.publish_subscriber_table(spark, folder, "published_subscribers")
    tables = len(spark.catalog.listTables())
    assert profiling.publish_subscriber_table(spark, folder).count() == profiling.publish_subscriber_table(spark, folder).count() == n
    assert len([t for t in spark.catalog.listTables() if not t.isTemporary]) <= tables + 1


def test_accounts_use_the_latest_labelled_record(spark, tmp_path):
    # Made-up customer whose newest record has no label yet.
    names = SUBSCRIBER_SCHEMA.fieldNames()
    base = spark.createDataFrame([tuple([None] * len(names))], SUBSCRIBER_SCHEMA).withColumns({"customer_id": F.lit(1), "account_id": F.lit(5)})
    at = lambda day, churn: base.withColumns({"extracted_at": F.to_timestamp(F.lit(day)), "churn": F.lit(churn).cast("int")})
    at("2026-01-01", 1).union(at("2026-02-01", None)).write.parquet(f"{tmp_path}/subscriber_extract.parquet")
    row = churn_reports.account_churn_summary(spark, str(tmp_path)).first()
    assert (row["n_customers"], row["n_churned"]) == (1, 1)
