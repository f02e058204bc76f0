"""Profiling, cleaning and publishing jobs against DuckDB SQL of the expected result and literal edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlab.operators import cleaning, profile
from churnlab.plans import profiling
from tests.conftest import assert_same_rows, duck

CASES = [
    (profiling.schema_report, profiling.SCHEMA_REPORT_SQL),
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL),
    (profiling.missing_report, profiling.MISSING_REPORT_SQL),
    (profiling.missing_summary, profiling.MISSING_SUMMARY_SQL),
    (profiling.profile_extract, profiling.PROFILE_EXTRACT_SQL),
    (profiling.cleaning_row_counts, profiling.CLEANING_ROW_COUNTS_SQL),
    (profiling.category_cardinality, profiling.CATEGORY_CARDINALITY_SQL),
    (profiling.preview_extract, profiling.PREVIEW_EXTRACT_SQL),
    (profiling.drop_missing, profiling.DROP_MISSING_SQL),
    (profiling.deduplicate_extract, profiling.DEDUPLICATE_EXTRACT_SQL),
    (profiling.publish_subscriber_table, profiling.PUBLISH_SUBSCRIBER_TABLE_SQL),
    (profiling.upsert_subscriber_snapshot, profiling.UPSERT_SUBSCRIBER_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def _edge_rows(spark):
    # Made-up rows: NaN, empty string, null, infinity and the text 'NaN'.
    rows = [(1, float("nan"), "a"), (2, 1.0, ""), (3, None, "b"), (4, float("inf"), "c"),
            (5, 2.0, "NaN")]
    return spark.createDataFrame(rows, "i int, x double, y string")


def test_drop_missing_edge_rows(spark):
    kept = sorted(r["i"] for r in cleaning.drop_missing(_edge_rows(spark)).collect())
    assert kept == [2, 4, 5]


def test_missing_report_edge_rows(spark):
    got = [tuple(r) for r in profile.missing_report(_edge_rows(spark)).collect()]
    assert got == [("x", 2, 40.0, 1)]


def test_missing_report_rounding_and_rare(spark):
    rows = [(None if i == 0 else 1,) for i in range(16)]
    got = profile.missing_report(spark.createDataFrame(rows, "a int")).first()
    assert got["pct_missing"] == 6.2
    rows = [(None if i == 0 else 1,) for i in range(2500)]
    got = profile.missing_report(spark.createDataFrame(rows, "a int")).first()
    assert got["pct_missing"] == 0.0 and got["n_missing"] == 1


def test_missing_report_empty_and_complete(spark):
    assert profile.missing_report(spark.createDataFrame([], "a int, b double")).count() == 0
    assert profile.missing_report(spark.createDataFrame([(1, 1.0)], "a int, b double")).count() == 0


def test_class_distribution_edge(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "churn int")
    assert [tuple(r) for r in profile.class_distribution(df, "churn").orderBy("rank").collect()] \
        == [(1, 2, 1), (0, 1, 2)]
    assert profile.class_distribution(spark.createDataFrame([], "churn int"), "churn").count() == 0


def test_schema_report_on_empty_table(spark, sf001):
    empty = profiling.extract(spark, sf001).limit(0)
    assert profile.schema_report(spark, empty).count() == 100


def test_approx_cardinality_within_ten_percent(spark, sf001):
    exact = {r["column_name"]: r["n_distinct"]
             for r in profiling.category_cardinality(spark, sf001).collect()}
    for r in profiling.approx_category_cardinality(spark, sf001).collect():
        assert abs(r["n_distinct_estimate"] - exact[r["column_name"]]) <= 0.1 * exact[r["column_name"]]


def test_impute_fills_with_mean_and_mode(spark, sf001):
    raw = profiling.extract(spark, sf001).toPandas()
    got = profiling.impute_missing_values(spark, sf001).toPandas()
    assert len(got) == len(raw)
    finite = raw["handset_price"][raw["handset_price"].map(lambda v: v is not None and math.isfinite(v))]
    assert got["handset_price"].isna().sum() == 0
    filled = got["handset_price"][raw["handset_price"].isna().values]
    assert (abs(filled - finite.mean()) < 1e-6).all()
    inc = raw["income_band"].dropna()
    assert abs(got["income_band"][raw["income_band"].isna().values] - inc.mean()).max() <= 0.5
    counts = raw["prizm_social_one"].value_counts()
    mode = sorted(v for v, n in counts.items() if n == counts.max())[0]
    assert (got["prizm_social_one"][raw["prizm_social_one"].isna().values] == mode).all()
    assert got["churn"].isna().sum() == raw["churn"].isna().sum()


def test_save_table_refuses_existing_name(spark, tmp_path):
    from churnlab.sources.tables import read_table, save_table
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    save_table(df, "refuse_twice_t", path=str(tmp_path / "t"))
    with pytest.raises(Exception, match="TABLE_OR_VIEW_ALREADY_EXISTS|already exists"):
        save_table(df.withColumn("v", F.lit("b")), "refuse_twice_t", path=str(tmp_path / "t2"))
    assert [tuple(r) for r in read_table(spark, "refuse_twice_t").collect()] == [(1, "a")]
