"""Churn reports against DuckDB SQL of the expected result."""

from __future__ import annotations

import pytest

from churnlab.plans import churn_reports as cr
from tests.conftest import assert_same_rows, duck

CASES = [
    (cr.churn_rate_by_category, cr.CHURN_RATE_BY_CATEGORY_SQL),
    (cr.monthly_churn_trend, cr.MONTHLY_CHURN_TREND_SQL),
    (cr.account_churn_summary, cr.ACCOUNT_CHURN_SUMMARY_SQL),
    (cr.churn_rate_by_tenure_band, cr.CHURN_RATE_BY_TENURE_BAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, job, sql, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
