"""Churn reports over the subscriber extract: where, when and for whom customers leave.

* ``churn_rate_by_category``: churn rate per value of every categorical code, over each
  customer's latest usable record (the rows the models learn from).
* ``monthly_churn_trend``: churn rate per snapshot month, a corrected re-send replacing
  the earlier record of the same customer and month.
* ``account_churn_summary``: churned lines per billing account, over each customer's
  latest labelled record. One enterprise account holds a large share of all lines; the
  grouping is a partial (map-side) aggregation, so that account costs one counter per task.
* ``churn_rate_by_tenure_band``: churn rate per year in service, to see when customers leave.
* ``lifetime_curves`` and ``lifetime_differences``: what share of customers stays beyond each month of
  tenure, those who are still there counted rightly, and which categories stay longer than others.
* ``account_revenue_at_risk``: billing accounts by the monthly revenue expected to leave with their lines.
* ``bin_measures``: the ranges of each measure that best separate leaving from staying customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.functions import is_finite_number, safe_ratio
from churnlab.operators import binning, cleaning, survival
from churnlab.operators.ranking import ranked
from churnlab.operators.splitting import keyed_split
from churnlab.plans.modeling import study
from churnlab.plans.profiling import extract
from churnlab.plans.sql_fragments import LATEST, usable_predicate
from churnlab.schema import KEY, LABEL, SUBSCRIBER_SCHEMA, VERSION, categorical_columns, numeric_measures


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, value, n, n_churned, churn_rate) over latest usable records."""
    usable = study(spark, data_dir).usable
    cats = categorical_columns(extract(spark, data_dir).schema)
    pairs = usable.select(F.col(LABEL), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cats]))
        .alias("p")).select(LABEL, "p.*")
    agg = pairs.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_churned"))
    return agg.withColumn("churn_rate", safe_ratio(F.col("n_churned"), F.col("n")))


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """(snapshot_month, n_records, n_labelled, n_churned, churn_rate); corrections win."""
    df = extract(spark, data_dir).select(KEY, "snapshot_month", VERSION, LABEL)
    latest = cleaning.latest_per_key(df, [KEY, "snapshot_month"], VERSION)
    agg = latest.groupBy("snapshot_month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.col(LABEL)).alias("n_labelled"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_churned"))
    return agg.withColumn("churn_rate", safe_ratio(F.col("n_churned"), F.col("n_labelled")))


def account_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(account_id, n_customers, n_churned, churn_rate) over each customer's latest labelled record."""
    df = extract(spark, data_dir).select(KEY, "account_id", VERSION, LABEL)
    latest = cleaning.latest_per_key(df.where(F.col(LABEL).isNotNull()), KEY, VERSION)
    agg = latest.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_churned"))
    return agg.withColumn("churn_rate", safe_ratio(F.col("n_churned"), F.col("n_customers")))


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """(from_months, n_customers, n_churned, churn_rate) per year in service, over latest labelled records.

    ``from_months`` is the first month of the year; null for customers of unknown tenure.
    """
    df = extract(spark, data_dir).select(KEY, "tenure_months", VERSION, LABEL)
    latest = cleaning.latest_per_key(df.where(F.col(LABEL).isNotNull()), KEY, VERSION)
    agg = latest.groupBy((F.floor(F.col("tenure_months") / 12) * 12).cast("int").alias("from_months")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_churned"))
    return agg.withColumn("churn_rate", safe_ratio(F.col("n_churned"), F.col("n_customers")))


def _life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by category and tenure, from each one's latest labelled record, codes written alike."""
    df = extract(spark, data_dir)
    cats = categorical_columns(df.schema)
    latest = cleaning.latest_per_key(df.where(F.col(LABEL).isin(0, 1)).select(KEY, VERSION, LABEL, "tenure_months", *cats), KEY, VERSION)
    known = cleaning.standardize_codes(latest.where("tenure_months IS NOT NULL"), cats).withColumn("all", F.lit("all"))
    return survival.life_table(known, [*cats, "all"], "tenure_months", LABEL)


def lifetime_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, value, tenure_months, at_risk, n_left, survival), per category and for ``all``."""
    return survival.survival_curves(_life_table(spark, data_dir)).withColumnRenamed("time", "tenure_months")


def lifetime_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, value, n_customers, n_left, expected_left, chi_square): a log-rank test per category."""
    return survival.compare_with_column(_life_table(spark, data_dir).where("column_name <> 'all'"))


def bin_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, bin, upper, n, n_churned, woe, iv) over each training customer's latest labelled record."""
    df = extract(spark, data_dir)
    measures = numeric_measures(df.schema)
    latest = cleaning.latest_per_key(df.where(F.col(LABEL).isin(0, 1)).select(KEY, VERSION, LABEL, *measures), KEY, VERSION)
    return binning.bin_measures(cleaning.unpivoted(keyed_split(latest, KEY).where("split = 'train'"), measures, LABEL), LABEL)


def account_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """(account_id, n_lines, revenue, expected_leavers, revenue_at_risk, rank) per billing account.

    Every customer counts, with the account and revenue of its latest record; unknown revenue is taken
    as the mean of the training rows. A known label never replaces the churn probability.
    """
    s = study(spark, data_dir)
    df = extract(spark, data_dir)
    if df.isEmpty():
        return spark.createDataFrame([], "account_id bigint, n_lines bigint, revenue double, expected_leavers double, revenue_at_risk double, rank bigint")
    latest = cleaning.latest_per_key(df.select(KEY, "account_id", VERSION, "rev_avg"), KEY, VERSION)
    revenue = F.when(is_finite_number(df.schema["rev_avg"]), F.col("rev_avg")).otherwise(s.features.means["rev_avg"])
    scores = s.score_all().select(KEY, "score").unionByName(s.score_incomplete().select(KEY, "score"))
    accounts = (latest.select(KEY, "account_id", revenue.alias("revenue")).join(scores, KEY).groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue"), F.sum("score").alias("expected_leavers"),
                     F.sum(F.col("score") * F.col("revenue")).alias("revenue_at_risk")))
    path = workspace.fresh_dir(spark, "account_revenue_at_risk")
    ranked(accounts, "rank", F.desc("revenue_at_risk"), "account_id").write.parquet(path)
    return spark.read.parquet(path)


# Expected results as SQL (DuckDB) over a view named subscriber_extract.

CHURN_RATE_BY_CATEGORY_SQL = f"""
WITH u AS (SELECT * FROM ({LATEST}) WHERE {usable_predicate()}),
p AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, \"{c}\" AS value, churn FROM u"
                          for c in categorical_columns(SUBSCRIBER_SCHEMA))})
SELECT column_name, value, count(*) AS n, count(*) FILTER (WHERE churn = 1) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM p GROUP BY column_name, value
"""

MONTHLY_CHURN_TREND_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_month
                                                       ORDER BY extracted_at DESC) AS rn
                          FROM subscriber_extract) WHERE rn = 1)
SELECT snapshot_month, count(*) AS n_records, count(churn) AS n_labelled,
       count(*) FILTER (WHERE churn = 1) AS n_churned,
       CASE WHEN count(churn) > 0 THEN CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE)
                                       / CAST(count(churn) AS DOUBLE) END AS churn_rate
FROM l GROUP BY snapshot_month
"""

_LATEST_LABELLED = LATEST.replace("FROM subscriber_extract", "FROM subscriber_extract WHERE churn IS NOT NULL")

ACCOUNT_CHURN_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS n_customers, count(*) FILTER (WHERE churn = 1) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM ({_LATEST_LABELLED}) GROUP BY account_id
"""

CHURN_RATE_BY_TENURE_BAND_SQL = f"""
SELECT CAST(floor(tenure_months / 12) * 12 AS INTEGER) AS from_months, count(*) AS n_customers,
       count(*) FILTER (WHERE churn = 1) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM ({_LATEST_LABELLED}) GROUP BY 1
"""
