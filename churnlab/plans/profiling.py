"""Profiling, cleaning and publishing of the subscriber extract.

The extract is one row per delivered subscriber record; it has repeats,
corrected re-sends, late rows, nulls, NaN and infinity. These jobs report on it
and produce its cleaned, deduplicated, imputed and latest-per-customer forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.operators import cleaning, gaps, profile
from churnlab.operators.snapshots import SnapshotTable
from churnlab.schema import KEY, LABEL, SUBSCRIBER_SCHEMA, VERSION, categorical_columns, is_float
from churnlab.plans.sql_fragments import LATEST
from churnlab.sources import tables

EXTRACT = "subscriber_extract"
#: Delivered bytes for each file of the table stored by customer.
BUCKET_BYTES = 128 << 20


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_named(spark, data_dir, EXTRACT)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_report(spark, extract(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(extract(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(extract(spark, data_dir), LABEL)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_report(extract(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_summary(extract(spark, data_dir))


def missing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_names, n_columns, n, expected, lift): sets of columns that go missing in the same records."""
    return gaps.missing_sets(extract(spark, data_dir))


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_report(spark, extract(spark, data_dir), LABEL)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns before and after dropping incomplete records, in one scan."""
    df = extract(spark, data_dir)
    complete = cleaning.all_usable(df.schema.fields, finite=False)
    counts = df.agg(F.count(F.lit(1)).alias("raw"), F.count(F.when(complete, 1)).alias("clean"))
    width = F.lit(len(df.columns)).cast("int")
    return counts.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n_rows"), width.alias("n_columns")),
        F.struct(F.lit("clean").alias("stage"), F.col("clean").alias("n_rows"), width.alias("n_columns")),
    )).alias("e")).select("e.*")


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_cardinality(extract(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_category_cardinality(extract(spark, data_dir))


def preview_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of 1000 records by customer and extract time, all 100 columns."""
    page = profile.preview(extract(spark, data_dir), 1000, [KEY, VERSION])
    return page.select(KEY, VERSION, "account_id", "snapshot_month", "rev_avg", "area", LABEL)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.drop_missing(extract(spark, data_dir))
    return clean.select(KEY, VERSION, "snapshot_month", "roam_avg", "area", LABEL)


def subscribers_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber table stored by customer, written once for each state of the delivered table.

    What looks at one customer's records at a time, such as its latest record, needs no shuffle on it.
    """
    source = tables.table_path(data_dir, EXTRACT)
    digest = workspace.fingerprint(spark, source)
    folder = workspace.stable_dir(spark, "subscribers_by_customer", source, digest)
    length = sum(int(state.split("|")[0]) for state in workspace.input_files(spark, source).values())
    done = workspace.is_done(spark, folder)
    table = tables.bucketed_table(extract(spark, data_dir), f"subscribers_by_customer_{digest}", KEY, VERSION,
                                  8 + length // BUCKET_BYTES, f"{folder}/data", write=not done)
    if not done:
        workspace.mark_done(spark, folder)
    return table


def latest_subscriber_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's latest record, all columns, from the table stored by customer."""
    return cleaning.latest_per_key(subscribers_by_customer(spark, data_dir), KEY, VERSION)


def deduplicate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    unique = cleaning.deduplicate(extract(spark, data_dir))
    return unique.select(KEY, VERSION, "snapshot_month", "rev_avg", "equip_days", LABEL)


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract with every category code in one spelling, and read the codes back."""
    df = extract(spark, data_dir)
    codes = categorical_columns(df.schema)
    out = workspace.fresh_dir(spark, "standardize_codes")
    cleaning.standardize_codes(df, codes).write.parquet(out)
    return spark.read.schema(df.schema).parquet(out).select(KEY, VERSION, *codes)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract with every measure and category filled, and read it back."""
    filled = cleaning.impute(extract(spark, data_dir))
    out = workspace.fresh_dir(spark, "impute_missing_values")
    filled.write.mode("errorifexists").parquet(out)
    back = spark.read.parquet(out)
    return back.select(KEY, VERSION, "handset_price", "avg6_mou", "roam_avg", "income_band",
                       "prizm_social_one", LABEL)


def publish_subscriber_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Register a view, query it with SQL, save it as a Parquet table and read it back by name.

    Saving under a ``name`` that exists fails and leaves that table as it is. Without a name the table
    is named after the extract's content, and a rerun finds the complete table that it or an earlier
    run saved.
    """
    path = tables.table_path(data_dir, EXTRACT)
    own = f"subscriber_extract_{workspace.fingerprint(spark, path)}"
    if name or not spark.catalog.tableExists(own):
        view = workspace.fresh_name("subscriber_extract_view")
        tables.register_view(extract(spark, data_dir), view)
        df = tables.query(spark, f"SELECT * FROM `{view}`")
        tables.save_table(df, name or own, path=workspace.fresh_dir(spark, "publish_subscriber_table"))
    back = tables.read_table(spark, name or own)
    return back.select(KEY, VERSION, "snapshot_month", "roam_avg", "adj_rev", "area", LABEL)


def upsert_subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into a new table that keeps each customer's latest record."""
    df = extract(spark, data_dir)
    table = SnapshotTable(spark, workspace.fresh_dir(spark, "upsert_subscriber_snapshot"),
                          df.schema, KEY, VERSION)
    table.merge(df)
    return table.read().select(KEY, VERSION, "snapshot_month", "rev_avg", "equip_days", LABEL)


# Expected results as SQL (DuckDB) over a view named subscriber_extract.

_FIELDS = SUBSCRIBER_SCHEMA.fields


def _missing_expr(f) -> str:
    c = f'"{f.name}"'
    return f"{c} IS NULL OR isnan({c})" if is_float(f) else f"{c} IS NULL"


_DUCK_TYPES = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
               "WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' "
               "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END")

SCHEMA_REPORT_SQL = f"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, {_DUCK_TYPES} AS data_type
FROM information_schema.columns WHERE table_name = 'subscriber_extract'
"""

TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'subscriber_extract') AS n_columns
FROM subscriber_extract
"""

CLASS_DISTRIBUTION_SQL = """
SELECT churn AS label, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, churn) AS INTEGER) AS rank
FROM subscriber_extract WHERE churn IS NOT NULL GROUP BY churn
"""

_MISSING_COUNTS = "SELECT count(*) AS n_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {_missing_expr(f)}) AS m{i}" for i, f in enumerate(_FIELDS)
) + " FROM subscriber_extract"

_MISSING_LONG = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, m{i} AS n_missing, n_rows FROM w"
    for i, f in enumerate(_FIELDS))

MISSING_REPORT_SQL = f"""
WITH w AS ({_MISSING_COUNTS}), l AS ({_MISSING_LONG})
SELECT column_name, n_missing,
       round_even(CAST(n_missing AS DOUBLE) * 100 / CAST(n_rows AS DOUBLE) * 10, 0) / 10 AS pct_missing,
       CAST(row_number() OVER (ORDER BY n_missing DESC, position) AS INTEGER) AS rank
FROM l WHERE n_missing > 0
"""

MISSING_SUMMARY_SQL = f"""
WITH w AS ({_MISSING_COUNTS}), l AS ({_MISSING_LONG})
SELECT CAST(count(*) AS INTEGER) AS n_columns,
       CAST(count(*) FILTER (WHERE n_missing > 0) AS INTEGER) AS n_columns_missing FROM l
"""

PROFILE_EXTRACT_SQL = f"""
WITH w AS ({_MISSING_COUNTS}), l AS ({_MISSING_LONG})
SELECT 'type' AS section, column_name AS item, CAST(ordinal_position AS BIGINT) AS n,
       CAST(NULL AS DOUBLE) AS pct, {_DUCK_TYPES} AS detail
FROM information_schema.columns WHERE table_name = 'subscriber_extract'
UNION ALL SELECT 'shape', 'rows', count(*), NULL, NULL FROM subscriber_extract
UNION ALL SELECT 'shape', 'columns', {len(_FIELDS)}, NULL, NULL
UNION ALL SELECT 'class', CAST(churn AS VARCHAR), count(*), NULL, NULL
          FROM subscriber_extract WHERE churn IS NOT NULL GROUP BY churn
UNION ALL SELECT 'missing', column_name, n_missing,
          round_even(CAST(n_missing AS DOUBLE) * 100 / CAST(n_rows AS DOUBLE) * 10, 0) / 10, NULL
          FROM l WHERE n_missing > 0
"""

_COMPLETE = " AND ".join(f"NOT ({_missing_expr(f)})" for f in _FIELDS)

CLEANING_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS n_rows, CAST({len(_FIELDS)} AS INTEGER) AS n_columns
FROM subscriber_extract
UNION ALL
SELECT 'clean', count(*), CAST({len(_FIELDS)} AS INTEGER) FROM subscriber_extract WHERE {_COMPLETE}
"""

_CATS = [f.name for f in _FIELDS if f.dataType.simpleString() == "string"]

CATEGORY_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") AS n_distinct, "
    f"count(DISTINCT \"{c}\") > 32 AS over_32 FROM subscriber_extract" for c in _CATS)

PREVIEW_EXTRACT_SQL = """
SELECT customer_id, extracted_at, account_id, snapshot_month, rev_avg, area, churn
FROM subscriber_extract ORDER BY customer_id, extracted_at LIMIT 1000
"""

DROP_MISSING_SQL = f"""
SELECT customer_id, extracted_at, snapshot_month, roam_avg, area, churn
FROM subscriber_extract WHERE {_COMPLETE}
"""

DEDUPLICATE_EXTRACT_SQL = """
SELECT customer_id, extracted_at, snapshot_month, rev_avg, equip_days, churn
FROM (SELECT DISTINCT * FROM subscriber_extract)
"""

PUBLISH_SUBSCRIBER_TABLE_SQL = """
SELECT customer_id, extracted_at, snapshot_month, roam_avg, adj_rev, area, churn
FROM subscriber_extract
"""

UPSERT_SUBSCRIBER_SNAPSHOT_SQL = """
SELECT customer_id, extracted_at, snapshot_month, rev_avg, equip_days, churn FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
  FROM subscriber_extract) WHERE rn = 1
"""

LATEST_SUBSCRIBER_RECORDS_SQL = f"SELECT * EXCLUDE (rn) FROM ({LATEST})"
