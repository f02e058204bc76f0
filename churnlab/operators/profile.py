"""Profiling reports: types, shape, class balance, missing values, cardinality.

Each report is a small DataFrame computed by one distributed aggregation; only
aggregated rows ever leave the executors. The missing-value counts of all
columns come out of a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions import is_missing, round_half_even, safe_ratio
from churnlab.schema import categorical_columns, spark_type_name

# Distinct values above this cannot be split on with the default 32 tree bins.
TREE_BINS = 32


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) from the schema alone; no rows are read."""
    rows = [(i + 1, f.name, spark_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats counted) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label value, with rank 1 for the most frequent (ties: smaller label)."""
    counts = (df.where(F.col(label).isNotNull())
              .groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")))
    # The window runs over one row per class, never over the table itself.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label")))
    return counts.select("label", "n", rank.cast("int").alias("rank"))


def _missing_aggs(schema: T.StructType) -> list:
    return [F.count(F.when(is_missing(f), 1)).alias(f"m{i}") for i, f in enumerate(schema.fields)]


def _to_long(wide: DataFrame, schema: T.StructType, extra: list[str]) -> DataFrame:
    """Turn one row of per-column counts m0..mN into (position, column_name, n_missing)."""
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.col(f"m{i}").alias("n_missing"))
               for i, f in enumerate(schema.fields)]
    return wide.select(*extra, F.explode(F.array(*entries)).alias("e")).select(*extra, "e.*")


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, n_missing and n_rows, from one scan."""
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *_missing_aggs(df.schema))
    return _to_long(wide, df.schema, ["n_rows"]).select(
        "position", "column_name", "n_missing", "n_rows")


def _report_from_counts(counts: DataFrame) -> DataFrame:
    pct = round_half_even(safe_ratio(F.col("n_missing") * F.lit(100), F.col("n_rows")) , 1)
    rank = F.row_number().over(Window.orderBy(F.desc("n_missing"), F.asc("position")))
    return (counts.where(F.col("n_missing") > 0)
            .select("column_name", "n_missing", pct.alias("pct_missing"),
                    rank.cast("int").alias("rank")))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with a missing value: n_missing, pct_missing (1 decimal, halves to even), rank.

    The filter comes before the rounding, so a rarely missing column stays
    listed with 0.0. Ties in n_missing rank by table position.
    """
    return _report_from_counts(missing_counts(df))


def missing_summary(df: DataFrame) -> DataFrame:
    """One row: n_columns and how many columns have at least one missing value."""
    counts = missing_counts(df)
    return counts.agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count(F.when(F.col("n_missing") > 0, 1)).cast("int").alias("n_columns_missing"))


def profile_report(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Types, shape, class balance and missing values in one long report.

    Rows: (section, item, n, pct, detail). One scan counts rows and missing
    values per label; those few rows are turned into items and summed.
    """
    by_label = df.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), *_missing_aggs(df.schema))

    def entry(section: str, item: Column, n: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), n.cast("bigint").alias("n"), F.col("n").alias("rows"))

    entries = [entry("shape", F.lit("rows"), F.col("n")), entry("class", F.col("label"), F.col("n")),
               *[entry("missing", F.lit(f.name), F.col(f"m{i}")) for i, f in enumerate(df.schema.fields)]]
    none = spark.createDataFrame([("shape", "rows", 0, 0)], "section string, item string, n bigint, rows bigint")  # for a table without rows
    sums = (by_label.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("item IS NOT NULL").union(none)
            .groupBy("section", "item").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
            .where("section <> 'missing' OR n > 0"))
    pct = F.when(F.col("section") == "missing", round_half_even(safe_ratio(F.col("n") * F.lit(100), F.col("rows")), 1))
    counted = sums.select("section", "item", "n", pct.alias("pct"), F.lit(None).cast("string").alias("detail"))
    fixed = [("type", f.name, i + 1, None, spark_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    fixed.append(("shape", "columns", len(df.columns), None, None))
    return spark.createDataFrame(fixed, counted.schema).unionByName(counted)


def category_cardinality(df: DataFrame, columns: list[str] | None = None,
                         bins: int = TREE_BINS) -> DataFrame:
    """Exact distinct non-null values per categorical column and whether they exceed ``bins``."""
    columns = columns or categorical_columns(df.schema)
    wide = df.agg(*[F.countDistinct(F.col(f"`{c}`")).alias(f"d{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("n_distinct"))
               for i, c in enumerate(columns)]
    return (wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .withColumn("over_32", F.col("n_distinct") > F.lit(bins)))


def approx_category_cardinality(df: DataFrame, columns: list[str] | None = None,
                                rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per categorical column.

    The columns are unpivoted to (column_name, value) pairs and each column
    group keeps one fixed-size sketch, so the cost does not grow with the
    number of distinct values and the aggregation buffer stays small. ``rsd``
    is the relative standard error; 0.02 keeps estimates well inside 10% of
    the exact count.
    """
    columns = columns or categorical_columns(df.schema)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]))
        .alias("p")).select("p.*")
    est = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct_estimate"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct_estimate", F.lit(0.0)).alias("n_distinct_estimate"))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows; with an order, a distributed top-k (each task keeps only n rows)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
