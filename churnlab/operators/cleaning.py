"""Cleaning: drop incomplete rows, remove repeats, keep the latest record, impute.

All of these are row filters or keyed aggregations. Keys used here (customer,
full row) are fine-grained, so no single group is large even when one account
or one month holds a big share of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions import is_usable_value
from churnlab.schema import ID_COLUMNS, LABEL, feature_columns, is_float


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows without null (or NaN, in floating columns) in any of ``subset`` (default: all).

    Empty strings, the text 'NaN' and infinity are kept. Repeated rows stay.
    """
    return df.dropna(how="any", subset=subset)


def all_usable(fields: list[T.StructField], finite: bool) -> Column:
    """True when every listed column holds a present (and, if asked, finite) value."""
    if not fields:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [is_usable_value(f, finite) for f in fields])


def finite_features(df: DataFrame, label: str = LABEL,
                    exclude: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Rows whose feature columns are all finite (for use after ``drop_missing``)."""
    numeric, _ = feature_columns(df.schema, label, exclude)
    fields = [df.schema[c] for c in numeric if is_float(df.schema[c])]
    return df.where(all_usable(fields, finite=True))


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null and NaN equals NaN, strings compare exactly."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """Per ``key`` (a column or a list of columns), the row with the greatest ``version``.

    Rows equal in key and version are copies, so which copy wins does not
    matter. Filtering ``row_number() == 1`` lets Spark plan a partial group
    limit before the shuffle: each task forwards only its latest row per key,
    and the keys are fine-grained, so no task holds a large group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(F.col(f"`{version}`").desc())
    return (df.withColumn("_latest_rank", F.row_number().over(order))
            .where(F.col("_latest_rank") == 1).drop("_latest_rank"))


def is_usable_row(schema: T.StructType, label: str = LABEL, exclude: tuple[str, ...] = ID_COLUMNS) -> Column:
    """True when the label and every feature column are present, non-NaN and finite; never null."""
    numeric, cats = feature_columns(schema, label, exclude)
    return all_usable([schema[c] for c in [label] + numeric + cats], finite=True)


def usable_rows(df: DataFrame, label: str = LABEL,
                exclude: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Rows whose label and every feature column are present, non-NaN and finite."""
    return df.where(is_usable_row(df.schema, label, exclude))


def latest_usable(df: DataFrame, key: str, version: str, label: str = LABEL,
                  exclude: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """The latest row of each ``key`` whose latest row is usable.

    An unusable row can only outdate others, so no more than its key and version is shuffled and sorted.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in (key, version)])
    rows = df.select(F.col(f"`{key}`"), F.col(f"`{version}`"), F.when(is_usable_row(df.schema, label, exclude), others).alias("_others"))
    latest = latest_per_key(rows, key, version).where(F.col("_others").isNotNull())
    return latest.select(key, version, "_others.*").select(*[F.col(f"`{c}`") for c in df.columns])


def standardize_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each code trimmed of spaces, in upper case and composed (Unicode form C)."""
    def compose(texts):
        import unicodedata

        import pyarrow as pa
        coded = texts.dictionary_encode()  # a batch repeats few codes
        forms = [unicodedata.normalize("NFC", v) for v in coded.dictionary.to_pylist()]
        return pa.array(forms, pa.string()).take(coded.indices)
    composed = F.arrow_udf(compose, "string")
    return df.withColumns({c: composed(F.upper(F.btrim(F.col(f"`{c}`")))) for c in columns})


def unpivoted(df: DataFrame, measures: list[str], *keep: str) -> DataFrame:
    """(*keep, column_name, value) for every measure."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in measures]))
    return df.select(*keep, pairs.alias("p")).select(*keep, "p.*")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of the listed string columns.

    The table is unpivoted to (column, value) pairs and counted with a partial
    aggregation, so a value shared by most rows costs one row per task in the
    shuffle, not one per record.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p")).select("p.*")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mode): most frequent non-null value, ties to the smallest code point."""
    best = F.min(F.struct((-F.col("n")).alias("n"), "value"))
    return value_counts(df, columns).groupBy("column_name").agg(best.alias("best")).select("column_name", F.col("best.value").alias("mode"))


def impute(df: DataFrame, label: str = LABEL,
           exclude: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Fill missing measures with the column mean and missing categories with the mode.

    Means are over finite values of all rows (repeats counted); integer columns
    take the mean rounded to the nearest integer. Identifiers, dates,
    timestamps and the label stay as they are. A column with no usable value
    stays null. The statistics are one row per column, computed in one pass
    (means) and one grouped count (modes).
    """
    numeric, cats = feature_columns(df.schema, label, exclude)
    schema = df.schema
    mean_row = df.agg(*[
        F.avg(F.when(is_usable_value(schema[c], finite=True), F.col(f"`{c}`"))).alias(c)
        for c in numeric]).first()
    modes = {r["column_name"]: r["mode"] for r in column_modes(df, cats).collect()} if cats else {}
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in numeric:
            mean = mean_row[f.name]
            if mean is None:
                out.append(c)
            elif is_float(f):
                out.append(F.when(c.isNull() | F.isnan(c), F.lit(float(mean)))
                           .otherwise(c).cast(f.dataType).alias(f.name))
            else:
                out.append(F.coalesce(c, F.lit(int(round(mean))).cast(f.dataType)).alias(f.name))
        elif f.name in cats and modes.get(f.name) is not None:
            out.append(F.coalesce(c, F.lit(modes[f.name])).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
