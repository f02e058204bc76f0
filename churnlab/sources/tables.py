"""Parquet files, session views, SQL, and persistent Parquet catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder as a DataFrame (pushdown and pruning stay on)."""
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """A pattern that matches exactly this table.

    A file stream lists folders and patterns, not single files; one letter in brackets makes the
    table's own name a pattern that no neighbour matches.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def register_view(df: DataFrame, name: str) -> None:
    """Name ``df`` for SQL in this session, replacing a view of that name."""
    df.createOrReplaceTempView(name)


def query(spark: SparkSession, text: str) -> DataFrame:
    return spark.sql(text)


def save_table(df: DataFrame, name: str, path: str | None = None,
               mode: str = "errorifexists") -> None:
    """Save ``df`` as a Parquet catalog table.

    The default mode refuses an existing name and leaves that table as it is.
    Spark commits file output through a staging folder, so a job that stops
    midway leaves no partial table under the name; a rerun writes it whole.
    """
    writer = df.write.format("parquet").mode(mode)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def bucketed_table(df: DataFrame, name: str, key: str, order: str, buckets: int, path: str, write: bool) -> DataFrame:
    """The Parquet catalog table ``name`` at ``path``, in ``buckets`` files by ``key``, each sorted by ``key`` and ``order``.

    With ``write``, it gets the rows of ``df``; without, the files are there and only this session's catalog has to
    know them. Grouping, ranking or joining the table by ``key`` needs no shuffle. A key's rows are in one file, so
    no key should have more than a small part of the rows.
    """
    spark, columns = df.sparkSession, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`, `{order}`) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    if write:
        df.repartition(buckets, key).write.insertInto(name, overwrite=True)
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
