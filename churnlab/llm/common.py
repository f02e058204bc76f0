"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import churnlab
from churnlab import workspace
from churnlab.sources.tables import read_named

#: A run of the characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "documents")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps never recompute it."""
    spark = df.sparkSession
    path = workspace.fresh_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Gives this package to the workers, once per application, for functions that run there."""
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        root = Path(churnlab.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="churnlab-code-")) / "churnlab.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(root.rglob("*.py")):
                out.write(file, file.relative_to(root.parent))
        sc.addPyFile(str(archive))
        _SHIPPED.add(sc.applicationId)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function of this package."""
    ship_code(df.sparkSession)
    return df.mapInArrow(function, schema)
