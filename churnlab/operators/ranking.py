"""Ranks over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab import workspace


def ranked(df: DataFrame, into: str, *order: Column | str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1.

    The table is sorted over all tasks and written once. A row's place is its place in its own part of that
    order plus the sizes of the parts before, so no task ranks the whole table.
    """
    placed = workspace.cut_lineage(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy("_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")  # a row per task
    shifts = parts.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    return placed.join(shifts, "_part").withColumn(into, F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift")
