"""Train/test assignment: a stable keyed split, one exact within each class, and Spark's seeded random split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import md5_bucket, split_of_bucket


def keyed_split(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Append ``bucket`` and ``split`` ('train'/'test') computed from the key alone.

    A narrow projection: no shuffle, and the assignment survives
    repartitioning, reordering and reruns.
    """
    bucket = md5_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", split_of_bucket(F.col("bucket"), train_fraction))


def random_side(train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' or 'test' at random for each row; membership depends on partitioning."""
    return F.when(F.rand(seed) < train_fraction, "train").otherwise("test")


def stratified_split(df: DataFrame, key: str, label: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Append ``split``: of each class, exactly the rounded share ``train_fraction`` is 'train'.

    A class is ordered by the MD5 digest of its keys, and the first rows are taken. Rows are counted by the
    digest's first 16 bits; those counts settle every row but the ones that share them with the last row
    taken, and only these, a 65,536th of the class, are put in order. Keys are distinct; null labels are a
    class of their own.
    """
    rows = df.withColumn("_digest", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))).withColumn(
        "_part", F.substring("_digest", 1, 4))
    parts = rows.groupBy(F.col(label).alias("_class"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_class")
    wanted = F.floor(F.sum("_n").over(whole) * F.lit(train_fraction) + 0.5)
    parts = parts.withColumn("_left", wanted - F.sum("_n").over(whole.orderBy("_of")) + F.col("_n"))  # still wanted when the part begins
    rows = rows.join(parts, F.col(label).eqNullSafe(F.col("_class")) & (F.col("_part") == F.col("_of")))
    last = (F.col("_left") > 0) & (F.col("_left") < F.col("_n"))
    place = F.row_number().over(Window.partitionBy("_class", "_part").orderBy("_digest"))
    settled = rows.where(~last).withColumn("_place", F.lit(1))
    ordered = rows.where(last).withColumn("_place", place)
    return settled.unionByName(ordered).withColumn(
        "split", F.when(F.col("_place") <= F.col("_left"), "train").otherwise("test")).select(*df.columns, "split")
