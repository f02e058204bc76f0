"""Stable key hashing for train/test assignment.

A subscriber's side of the split depends only on its key: the first 8 hex digits
of MD5('<seed>:<key>') read as an unsigned integer, modulo 10000, compared with
the training share. It survives repartitioning, reordering and reruns, and all
records of one customer land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def md5_bucket(key: Column | str, seed: int = 42) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def split_of_bucket(bucket: Column, train_fraction: float = 0.7) -> Column:
    cut = int(round(train_fraction * BUCKETS))
    return F.when(bucket < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
