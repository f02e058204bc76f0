"""What each feature adds to the score of a tree model: Shapley values from the saved trees.

A set of known features is worth the score to expect when only they are known: where a tree splits on
another feature, both ways count, by the share of training rows that went there. A feature's contribution
is its mean effect on that worth over all orders in which features may become known.

The worth of a set is a sum over leaves, and for one leaf a product over the few features on its path: a
known feature gives 1 or 0, as the row fits the path or not, an unknown one the share of training rows.
So contributions add up leaf by leaf, for many rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Leaf:
    """What a leaf adds to the score, and per feature on its path the range it takes and the share of rows that went so."""

    value: float
    path: dict[int, tuple[float, float, float]] = field(default_factory=dict)

    @property
    def share(self) -> float:
        return float(np.prod([share for *_, share in self.path.values()]))


def read_leaves(spark: SparkSession, model_path: str, weights: list[float]) -> list[Leaf]:
    """The leaves of all trees of a saved ensemble whose features are numbers."""
    node = lambda c: F.col(f"nodeData.{c}").alias(c)
    rows = spark.read.parquet(f"{model_path}/data").select(
        "treeID", node("id"), node("prediction"), node("rawCount"), node("leftChild"), node("rightChild"),
        F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold")).collect()
    nodes, leaves = {(r.treeID, r.id): r for r in rows}, []

    def walk(at, path: dict[int, tuple[float, float, float]]) -> None:
        if at.leftChild < 0:
            leaves.append(Leaf(weights[at.treeID] * at.prediction, path))
            return
        low, high, share = path.get(at.feature, (-np.inf, np.inf, 1.0))
        for child, ends in ((at.leftChild, (low, min(high, at.threshold))), (at.rightChild, (max(low, at.threshold), high))):
            then = nodes[at.treeID, child]
            walk(then, path | {at.feature: (*ends, share * then.rawCount / at.rawCount)})

    for tree in range(len(weights)):
        walk(nodes[tree, 0], {})
    return leaves


def contributions(rows: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """The Shapley value of every feature for every row."""
    out = np.zeros(rows.shape)
    for leaf in leaves:
        features, n = list(leaf.path), len(leaf.path)
        fits = [(rows[:, f] > low) & (rows[:, f] <= high) for f, (low, high, _) in leaf.path.items()]
        shares = [share for *_, share in leaf.path.values()]
        for i, feature in enumerate(features):
            # known[k]: the leaf's worth summed over all sets of k other features.
            known = [np.ones(len(rows))]
            for j in range(n):
                if j != i:
                    known = [shares[j] * a + fits[j] * b for a, b in zip([*known, 0.0], [0.0, *known])]
            mean = sum(worth / comb(n - 1, k) for k, worth in enumerate(known)) / n
            out[:, feature] += leaf.value * (fits[i] - shares[i]) * mean
    return out


def explain(df: DataFrame, leaves: list[Leaf], vector: str, output: str = "contributions") -> DataFrame:
    """``df`` with the contributions of each position of an array column, and ``base``, the score to expect of any row."""
    @F.arrow_udf("array<double>")
    def explained(vectors: pa.Array) -> pa.Array:
        def parts() -> Iterator[pa.Array]:
            for at in range(0, len(vectors), 4096):
                part = vectors.slice(at, 4096)
                found = contributions(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1), leaves)
                yield pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * found.shape[1], found.ravel())
        return pa.concat_arrays(list(parts())) if len(vectors) else pa.array([], pa.list_(pa.float64()))
    base = sum(leaf.value * leaf.share for leaf in leaves)
    return df.withColumn("base", F.lit(float(base))).withColumn(output, explained(F.col(vector)))
