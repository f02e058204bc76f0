"""Scores turned into probabilities that agree with what happened.

For each group the curve is the rising step function of the score closest to the known 0/1 outcomes.
Neighbouring scores whose means fall are pooled until none do, first within ranges of scores and then
across them. Pooled ranges are few: every further step needs a mean of its own, and means of n outcomes
that all differ are at most about n^(2/3).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.operators import evaluation as ev


def pool(steps: Iterable[tuple]) -> list[tuple]:
    """Neighbours of (start, positives, rows), ascending, pooled until the share of positives rises strictly."""
    done: list[tuple] = []
    for start, pos, n in steps:
        while done and done[-1][1] * n >= pos * done[-1][2]:
            before = done.pop()
            start, pos, n = before[0], before[1] + pos, before[2] + n
        done.append((start, pos, n))
    return done


def calibration_steps(counts: DataFrame) -> DataFrame:
    """(g, step, s, value) from (g, s, pos, neg) counts: each group's curve has ``value`` from score ``s`` on.

    Steps are numbered from 1 in each group. Groups without known outcomes have none.
    """
    known = counts.select("g", "s", "pos", (F.col("pos") + F.col("neg")).alias("n")).where("n > 0")

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, done = None, []
        for batch in batches:
            of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*[(group, *r) for r in rows]), batch.schema.types)], schema=batch.schema)
            for g, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
                if g != group and done:
                    yield of(done)
                    done = []
                group, done = g, pool([*done, *(r[1:] for r in rows)])
        if done:
            yield of(done)

    ranges = known.repartitionByRange("g", "s").sortWithinPartitions("g", "s").mapInArrow(pooled, known.schema)
    joined = ranges.repartition("g").sortWithinPartitions("g", "s").mapInArrow(pooled, known.schema)
    return joined.select("g", F.row_number().over(Window.partitionBy("g").orderBy("s")).alias("step"), "s", (F.col("pos") / F.col("n")).alias("value"))


def calibrate(rows: DataFrame, group: str, label: str = "label", score: str = "score", output: str = "probability") -> DataFrame:
    """``rows`` with the calibrated probability of each score; null in groups without known outcomes.

    Outcomes are known where ``label`` is 0 or 1. Between known scores the curve keeps the value of the next
    lower one, and below all of them that of the lowest. Scores must be present.
    """
    counts = workspace.cut_lineage(ev.label_counts(rows, group, label, score))
    steps = workspace.cut_lineage(calibration_steps(counts))
    # The steps that begin at or below a score are counted like rows below it.
    begins = counts.join(steps.select("g", "s", "step"), ["g", "s"], "left").select(
        "g", "s", F.when(F.col("step").isNotNull(), 1).otherwise(0).cast("long").alias("pos"), F.lit(0).cast("long").alias("neg"))
    at = ev.points_from_counts(begins, "g", "s").select("g", "s", F.greatest(F.lit(1), F.col("pos_below") + F.col("pos")).cast("int").alias("step"))
    curve = at.join(steps.select("g", "step", "value"), ["g", "step"], "left").select(F.col("g").alias(group), F.col("s").alias(score), F.col("value").alias(output))
    return rows.join(curve, [group, score], "left")
