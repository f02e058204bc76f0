"""Numeric measures cut into the few ranges that best tell two classes apart.

Values are counted between the twentieths of each measure, and the best ranges are joined from those
parts. A range's weight of evidence is the logarithm of its share of the one class over that of the other.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.operators import evaluation as ev

PARTS = 20


def evidence(pos: int, neg: int, all_pos: int, all_neg: int) -> tuple[float | None, float]:
    """Weight of evidence of a bin, and what it adds to the information value."""
    if not pos or not neg:
        return None, 0.0
    p, q = pos / all_pos, neg / all_neg
    return math.log(p / q), (p - q) * math.log(p / q)


def best_ranges(parts: list[tuple[int, int]], all_pos: int, all_neg: int, most: int) -> list[int]:
    """Ends of the ranges of neighbouring (pos, neg) parts with the greatest information value, at most ``most``.

    Each range holds both classes; where that can't be, all parts are one range. The best ranges up to a
    part are a last range and the best ones before it.
    """
    pos, neg = [0], [0]
    for p, q in parts:
        pos.append(pos[-1] + p)
        neg.append(neg[-1] + q)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    found: tuple[float, list[int]] | None = None
    for _ in range(most):
        longer = {}
        for end in range(1, len(parts) + 1):
            options = [(value + evidence(pos[end] - pos[begin], neg[end] - neg[begin], all_pos, all_neg)[1], [*ends, end])
                       for begin, (value, ends) in best.items() if begin < end and pos[end] > pos[begin] and neg[end] > neg[begin]]
            if options:
                longer[end] = max(options)
        best = longer
        if len(parts) in best and (found is None or best[len(parts)][0] > found[0]):
            found = best[len(parts)]
    return found[1] if found else [len(parts)]


def bin_measures(values: DataFrame, label: str, most: int = 5) -> DataFrame:
    """(column_name, bin, upper, n, n_churned, woe, iv) from (column_name, value, label) rows.

    Null and NaN form bin 0. The other values are cut into at most ``most`` ranges, numbered from 1, each up
    to and with its ``upper`` value; the last has none. ``iv`` is the measure's information value.
    """
    whole = F.when(~F.isnan("value"), F.col("value"))
    counts = workspace.cut_lineage(ev.label_counts(values.select("column_name", whole.alias("value"), label), "column_name", label, "value"))
    points = workspace.cut_lineage(ev.points_from_counts(counts.where("s IS NOT NULL"), "column_name", "value"))
    upto, total = F.col("pos_below") + F.col("neg_below") + F.col("pos") + F.col("neg"), F.col("n_pos") + F.col("n_neg")
    cuts = points.groupBy("column_name").agg(F.array_distinct(F.array(*[
        F.min(F.when(PARTS * upto >= k * total, F.col("value"))) for k in range(1, PARTS)])).alias("cuts"))
    part = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    parts = points.join(F.broadcast(cuts), "column_name").groupBy("column_name", part.alias("part")).agg(  # 19 numbers a measure
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("value").alias("upper"))
    missing = counts.where("s IS NULL").select(F.col("g").alias("column_name"), F.lit(-1).alias("part"), "pos", "neg", F.lit(None).cast("double").alias("upper"))

    def ranges(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("part")
        all_pos, all_neg = int(own.pos.sum()), int(own.neg.sum())
        rest = own[own.part >= 0]
        bins = [(0, None, int(r.pos), int(r.neg)) for r in own[own.part < 0].itertuples()]
        begin = 0
        ends = best_ranges([(int(p), int(q)) for p, q in zip(rest.pos, rest.neg)], all_pos, all_neg, most) if len(rest) else []
        for k, end in enumerate(ends, 1):
            inside = rest.iloc[begin:end]
            bins.append((k, None if end == len(rest) else float(inside.upper.iloc[-1]), int(inside.pos.sum()), int(inside.neg.sum())))
            begin = end
        weights = [evidence(pos, neg, all_pos, all_neg) for *_, pos, neg in bins]
        iv = sum(value for _, value in weights)
        rows = [(own.column_name.iloc[0], k, upper, pos + neg, pos, woe, iv) for (k, upper, pos, neg), (woe, _) in zip(bins, weights)]
        return pd.DataFrame(rows, columns=["column_name", "bin", "upper", "n", "n_churned", "woe", "iv"]).astype({"upper": object, "woe": object})

    return parts.unionByName(missing).groupBy("column_name").applyInPandas(
        ranges, "column_name string, bin int, upper double, n bigint, n_churned bigint, woe double, iv double")
