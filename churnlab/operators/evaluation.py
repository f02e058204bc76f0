"""Evaluation of scored rows: exact ROC AUC, ROC curves, accuracy, confusion counts.

Scored rows carry a group (a model run, a model kind), a 0/1 label, a score and
a predicted class. Everything is grouped, so one job evaluates every group.

Exact AUC needs, for each distinct score, how many negatives score lower. A
window over a whole group would sort that group in a single task, and one run
may hold a large share of all rows. Instead the distinct scores of each group
are cut into ranges at approximate quantiles; prefix sums are taken over the
ranges (a few hundred rows per group) and, separately, inside each range
(a bounded slice of the group). Adding the two gives exact counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import safe_ratio

# Distinct scores one quantile range should hold at most; the number of ranges per
# group grows with the largest group.
POINTS_PER_RANGE = 200_000
# Sums of pair counts exceed 64 bits once a class has a few billion rows.
EXACT = "decimal(38,0)"


def summarize(df: DataFrame, group: str, label: str = "label", score: str = "score",
              prediction: str | None = "prediction", materialize: bool = True) -> DataFrame:
    """(g, s, l, p, n): scored rows counted per group, rankable score, label and prediction.

    ``s`` is the score when the row can be ranked (label and score present,
    score not NaN) and null otherwise. Every metric below derives from this
    one aggregation, so the scored rows are read and shuffled once; the
    summary (at most one row per group, distinct score and label/prediction
    pair) is written to the checkpoint folder and reused.
    """
    usable = F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(F.col(score))
    pred = F.col(prediction).cast("int") if prediction else F.lit(None).cast("int")
    out = (df.groupBy(F.col(group).alias("g"), F.when(usable, F.col(score)).alias("s"),
                      F.col(label).cast("int").alias("l"), pred.alias("p"))
           .agg(F.count(F.lit(1)).alias("n")))
    if materialize:
        from churnlab.workspace import cut_lineage
        out = cut_lineage(out)
    return out


def summary_points(summary: DataFrame) -> DataFrame:
    """(g, s, pos, neg) of rankable rows from a summary."""
    return (summary.where(F.col("s").isNotNull()).groupBy("g", "s")
            .agg(F.sum(F.when(F.col("l") == 1, F.col("n")).otherwise(0)).alias("pos"),
                 F.sum(F.when(F.col("l") == 0, F.col("n")).otherwise(0)).alias("neg")))


def auc_from_summary(summary: DataFrame, group: str) -> DataFrame:
    groups = summary.select(F.col("g").alias(group)).distinct()
    return auc_from_counts(summary_points(summary), groups, group)


def accuracy_from_summary(summary: DataFrame, group: str) -> DataFrame:
    rows = summary.where(F.col("l").isNotNull())
    agg = rows.groupBy(F.col("g").alias(group)).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("p") == F.col("l"), F.col("n")).otherwise(0)).alias("c"))
    return agg.select(group, "n", safe_ratio(F.col("c"), F.col("n")).alias("accuracy"))


def binary_counts_from_summary(summary: DataFrame, group: str) -> DataFrame:
    rows = summary.where(F.col("l").isNotNull())

    def cell(lab: int, pred: int):
        return F.sum(F.when((F.col("l") == lab) & (F.col("p") == pred), F.col("n")).otherwise(0))

    return rows.groupBy(F.col("g").alias(group)).agg(
        F.sum("n").alias("n"), cell(0, 0).alias("tn"), cell(0, 1).alias("fp"),
        cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def _bucket_of(bounds: Column, score: Column, length: int) -> Column:
    """Number of bounds strictly below ``score`` by binary search over a sorted array."""
    steps = max(1, length.bit_length())
    init = F.struct(F.lit(0).alias("lo"), F.lit(length).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(bounds, mid + 1) < score
        moved = F.when(go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))) \
                 .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
        return F.when(acc["lo"] < acc["hi"], moved).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def in_ranges(df: DataFrame, column: str, into: str) -> DataFrame:
    """``df`` with the number of a range of ``column``, ascending, about POINTS_PER_RANGE rows each."""
    ranges = 2 + df.count() // POINTS_PER_RANGE
    bounds = df.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    place = _bucket_of(F.array(*map(F.lit, bounds)), F.col(column), len(bounds)) if bounds else F.lit(0)
    return df.withColumn(into, place)


def range_count(pts: DataFrame) -> int:
    """Quantile ranges needed so that no range of the largest group exceeds POINTS_PER_RANGE."""
    largest = pts.groupBy("g").count().agg(F.max("count")).first()[0] or 0
    return 16 + largest // POINTS_PER_RANGE


def score_points(df: DataFrame, group: str, label: str = "label", score: str = "score",
                 ranges: int | None = None) -> DataFrame:
    """One row per (group, distinct score) with counts below it.

    Columns: group, score, pos, neg (rows at this score by label), pos_below,
    neg_below (rows of the group scoring strictly lower), n_below (distinct
    scores strictly lower), and the group totals n_pos, n_neg, n_points.
    Input rows must already be deduplicated and cleaned.
    """
    pts = label_counts(df, group, label, score)
    return points_from_counts(pts, group, score, ranges)


def label_counts(df: DataFrame, group: str, label: str = "label", score: str = "score") -> DataFrame:
    """(g, s, pos, neg): rows per group and distinct score, by label."""
    return (df.groupBy(F.col(group).alias("g"), F.col(score).alias("s"))
            .agg(F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
                 F.count(F.when(F.col(label) == 0, 1)).alias("neg")))


def points_from_counts(pts: DataFrame, group: str = "g", score: str = "score",
                       ranges: int | None = None) -> DataFrame:
    """``score_points`` from pre-aggregated (g, s, pos, neg) rows, one per group and score."""
    ranges = ranges or range_count(pts)
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = pts.groupBy("g").agg(
        F.percentile_approx("s", fractions, 10 * ranges).alias("bounds"))
    # ``bounds`` has one row per group; the join is planned at run time by AQE,
    # which broadcasts it only when its measured size is under the threshold.
    pts = pts.join(bounds, "g").withColumn(
        "r", _bucket_of(F.col("bounds"), F.col("s"), ranges - 1)).drop("bounds")
    per_range = pts.groupBy("g", "r").agg(
        F.sum("pos").alias("r_pos"), F.sum("neg").alias("r_neg"), F.count(F.lit(1)).alias("r_pts"))
    before = Window.partitionBy("g").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("g")
    per_range = per_range.select(
        "g", "r",
        F.coalesce(F.sum("r_pos").over(before), F.lit(0)).alias("pos_before"),
        F.coalesce(F.sum("r_neg").over(before), F.lit(0)).alias("neg_before"),
        F.coalesce(F.sum("r_pts").over(before), F.lit(0)).alias("pts_before"),
        F.sum("r_pos").over(whole).alias("n_pos"),
        F.sum("r_neg").over(whole).alias("n_neg"),
        F.sum("r_pts").over(whole).alias("n_points"))
    inside = Window.partitionBy("g", "r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    pts = pts.select(
        "g", "r", "s", "pos", "neg",
        F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("pos_in"),
        F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("neg_in"),
        F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0)).alias("pts_in"))
    return (pts.join(per_range, ["g", "r"])
            .select(F.col("g").alias(group), F.col("s").alias(score), "pos", "neg",
                    (F.col("pos_before") + F.col("pos_in")).alias("pos_below"),
                    (F.col("neg_before") + F.col("neg_in")).alias("neg_below"),
                    (F.col("pts_before") + F.col("pts_in")).alias("n_below"),
                    "n_pos", "n_neg", "n_points"))


def roc_auc(df: DataFrame, group: str, label: str = "label", score: str = "score") -> DataFrame:
    """(group, n_pos, n_neg, auc): chance a positive outscores a negative, ties half.

    AUC = sum over positives of (negatives below + half the tied negatives)
    / (n_pos * n_neg). The numerator is summed as an exact integer (twice the
    Mann-Whitney U) and divided once, so the value is exact and reproducible.
    Null when either class is absent.
    """
    return auc_from_summary(summarize(df, group, label, score, None), group)


def auc_from_counts(counts: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """(group, n_pos, n_neg, auc) from (g, s, pos, neg) counts; ``groups`` lists every group to report."""
    pts = points_from_counts(counts, group)
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    twice_u = F.sum((wide("pos") * (wide("neg_below") + wide("neg_below") + wide("neg")).cast("decimal(19,0)")).cast(EXACT))
    agg = pts.groupBy(group).agg(F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
                                 twice_u.alias("twice_u"))
    return (groups.join(agg, group, "left")
            .select(group,
                    F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                    F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("twice_u").cast("double")
                           / (wide("n_pos") * wide("n_neg") * 2).cast("double")).alias("auc")))


def evaluate_categories(df: DataFrame, group: str, categories: list[str]) -> DataFrame:
    """(group, column_name, value, n_pos, n_neg, auc, fn, fp) for every value of the columns ``categories``.

    ``df`` has also a 0/1 ``label``, a ``score`` that is neither null nor NaN, and a 0/1 ``prediction``. Rows are sorted once by
    group and score, not once for each column. Each stretch of the sorted rows is counted by category, and the
    stretches of a category are then put together: a few rows each, however many were scored. A score that
    several stretches have is a stretch of its own.
    """
    names = list(categories)

    def count(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext
        at, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if not batch.num_rows:
                continue
            run = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()  # rows without a group are one too
            score, label, predicted = (batch.column(i).to_numpy() for i in range(1, 4))
            new = np.append(True, (run[1:] != run[:-1]) | (score[1:] != score[:-1]))
            tie = np.cumsum(new) - 1
            # The first and the last score may go on in the batches around this one.
            piece = at + (last != (run[0], score[0])) + (tie > 0) + ((tie == tie[-1]) & (tie > 0))
            edge = (tie == 0) | (tie == tie[-1])
            at, last = int(piece[-1]), (run[-1], score[-1])
            runs, run_code = np.unique(run, return_inverse=True)
            for k, name in enumerate(names):
                coded = batch.column(4 + k).dictionary_encode()
                here = np.flatnonzero(coded.indices.is_valid().to_numpy(zero_copy_only=False))
                if not len(here):
                    continue
                code = coded.indices.fill_null(0).to_numpy()[here].astype(np.int64)
                part = (code * len(runs) + run_code[here]) * 3 + piece[here] - piece[0]
                order = np.argsort(part, kind="stable")
                here, part = here[order], part[order]
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                same = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (tie[here][1:] != tie[here][:-1])))  # rows with one score
                pos, neg = (label[here] == 1).astype(np.int64), (label[here] == 0).astype(np.int64)
                pos_at, neg_at = np.add.reduceat(pos, same), np.add.reduceat(neg, same)
                n_neg, owner = np.add.reduceat(neg, first), np.searchsorted(first, same, "right") - 1
                below = np.cumsum(neg_at) - neg_at - (np.cumsum(n_neg) - n_neg)[owner]
                twice_u = np.zeros(len(first), np.int64)
                np.add.at(twice_u, owner, pos_at * (2 * below + neg_at))
                ours = here[first]
                total = lambda x: np.add.reduceat(x.astype(np.int64), first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ours)), pa.array([name] * len(ours)), coded.dictionary.take(pa.array(part[first] // 3 // len(runs))), pa.array(piece[ours]),
                     pa.array(edge[ours]), pa.array(total(pos)), pa.array(n_neg), pa.array(twice_u),
                     pa.array(total((pos == 1) & (predicted[here] == 0))), pa.array(total((neg == 1) & (predicted[here] == 1)))],
                    names=["g", "column_name", "value", "piece", "edge", "pos", "neg", "u", "fn", "fp"])

    from churnlab.workspace import cut_lineage
    rows = cut_lineage(df.select(F.col(group).cast("bigint").alias("g"), (F.col("score") + 0.0).alias("score"), F.col("label").cast("int").alias("label"),
                                 F.col("prediction").cast("int").alias("prediction"), *[F.col(f"`{c}`") for c in names]))
    counts = rows.repartitionByRange("g", "score").sortWithinPartitions("g", "score").mapInArrow(
        count, "g bigint, column_name string, value string, piece bigint, edge boolean, pos bigint, neg bigint, u bigint, fn bigint, fp bigint")
    whole = ["g", "column_name", "value"]
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    pieces = counts.groupBy(*whole, "piece").agg(F.first("edge").alias("edge"), *[F.sum(c).alias(c) for c in ("pos", "neg", "fn", "fp")], F.sum(wide("u")).alias("u"))
    before = F.sum("neg").over(Window.partitionBy(*whole).orderBy("piece")) - F.col("neg")
    inside = F.when(F.col("edge"), (wide("pos") * wide("neg")).cast(EXACT)).otherwise(F.col("u").cast(EXACT))
    twice_u = inside + (wide("pos") * (before * 2).cast("decimal(19,0)")).cast(EXACT)
    agg = pieces.withColumn("twice_u", twice_u).groupBy(*whole).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("fn").alias("fn"), F.sum("fp").alias("fp"), F.sum("twice_u").cast(EXACT).alias("twice_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("twice_u").cast("double") / (wide("n_pos") * wide("n_neg") * 2).cast("double"))
    return agg.select(F.col("g").alias(group), "column_name", "value", "n_pos", "n_neg", auc.alias("auc"), "fn", "fp")


def roc_curve(df: DataFrame, group: str, label: str = "label", score: str = "score") -> DataFrame:
    """(group, threshold, tpr, fpr) at every distinct score, for groups with both classes."""
    pts = points_from_counts(summary_points(summarize(df, group, label, score, None)), group, score)
    return (pts.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
            .select(group, F.col(score).alias("threshold"),
                    safe_ratio(F.col("n_pos") - F.col("pos_below"), F.col("n_pos")).alias("tpr"),
                    safe_ratio(F.col("n_neg") - F.col("neg_below"), F.col("n_neg")).alias("fpr")))


def binned_roc_auc(df: DataFrame, group: str, label: str = "label", score: str = "score",
                   num_bins: int = 1000) -> DataFrame:
    """(group, auc) from a curve thinned to at most ``num_bins`` thresholds.

    Distinct scores, highest first, are cut into consecutive chunks of equal
    size; each chunk becomes one curve point at its lowest score, and the area
    is the trapezoid sum over those points, as MLlib's evaluator does with
    ``numBins``. Only groups with both classes are reported.
    """
    pts = points_from_counts(summary_points(summarize(df, group, label, score, None)), group, score)
    pts = pts.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    size = F.ceil(F.col("n_points") / F.lit(num_bins))
    rank_desc = F.col("n_points") - F.col("n_below") - 1
    chunks = (pts.withColumn("chunk", F.floor(rank_desc / size))
              .groupBy(group, "chunk")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                   F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg")))
    # At most num_bins rows per group reach this window.
    w = Window.partitionBy(group).orderBy("chunk")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.select(
        group, "chunk",
        (F.sum("pos").over(upto) / F.col("n_pos")).alias("tpr"),
        (F.sum("neg").over(upto) / F.col("n_neg")).alias("fpr"))
    chunks = chunks.select(
        group, "tpr", "fpr",
        F.coalesce(F.lag("tpr").over(w), F.lit(0.0)).alias("tpr0"),
        F.coalesce(F.lag("fpr").over(w), F.lit(0.0)).alias("fpr0"))
    area = (F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2
    return chunks.groupBy(group).agg(F.sum(area).alias("auc"))


def accuracy(df: DataFrame, group: str, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """(group, n, accuracy) over rows with a label."""
    rows = df.where(F.col(label).isNotNull())
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(prediction) == F.col(label).cast("double"), 1)).alias("correct"))
    return agg.select(group, "n", safe_ratio(F.col("correct"), F.col("n")).alias("accuracy"))


def confusion_matrix(df: DataFrame, group: str, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(group, label, prediction, n) over the sorted union of observed classes, zeros included.

    Counting is one grouped aggregation; the class grid per group is built
    from the (tiny) set of observed classes and left-joined to the counts.
    """
    rows = (df.where(F.col(label).isNotNull())
            .select(F.col(group).alias("g"), F.col(label).cast("int").alias("l"),
                    F.col(prediction).cast("int").alias("p")))
    counts = rows.groupBy("g", "l", "p").agg(F.count(F.lit(1)).alias("n"))
    return confusion_from_counts(counts, group)


def confusion_from_counts(counts: DataFrame, group: str) -> DataFrame:
    """Zero-filled confusion cells from (g, l, p, n) counts of observed pairs."""
    classes = (counts.select("g", F.col("l").alias("c"))
               .union(counts.select("g", F.col("p").alias("c"))).distinct())
    grid = (classes.withColumnRenamed("c", "l")
            .join(classes.withColumnRenamed("c", "p"), "g"))
    return (grid.join(counts, ["g", "l", "p"], "left")
            .select(F.col("g").alias(group), F.col("l").alias("label"),
                    F.col("p").alias("prediction"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def top_scored(df: DataFrame, group: str, key: str, score: str = "score", k: int = 10) -> DataFrame:
    """(group, rank, key, score): the ``k`` highest scores per group, ties by smaller key.

    A row_number filter lets Spark plan a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc(key))
    return (rows.select(group, key, score, F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), key, score))
