"""Validation of churn models over time and over their settings.

Many small models are fitted here, each on its own rows. Fits run side by side, as in Spark's own
cross-validator, so that the cluster is not idle while one fit waits for its last tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.operators import cleaning, evaluation as ev, features as fe, models
from churnlab.plans.modeling import study
from churnlab.plans.profiling import extract
from churnlab.schema import ID_COLUMNS, KEY, LABEL, SUBSCRIBER_SCHEMA, VERSION, feature_columns

#: Fits that run at the same time.
PARALLEL = 4
FOLDS = 3
DEPTHS, ROUNDS = (3, 5, 7), (10, 20)
SCORES = "label int, score double"


def _side_by_side(spark: SparkSession, job: Callable, items: Iterable) -> list:
    with ThreadPool(PARALLEL) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items, chunksize=1)


def _has_both_classes(rows: DataFrame) -> bool:
    return rows.select(LABEL).distinct().count() == 2


def _vectors(train: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """(customer, features, label) of all the given rows, by features fitted on ``train`` alone."""
    numeric, categorical = feature_columns(SUBSCRIBER_SCHEMA, LABEL, (KEY, *ID_COLUMNS))
    state = fe.fit_features(train, numeric=numeric, categorical=categorical)
    return [workspace.cut_lineage(state.transform(rows).select(KEY, "features", F.col(LABEL).cast("int").alias("label")))
            for rows in (train, *others)]


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(snapshot_month, n_train, n_test, auc): how well a model of the past predicts each month.

    A month's model learns from records of earlier months that had been extracted when the month
    ended (UTC); records that came later, corrections too, are unknown to it. Within either set a
    customer's latest record counts if it is usable. auc is null if either set lacks a class. All
    test predictions are written as one table with a folder per month.
    """
    table = extract(spark, data_dir)
    out = workspace.fresh_dir(spark, "walk_forward_validation")

    def usable(records: DataFrame) -> DataFrame:
        return workspace.cut_lineage(cleaning.usable_rows(cleaning.latest_per_key(records, KEY, VERSION), LABEL, (KEY, *ID_COLUMNS)))

    def validate(month: date) -> tuple[date, int, int]:
        month_end = F.unix_date(F.add_months(F.trunc(F.lit(month), "month"), 1)) * F.lit(86_400_000_000)
        train = usable(table.where((F.col("snapshot_month") < F.lit(month)) & (F.unix_micros(VERSION) < month_end)))
        test = usable(table.where(F.col("snapshot_month") == F.lit(month)))
        sizes = train.count(), test.count()
        if sizes[1] and _has_both_classes(train):
            known, new = _vectors(train, test)
            scored = models.predict(models.fit_classifier(known, "logistic"), new, "logistic")
            scored.select(KEY, "label", "score", "prediction").write.parquet(f"{out}/snapshot_month={month}")
        return month, *sizes

    months = [r[0] for r in table.select("snapshot_month").distinct().orderBy("snapshot_month").collect()]
    sizes = spark.createDataFrame(_side_by_side(spark, validate, months), "snapshot_month date, n_train bigint, n_test bigint")
    if not workspace.path_exists(spark, out):
        return sizes.withColumn("auc", F.lit(None).cast("double"))
    scores = spark.read.schema(f"{KEY} bigint, {SCORES}, prediction double, snapshot_month date").parquet(out)
    return sizes.join(ev.roc_auc(scores, "snapshot_month").select("snapshot_month", "auc"), "snapshot_month", "left")


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """(max_depth, rounds, mean_auc, chosen, n_test, test_auc) per setting of the boosted trees.

    Training customers form FOLDS folds by their bucket. Each setting is fitted without a fold, features
    included, and scored on it; folds that lack a class are left out of the mean. The setting with the
    best mean (ties: the shallower, then the shorter) is fitted again on all training rows, saved beside
    its features and tested once. Test rows play no part in the choice.
    """
    s = study(spark, data_dir)
    s.check_training_rows()
    settings = list(product(DEPTHS, ROUNDS))
    out = workspace.fresh_dir(spark, "tune_boosted_trees")
    fold = F.col("bucket") % FOLDS

    def split(i: int) -> list[DataFrame] | None:
        rest, held = s.train.where(fold != i), s.train.where(fold == i)
        return _vectors(rest, held) if _has_both_classes(rest) and _has_both_classes(held) else None

    def fit(rows: DataFrame, depth: int, rounds: int):
        return models.fit_classifier(rows, "gbt", maxDepth=depth, maxIter=rounds)

    def validate(task: tuple) -> None:
        (i, (rest, held)), (depth, rounds) = task
        scored = models.predict(fit(rest, depth, rounds), held, "gbt").select("label", "score")
        scored.write.parquet(f"{out}/folds/part={depth}-{rounds}-{i}")

    folds = [(i, rows) for i, rows in enumerate(_side_by_side(spark, split, range(FOLDS))) if rows]
    _side_by_side(spark, validate, product(folds, settings))
    means = {}
    if folds:
        by_fold = ev.roc_auc(spark.read.schema(f"{SCORES}, part string").parquet(f"{out}/folds"), "part").collect()
        for setting in settings:
            own = sorted(r["auc"] for r in by_fold if r["part"].startswith("{}-{}-".format(*setting)))
            means[setting] = sum(own) / len(own)
    chosen = max(settings, key=lambda c: (means.get(c, 0.0), -c[0], -c[1]))

    model = fit(s.prepared.where("split = 'train'"), *chosen)
    model.write().save(f"{out}/chosen/model")
    s.features.save(f"{out}/chosen/features")
    test = models.predict(model, s.prepared.where("split = 'test'"), "gbt")
    auc = ev.roc_auc(test.withColumn("part", F.lit("test")), "part").first()
    n_test = s.test.count()
    rows = [(*c, means.get(c), c == chosen, n_test, auc["auc"] if auc and c == chosen else None) for c in settings]
    return spark.createDataFrame(rows, "max_depth int, rounds int, mean_auc double, chosen boolean, n_test bigint, test_auc double")
