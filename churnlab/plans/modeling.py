"""Feature and model jobs over the subscriber extract.

Two families:

* Whole-table analyses (dictionary, indexing, assembly, scaling, PCA) fit on
  every record that ``drop_missing`` keeps, repeats included; scaling and PCA
  further require finite features.
* The leak-free study (``ChurnStudy``): latest usable record per customer,
  keyed 70/30 split, state fitted on training rows only, five classifiers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.operators import cleaning, features as fe, models
from churnlab.operators.sketching import variance_bounds
from churnlab.operators.splitting import keyed_split, random_side, stratified_split
from churnlab.plans.loading import LINES
from churnlab.plans.profiling import EXTRACT, extract
from churnlab.plans.study import STATE_FORMAT, ChurnStudy, as_arrays
from churnlab.plans.sql_fragments import BUCKET, SPLIT, USABLE, category_pairs
from churnlab.schema import (KEY, LABEL, SUBSCRIBER_SCHEMA, VERSION, categorical_columns, feature_names,
                             index_column, numeric_measures)
from churnlab.sources.tables import stream_source, table_path
from churnlab.streaming.extract_load import ExtractLoad


def study(spark: SparkSession, data_dir: str) -> ChurnStudy:
    return ChurnStudy.for_path(spark, table_path(data_dir, EXTRACT))


# Whole-table analyses --------------------------------------------------------------------

def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing(extract(spark, data_dir))


def finite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.finite_features(clean_rows(spark, data_dir))


def table_state(spark: SparkSession, data_dir: str, finite: bool) -> tuple[DataFrame, fe.FeatureState]:
    """Rows and feature state fitted on the whole table, saved once and shared by the jobs below.

    The rows are those that ``drop_missing`` keeps. With ``finite``, they are only those with finite features,
    and the scaler and 30 components are fitted beside the dictionaries.
    """
    rows = finite_rows(spark, data_dir) if finite else clean_rows(spark, data_dir)
    path = table_path(data_dir, EXTRACT)
    folder = workspace.stable_dir(spark, "table_features", path, workspace.fingerprint(spark, path), STATE_FORMAT, f"finite={finite}")

    def build() -> fe.FeatureState:
        if workspace.is_done(spark, folder):
            return fe.FeatureState.load(spark, folder)
        state = fe.fit_features(rows, k=30, scale=finite)
        state.save(folder)
        workspace.mark_done(spark, folder)
        return state
    return rows, workspace.remember(spark, folder, build)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_rows(spark, data_dir)
    return fe.category_dictionary(clean, categorical_columns(clean.schema))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, state = table_state(spark, data_dir, finite=False)
    cats = categorical_columns(clean.schema)
    return state.index(clean).select(KEY, VERSION, *[index_column(c) for c in cats])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, state = table_state(spark, data_dir, finite=False)
    out = state.transform(clean)
    return as_arrays(out, "assembled", "features").select(KEY, VERSION, "features")


def _no_rows(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = finite_rows(spark, data_dir)
    if rows.isEmpty():
        return fe.empty_stats(spark, feature_names(rows.schema))
    return fe.scaler_stats(spark, table_state(spark, data_dir, finite=True)[1])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    if finite_rows(spark, data_dir).isEmpty():
        return _no_rows(spark, "customer_id bigint, extracted_at timestamp, scaled array<double>")
    rows, state = table_state(spark, data_dir, finite=True)
    return as_arrays(state.transform(rows), "scaled").select(KEY, VERSION, "scaled")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    if finite_rows(spark, data_dir).isEmpty():
        return _no_rows(spark, "component int, ratio double")
    return fe.explained_variance(spark, table_state(spark, data_dir, finite=True)[1])


def sketched_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(component, least, most): bounds on what ``pca_explained_variance`` reports, without a covariance matrix."""
    return variance_bounds(standard_scale(spark, data_dir), "scaled", k=30)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    if finite_rows(spark, data_dir).isEmpty():
        return _no_rows(spark, "component int, pos int, feature string, loading double")
    return fe.components(spark, table_state(spark, data_dir, finite=True)[1])


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, extracted_at, pca); a single record has no components to project on."""
    nothing = "customer_id bigint, extracted_at timestamp, pca array<double>"
    if finite_rows(spark, data_dir).isEmpty():
        return _no_rows(spark, nothing)
    rows, state = table_state(spark, data_dir, finite=True)
    projected = state.transform(rows)
    return as_arrays(projected, "pca").select(KEY, VERSION, "pca") if "pca" in projected.columns else _no_rows(spark, nothing)


# Splits ----------------------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = extract(spark, data_dir).select(KEY).distinct()
    return keyed_split(customers, KEY).select(KEY, "bucket", "split")


def random_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both_sides(spark, clean_rows(spark, data_dir).select(random_side().alias("split")))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both_sides(spark, study(spark, data_dir).usable)


def _both_sides(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """(split, n) for both sides, also one without rows."""
    sides = spark.createDataFrame([("train",), ("test",)], "split string")
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return sides.join(counts, "split", "left").select("split", F.coalesce("n", F.lit(0)).alias("n"))


def split_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = study(spark, data_dir).usable
    return usable.groupBy("split", F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, label, split): 70 % of the usable subscribers of each class, to the row, are for training."""
    rows = study(spark, data_dir).usable.select(KEY, F.col(LABEL).alias("label"))
    return stratified_split(rows, KEY, "label")


# Leak-free study -------------------------------------------------------------------------

def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = study(spark, data_dir).prepared
    return as_arrays(prepared, "features").select(KEY, "split", "features", "label")


def category_index_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row categories indexed with the training dictionary; unseen values get its size."""
    s = study(spark, data_dir)
    if s.test.isEmpty():
        return _no_rows(spark, "customer_id bigint, column_name string, value string, idx int")
    dictionary = s.features.dictionary
    sizes = dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("size"))
    cats = s.features.categorical
    pairs = s.test.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cats]))
        .alias("p")).select(KEY, "p.*")
    return (pairs.join(dictionary.select("column_name", "value", "idx"), ["column_name", "value"], "left")
            .join(sizes, "column_name", "left")
            .select(KEY, "column_name", "value",
                    F.coalesce("idx", F.coalesce("size", F.lit(0))).cast("int").alias("idx")))


def train_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    if s.train.isEmpty():
        return fe.empty_stats(spark, feature_names(s.table.schema))
    return fe.scaler_stats(spark, s.features)


def train_pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    if s.train.isEmpty():
        return _no_rows(spark, "component int, ratio double")
    return fe.explained_variance(spark, s.features)


def _test_predictions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return study(spark, data_dir).predictions(kind).select(KEY, "label", "score", "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "logistic")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "forest")


def gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "gbt")


def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "svc")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, customer_id, label, raw, probability, prediction) of all five models on the test customers."""
    s = study(spark, data_dir)
    values = lambda c: F.when(F.col(c).isNotNull(), vector_to_array(c))
    parts = [s.predictions(kind).select(F.lit(kind).alias("model"), KEY, "label", values("rawPrediction").alias("raw"),
                                        values("probability").alias("probability"), "prediction") for kind in models.KINDS]
    return reduce(DataFrame.unionByName, parts)


def explain_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, split, margin, score, base, contributions): how much each feature raises or lowers each churn score."""
    return study(spark, data_dir).explained()


def score_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores for the subscribers of delivered CSV files, labelled or not, by the study's saved model.

    Each customer's latest line counts. Customers whose line lacks a feature are listed, unscored,
    beside the score table.
    """
    s = study(spark, data_dir)
    out = workspace.fresh_dir(spark, "score_delivered_files")
    load = ExtractLoad(spark, f"{out}/load").run(stream_source(data_dir, LINES))
    newest = Window.partitionBy(KEY).orderBy(F.desc(VERSION), F.desc("file_name"), F.desc("line_no"))
    latest = load.rows().withColumn("nth", F.row_number().over(newest)).where("nth = 1").drop("nth")
    fields = [SUBSCRIBER_SCHEMA[c] for c in numeric_measures(SUBSCRIBER_SCHEMA) + categorical_columns(SUBSCRIBER_SCHEMA)]
    complete = cleaning.all_usable(fields, finite=True)
    latest.where(~complete).select(KEY, "file_name", "line_no").write.parquet(f"{out}/unscored")
    scored = models.predict(s.model("logistic"), s.features.transform(latest.where(complete)), "logistic")
    scored.select(KEY, "file_name", "line_no", "score", "prediction").write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, term, coefficient): the intercept, then one weight per principal component."""
    model = study(spark, data_dir).model("logistic")
    rows = [(0, "intercept", float(model.intercept))] + [
        (i + 1, f"pc{i + 1}", float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).compare()


def score_current_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).score_all("logistic")


def score_incomplete_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, n_filled, score, prediction) of the subscribers whose latest record is incomplete."""
    return study(spark, data_dir).score_incomplete("logistic")


def replay_original_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original study's order, kept for comparison with the leak-free study.

    Drop incomplete records and records with an infinite measure, which would
    leave the components undefined; fit dictionaries (of all codes but
    kid16_17), scaler and 30 components on all rows with the label and
    identifiers inside the vector; split at random 70/30 with seed 42; train the
    five models and report the area under the ROC curve of ``rawPrediction``.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from churnlab.workspace import cut_lineage

    clean = finite_rows(spark, data_dir).drop("kid16_17")
    if clean.isEmpty():
        from churnlab.plans.study import TrainingDataError
        raise TrainingDataError("every record has a missing or infinite value; nothing to train on")
    state = fe.fit_features(clean, label="__none__", exclude=(), k=30)
    data = cut_lineage(state.transform(clean).select(
        "features", F.col(LABEL).cast("double").alias("label"), random_side().alias("side")))
    train, test = data.where("side = 'train'"), data.where("side = 'test'")
    evaluator = BinaryClassificationEvaluator()
    rows = []
    n_train, n_test = train.count(), test.count()
    for kind in models.KINDS:
        model = models.make_classifier(kind, seed=42).fit(train)
        auc = evaluator.evaluate(model.transform(test))
        rows.append((kind, n_train, n_test, float(auc)))
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, auc double")


# Expected results as SQL (DuckDB) over a view named subscriber_extract.

_CLEAN = "SELECT * FROM subscriber_extract WHERE " + " AND ".join(
    f'NOT ("{f.name}" IS NULL' + (f' OR isnan("{f.name}"))' if f.dataType.simpleString() == "double" else ")")
    for f in SUBSCRIBER_SCHEMA.fields)

CATEGORY_DICTIONARY_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS n FROM ({category_pairs(_CLEAN)}) GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx, n
FROM c
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT customer_id, {BUCKET} AS bucket, {SPLIT} AS split
FROM (SELECT DISTINCT customer_id FROM subscriber_extract)
"""

SPLIT_COUNTS_SQL = f"""
SELECT s.split, count(u.customer_id) AS n
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN ({USABLE}) u USING (split)
GROUP BY s.split
"""

SPLIT_CLASS_DISTRIBUTION_SQL = f"""
SELECT split, churn AS label, count(*) AS n FROM ({USABLE}) GROUP BY split, churn
"""

STRATIFIED_TRAIN_TEST_SPLIT_SQL = f"""
WITH r AS (SELECT customer_id, churn AS label,
                  row_number() OVER (PARTITION BY churn ORDER BY md5('42:' || customer_id)) AS place,
                  count(*) OVER (PARTITION BY churn) AS n
           FROM ({USABLE}))
SELECT customer_id, label, CASE WHEN place <= floor(n * CAST(0.7 AS DOUBLE) + 0.5) THEN 'train' ELSE 'test' END AS split FROM r
"""
