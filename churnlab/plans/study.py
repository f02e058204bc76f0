"""The churn study: leak-free features, five classifiers, comparison and scoring.

``ChurnStudy`` takes a subscriber table and runs the whole modelling flow on
it. Per customer only the latest record counts; a record is usable when the
label and every feature are present, non-NaN and finite. Customers are split
70/30 by a hash of their key. Dictionaries, scaler and principal components
are fitted on training rows only, so test rows never shape the fitted state.
Fitted features and models are saved under a folder keyed by the input and the
settings; later jobs (scoring, streaming) load them instead of refitting.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import __version__, workspace
from churnlab.functions import safe_ratio
from churnlab.operators import cleaning, evaluation as ev, features as fe, models
from churnlab.operators.explanation import explain, read_leaves
from churnlab.operators.splitting import keyed_split
from churnlab.schema import ID_COLUMNS, KEY, LABEL, VERSION, feature_columns

# Part of the saved-state key: bump when the fitted state's meaning changes.
STATE_FORMAT = f"{__version__}-6"


class TrainingDataError(ValueError):
    """Raised when the training rows cannot support a binary classifier."""


class ChurnStudy:
    def __init__(self, spark: SparkSession, table: DataFrame, label: str = LABEL, key: str = KEY,
                 version: str = VERSION, k: int = 30, train_fraction: float = 0.7, seed: int = 42,
                 state_dir: str | None = None, exclude: tuple[str, ...] = ID_COLUMNS):
        self.spark, self.table = spark, table
        self.label, self.key, self.version = label, key, version
        self.k, self.train_fraction, self.seed = k, train_fraction, seed
        self.exclude = tuple(dict.fromkeys((key,) + tuple(exclude)))
        self.state_dir = state_dir or workspace.fresh_dir(spark, "churn_study")

    @staticmethod
    def for_path(spark: SparkSession, path: str, **kw) -> "ChurnStudy":
        """Study over a Parquet table, with its fitted state kept in a stable folder."""
        settings = [path, workspace.fingerprint(spark, path), STATE_FORMAT] + \
            [f"{k}={v}" for k, v in sorted(kw.items())]
        return ChurnStudy(spark, spark.read.parquet(path),
                          state_dir=workspace.stable_dir(spark, "churn_study", *settings), **kw)

    # Rows ---------------------------------------------------------------------------------

    @cached_property
    def usable(self) -> DataFrame:
        """Latest usable record per customer with bucket and split, written once and reused."""
        def build() -> DataFrame:
            usable = cleaning.latest_usable(self.table, self.key, self.version, self.label, self.exclude)
            return keyed_split(usable, self.key, self.train_fraction, self.seed)
        return workspace.written_table(self.spark, f"{self.state_dir}/usable", build)

    @property
    def train(self) -> DataFrame:
        return self.usable.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.usable.where(F.col("split") == "test")

    def check_training_rows(self) -> None:
        classes = [r[0] for r in self.train.groupBy(self.label).count().select(self.label).collect()]
        if not classes:
            raise TrainingDataError("no usable training rows: every record has a missing value "
                                    "or falls in the test split")
        if len(classes) < 2:
            raise TrainingDataError(f"training rows hold only one class of {self.label!r}: {classes}")

    # Fitted state -------------------------------------------------------------------------

    @cached_property
    def features(self) -> fe.FeatureState:
        path = f"{self.state_dir}/features"

        def build() -> fe.FeatureState:
            if workspace.is_done(self.spark, path):
                return fe.FeatureState.load(self.spark, path)
            if self.train.isEmpty():
                raise TrainingDataError("no usable training rows to fit features on: every record "
                                        "has a missing value or falls in the test split")
            numeric, cats = feature_columns(self.table.schema, self.label, self.exclude)
            state = fe.fit_features(self.train, self.label, self.exclude, k=self.k,
                                    numeric=numeric, categorical=cats)
            state.save(path)
            workspace.mark_done(self.spark, path)
            return state
        return workspace.remember(self.spark, path, build)

    @cached_property
    def prepared(self) -> DataFrame:
        """(key, split, features vector, label) for every usable customer, written once."""
        def build() -> DataFrame:
            if self.usable.isEmpty():
                return self.usable.select(self.key, "split", F.lit(None).cast(VectorUDT()).alias("features"),
                                          F.col(self.label).cast("int").alias("label"))
            return self.features.transform(self.usable).select(
                self.key, "split", F.col("features"), F.col(self.label).cast("int").alias("label"))
        return workspace.written_table(self.spark, f"{self.state_dir}/prepared", build)

    def model(self, kind: str):
        path = f"{self.state_dir}/models/{kind}"

        def build():
            if workspace.is_done(self.spark, path):
                return models.load_model(kind, f"{path}/model")
            self.check_training_rows()
            train = self.prepared.where(F.col("split") == "train")
            fitted = models.fit_classifier(train, kind, seed=self.seed)
            fitted.write().overwrite().save(f"{path}/model")
            workspace.mark_done(self.spark, path)
            return fitted
        return workspace.remember(self.spark, path, build)

    def explained(self) -> DataFrame:
        """(key, split, margin, score, base, contributions): boosted trees on the features themselves, and each one's part in a score.

        The features are neither scaled nor reduced, so that a contribution belongs to a column. The trees are
        saved with the dictionaries that number their categories, and the result as a table.
        """
        path = f"{self.state_dir}/explained"
        self.check_training_rows()
        rows = self.features.transform(self.usable).select(self.key, "split", F.col("assembled").alias("features"), F.col(self.label).cast("int").alias("label"))
        if not workspace.is_done(self.spark, path):
            models.fit_classifier(rows.where(F.col("split") == "train"), "gbt", seed=self.seed).write().overwrite().save(f"{path}/model")
            fe.store_dictionary(self.features.dictionary, f"{path}/dictionary")
            workspace.mark_done(self.spark, path)
        model = models.load_model("gbt", f"{path}/model")

        def build() -> DataFrame:
            margin = vector_to_array("rawPrediction")[1]
            scored = model.transform(rows).select(self.key, "split", margin.alias("margin"), (1 / (1 + F.exp(-2 * margin))).alias("score"), vector_to_array("features").alias("features"))
            return explain(scored, read_leaves(self.spark, f"{path}/model", list(model.treeWeights)), "features").drop("features")
        return workspace.written_table(self.spark, f"{path}/contributions", build)

    # Outputs ------------------------------------------------------------------------------

    def predictions(self, kind: str, split: str | None = "test") -> DataFrame:
        """(key, split, label, score, prediction, rawPrediction, probability) of one model; the SVM has no probability."""
        rows = self.prepared if split is None else self.prepared.where(F.col("split") == split)
        if rows.isEmpty():
            return rows.select(self.key, "split", "label", F.lit(None).cast("double").alias("score"),
                               F.lit(None).cast("double").alias("prediction"), *[F.lit(None).cast(VectorUDT()).alias(c) for c in models.OUTPUTS])
        return models.predict(self.model(kind), rows, kind).select(self.key, "split", "label", "score", "prediction", *models.OUTPUTS)

    def compare(self, kinds=models.KINDS, predictions_path: str | None = None) -> DataFrame:
        """Train every kind on the same rows; (model, n_train, n_test, auc, accuracy, tn, fp, fn, tp).

        Test predictions of all models are written as one table first, and all
        metrics come from one grouped evaluation of that table.
        """
        self.check_training_rows()
        parts = [self.predictions(kind).drop(*models.OUTPUTS).withColumn("model", F.lit(kind)) for kind in kinds]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        path = predictions_path or f"{self.state_dir}/predictions/run-{workspace.fresh_name('p')}"
        union.write.mode("overwrite").parquet(path)
        preds = self.spark.read.parquet(path)
        sizes = self.usable.agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
            F.count(F.when(F.col("split") == "test", 1)).alias("n_test")).first()
        summary = ev.summarize(preds, "model")
        counts = ev.binary_counts_from_summary(summary, "model")
        auc = ev.auc_from_summary(summary, "model").select("model", "auc")
        order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("model"))
        rows = self.spark.createDataFrame([(k,) for k in kinds], "model string")
        none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
        return (rows.join(counts, "model", "left").join(auc, "model", "left")
                .select("model", F.lit(sizes["n_train"]).cast("bigint").alias("n_train"),
                        F.lit(sizes["n_test"]).cast("bigint").alias("n_test"), "auc",
                        safe_ratio(F.col("tn") + F.col("tp"), F.col("n")).alias("accuracy"),
                        none("tn"), none("fp"), none("fn"), none("tp"))
                .orderBy(order))

    def score_all(self, kind: str = "logistic", path: str | None = None) -> DataFrame:
        """Score every usable customer (train and test) and write the scores keyed by customer."""
        scores = self.predictions(kind, split=None).select(self.key, "split", "score", "prediction")
        path = path or f"{self.state_dir}/scores/{kind}-{workspace.fresh_name('s')}"
        scores.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def score_incomplete(self, kind: str = "logistic") -> DataFrame:
        """(key, n_filled, score, prediction) of the customers whom ``score_all`` leaves out, written keyed by customer.

        Their latest record lacks a value. The gaps are filled from the saved features, which these rows never
        change; a missing label is no gap.
        """
        latest = cleaning.latest_per_key(self.table, self.key, self.version)
        rows = latest.where(~cleaning.is_usable_row(latest.schema, self.label, self.exclude))
        if rows.isEmpty():
            return rows.select(self.key, *[F.lit(None).cast(t).alias(c) for c, t in [("n_filled", "int"), ("score", "double"), ("prediction", "double")]])
        filled = self.features.transform(self.features.fill(rows, "n_filled")).select(self.key, "n_filled", "features")
        path = f"{self.state_dir}/scores/incomplete-{kind}-{workspace.fresh_name('s')}"
        scores = models.predict(self.model(kind), filled, kind).select(self.key, "n_filled", "score", "prediction")
        with workspace.compiled_code(self.spark):
            scores.write.parquet(path)
        return self.spark.read.parquet(path)


def as_arrays(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    return df.withColumn(name or column, vector_to_array(F.col(column)))
