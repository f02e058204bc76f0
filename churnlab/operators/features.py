"""Feature preparation: category dictionaries, indexing, assembly, scaling, PCA.

The fitted state is a dictionary table and a ``PipelineModel`` of standard MLlib
stages (an assembler, a scaler, a PCA), saved and reused for scoring. Fitting
costs one grouped count for all dictionaries, one aggregation for the scaler and
one for the covariance matrix.

Dictionaries number values by descending count, ties by ascending code point
(Spark's string order). The first values of all columns are looked up together,
without a join. Only a column with more values joins the rest of its dictionary,
which then holds no value that many rows share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from threading import Lock

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.functions import is_usable_value
from churnlab.operators.cleaning import value_counts
from churnlab.schema import ID_COLUMNS, LABEL, feature_columns, index_column

#: The decomposition that ends a PCA fit fails if two threads of the driver run it at once.
_PCA_FIT = Lock()
DICTIONARY = "column_name string, value string, idx int, n bigint"
#: Values per column that every task holds. A value beyond them has less than a 2,000th of the rows.
FIRST_VALUES = 2_000


def category_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, idx, n): values by descending count, ties by code point.

    Counts are sorted as one distributed sort over all columns. A value's index
    is its place within its partition plus what earlier partitions hold of its
    column, so no task ranks a whole dictionary.
    """
    counts = value_counts(df, columns).orderBy("column_name", F.desc("n"), "value")
    placed = workspace.cut_lineage(counts.withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("column_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("column_name").orderBy("part")) - F.col("size")
    parts = parts.select("column_name", "part", (before - F.col("first")).alias("shift"))
    return placed.join(parts, ["column_name", "part"]).select(
        "column_name", "value", (F.col("place") + F.col("shift")).cast("int").alias("idx"), "n")


@dataclass
class FeatureState:
    """Fitted feature preparation: the stored dictionary table, assembler, scaler and PCA."""

    numeric: list[str]
    categorical: list[str]
    pipeline: PipelineModel
    dictionary: DataFrame
    output: str = "features"
    #: Whether more than one row was fitted. One row has neither deviations nor components.
    several: bool = True

    @property
    def feature_names(self) -> list[str]:
        return self.numeric + [index_column(c) for c in self.categorical]

    def stage(self, kind):
        for s in self.pipeline.stages:
            if isinstance(s, kind):
                return s
        return None

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Values per categorical column."""
        counts = self.dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
        return {r["column_name"]: r["n"] for r in counts}

    @cached_property
    def first_values(self) -> dict[str, list[str]]:
        """The most frequent values of each categorical column, in dictionary order."""
        found: dict[str, list[str]] = {c: [] for c in self.categorical}
        for r in self.dictionary.where(F.col("idx") < FIRST_VALUES).orderBy("column_name", "idx").select("column_name", "value").collect():
            found[r["column_name"]].append(r["value"])
        return found

    @cached_property
    def means(self) -> dict[str, float]:
        """Mean of each measure over the fitted rows."""
        return dict(zip(self.numeric, map(float, self.stage(StandardScalerModel).mean.toArray())))

    def fill(self, df: DataFrame, into: str) -> DataFrame:
        """``df`` with its gaps closed by what is usual in the fitted rows; ``into`` counts a row's gaps.

        A null, NaN or infinite measure becomes the mean, a null category the most frequent value. All
        measures become doubles, so that a mean stays exact.
        """
        usable = {c: is_usable_value(df.schema[c], finite=True) for c in self.numeric + self.categorical}
        filled = {c: F.when(usable[c], F.col(f"`{c}`").cast("double")).otherwise(self.means[c]) for c in self.numeric}
        filled |= {c: F.coalesce(f"`{c}`", F.lit(self.first_values[c][0])) for c in self.categorical}
        gaps = F.size(F.filter(F.array(*usable.values()), lambda present: ~present))
        return df.withColumns({into: gaps, **filled})

    def index(self, df: DataFrame) -> DataFrame:
        """Append ``<column>Index`` for every categorical column; a value not in the dictionary, null too, gets its size."""
        if not self.categorical:
            return df
        first = self.first_values
        known = [c for c in self.categorical if first[c]]
        if known:
            lookup = StringIndexerModel.from_arrays_of_labels([first[c] for c in known], known, [index_column(c) for c in known], "keep")
            df = lookup.transform(df)
        found = lambda c: F.col(index_column(c)) < len(first[c])  # beyond, the value was not found
        df = df.withColumns({index_column(c): F.when(found(c), F.col(index_column(c))).otherwise(float(self.sizes[c])) if first[c] else F.lit(0.0)
                             for c in self.categorical})
        for c in self.categorical:
            if self.sizes.get(c, 0) > FIRST_VALUES:
                rest = self.dictionary.where((F.col("column_name") == c) & (F.col("idx") >= FIRST_VALUES)).select(
                    F.lit(-1).alias("_part"), F.col("value").alias("_value"), F.col("idx").alias("_idx"))
                # Rows that were found match nothing, and so do those without a value; they are spread over all tasks.
                part = F.when(found(c) | F.col(f"`{c}`").isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(10_000)).cast("int")).otherwise(-1)
                df = (df.withColumn("_at", part).join(rest, (F.col("_at") == F.col("_part")) & (F.col(f"`{c}`") == F.col("_value")), "left")
                      .withColumn(index_column(c), F.coalesce(F.col("_idx").cast("double"), index_column(c))).drop("_at", "_part", "_value", "_idx"))
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``assembled``, ``scaled`` and (with PCA) ``pca``; ``features`` is the last."""
        df = self.pipeline.transform(self.index(df))
        last = "pca" if self.stage(PCAModel) is not None else \
            "scaled" if "scaled" in df.columns else "assembled"
        return df.withColumn(self.output, F.col(last))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        store_dictionary(self.dictionary, f"{path}/dictionary")
        meta = self.dictionary.sparkSession.createDataFrame(
            [(",".join(self.numeric), ",".join(self.categorical), self.several)],
            "numeric string, categorical string, several boolean")
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/columns")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureState":
        meta = spark.read.json(f"{path}/columns").first()
        return FeatureState(_names(meta["numeric"]), _names(meta["categorical"]), PipelineModel.load(f"{path}/pipeline"),
                            spark.read.schema(DICTIONARY).parquet(f"{path}/dictionary"), several=meta["several"])


def store_dictionary(dictionary: DataFrame, path: str) -> DataFrame:
    """The dictionary written with a folder per column, so each join knows the size of its own part."""
    dictionary.repartition("column_name").write.mode("overwrite").partitionBy("column_name").parquet(path)
    return dictionary.sparkSession.read.schema(DICTIONARY).parquet(path)


def _names(text: str | None) -> list[str]:
    return [x for x in (text or "").split(",") if x]


def fit_features(train: DataFrame, label: str = LABEL, exclude: tuple[str, ...] = ID_COLUMNS,
                 k: int | None = 30, scale: bool = True,
                 numeric: list[str] | None = None, categorical: list[str] | None = None) -> FeatureState:
    """Fit dictionaries, and unless ``scale`` is off the scaler and (if ``k``) PCA, on ``train`` only.

    One row alone has no components; then only the scaler is fitted.

    The label and identifiers never enter the vector. Unseen categories at
    transform time get the index equal to the dictionary size.
    """
    if numeric is None or categorical is None:
        numeric, categorical = feature_columns(train.schema, label, exclude)
    with workspace.compiled_code(train.sparkSession):
        return _fit(train, numeric, categorical, k, scale)


def _fit(train: DataFrame, numeric: list[str], categorical: list[str], k: int | None, scale: bool) -> FeatureState:
    names = numeric + [index_column(c) for c in categorical]
    if scale and k and k > len(names):
        raise ValueError(f"{k} components asked for, but the feature vector has {len(names)} positions")
    spark = train.sparkSession
    dictionary = spark.createDataFrame([], DICTIONARY)
    if categorical:
        dictionary = store_dictionary(category_dictionary(train, categorical), workspace.fresh_dir(spark, "category_dictionary"))
    assembler = VectorAssembler(inputCols=names, outputCol="assembled", handleInvalid="error")
    state = FeatureState(numeric, categorical, PipelineModel([assembler]), dictionary)
    if not scale:
        return state
    # The scaler makes one pass and PCA several over the assembled vectors; keep
    # them (only that column) so the passes do not redo scan, indexing and assembly.
    assembled = state.transform(train).select("assembled").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = StandardScaler(withMean=True, withStd=True, inputCol="assembled",
                                outputCol="scaled").fit(assembled)
        stages = state.pipeline.stages + [scaler]
        state.several = assembled.limit(2).count() > 1
        if k and state.several:
            scaled = scaler.transform(assembled)
            with _PCA_FIT:
                pca = PCA(k=k, inputCol="scaled", outputCol="pca").fit(scaled)
            stages.append(pca)
    finally:
        assembled.unpersist()
    state.pipeline = PipelineModel(stages)
    return state


def vector_stats(df: DataFrame, column: str, names: list[str]) -> DataFrame:
    """(pos, feature, mean, std) of a vector column; std is the sample deviation, null below 2 rows."""
    s = df.select(Summarizer.metrics("count", "mean", "std").summary(F.col(column)).alias("s"))
    arr = s.select(F.col("s.count").alias("n"), vector_to_array("s.mean").alias("m"),
                   vector_to_array("s.std").alias("d"))
    entries = F.posexplode(F.arrays_zip(F.col("m"), F.col("d"), F.array(*[F.lit(n) for n in names])))
    out = arr.select("n", entries.alias("pos", "z"))
    return out.select(F.col("pos").cast("int").alias("pos"), F.col("z.2").alias("feature"),
                      F.col("z.m").alias("mean"),
                      F.when(F.col("n") >= 2, F.col("z.d")).alias("std"))


def empty_stats(spark: SparkSession, names: list[str]) -> DataFrame:
    """(pos, feature, mean, std) with null statistics, for a fit over no rows."""
    rows = [(i, n, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "pos int, feature string, mean double, std double")


def scaler_stats(spark: SparkSession, state: FeatureState) -> DataFrame:
    """(pos, feature, mean, std) as fitted by the scaler; std is null below 2 rows."""
    scaler = state.stage(StandardScalerModel)
    rows = [(i, n, float(m), float(d) if state.several else None) for i, (n, m, d) in
            enumerate(zip(state.feature_names, scaler.mean.toArray(), scaler.std.toArray()))]
    return spark.createDataFrame(rows, "pos int, feature string, mean double, std double")


def explained_variance(spark: SparkSession, state: FeatureState) -> DataFrame:
    """(component, ratio): each kept component's share of the total variance."""
    pca = state.stage(PCAModel)
    rows = [(i + 1, float(v)) for i, v in enumerate(pca.explainedVariance.toArray())] if pca else []
    return spark.createDataFrame(rows, "component int, ratio double")


def components(spark: SparkSession, state: FeatureState) -> DataFrame:
    """(component, pos, feature, loading) of the fitted principal components."""
    pca = state.stage(PCAModel)
    pc = pca.pc.toArray() if pca else np.zeros((0, 0))
    rows = [(j + 1, i, state.feature_names[i], float(pc[i, j]))
            for j in range(pc.shape[1]) for i in range(pc.shape[0])]
    return spark.createDataFrame(rows, "component int, pos int, feature string, loading double")


def as_array(column: str):
    return vector_to_array(F.col(column), "float64")
