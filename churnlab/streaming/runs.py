"""Streaming evaluation of scored rows: running confusion counts and exact ROC AUC.

Rows repeated in full may arrive in any batch; streaming deduplication on
(run_id, customer_id) keeps the seen keys in the distributed state store, so
each scored row counts once however late its copy arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators import evaluation as ev
from churnlab.streaming.runner import latest_batch, read_batches, read_stream, run_batches, write_batch

SCORED = T.StructType.fromJson({"type": "struct", "fields": [
    {"name": "run_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "customer_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "label", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "score", "type": "double", "nullable": True, "metadata": {}},
    {"name": "prediction", "type": "double", "nullable": True, "metadata": {}},
    {"name": "scored_at", "type": "timestamp", "nullable": True, "metadata": {}},
]})


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _unique_rows(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Scored rows once each. All keys seen are kept, on local disks rather than in the executors' memory."""
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return read_stream(spark, source, SCORED, max_files_per_trigger).dropDuplicates(
        ["run_id", "customer_id"])


def confusion_stream(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running (run_id, label, prediction, n) with zero cells over each run's observed classes."""
    rows = _unique_rows(spark, source, max_files_per_trigger).where(F.col("label").isNotNull())
    counts = rows.groupBy(F.col("run_id").alias("g"), F.col("label").cast("int").alias("l"),
                          F.col("prediction").cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    path = f"{out_dir}/counts"
    run_batches(counts, out_dir, lambda batch, n: write_batch(batch, path, n),
                output_mode="complete")
    counted = latest_batch(spark, path, "g bigint, l int, p int, n bigint")
    return ev.confusion_from_counts(counted, "run_id")


POINTS = T.StructType([T.StructField("g", T.LongType()), T.StructField("s", T.DoubleType()),
                       T.StructField("pos", T.LongType()), T.StructField("neg", T.LongType())])


def auc_stream(spark: SparkSession, source: str, out_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running exact ROC AUC per run: (run_id, n_pos, n_neg, auc).

    Each batch appends only its own per-(run, score) label counts of newly
    seen rows (unusable rows keep the run visible with a null score), so a
    batch writes in proportion to its input; the AUC is computed from the
    summed counts when asked.
    """
    rows = _unique_rows(spark, source, max_files_per_trigger)
    usable = F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan(F.col("score"))
    path = f"{out_dir}/points"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.col("run_id").alias("g"),
                                F.when(usable, F.col("score")).alias("s"))
                  .agg(F.count(F.when(usable & (F.col("label") == 1), 1)).alias("pos"),
                       F.count(F.when(usable & (F.col("label") == 0), 1)).alias("neg")))
        write_batch(counts, path, batch_id)

    run_batches(rows, out_dir, handle)
    deltas = read_batches(spark, path, POINTS)
    points = (deltas.where(F.col("s").isNotNull()).groupBy("g", "s")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    runs = deltas.select(F.col("g").alias("run_id")).distinct()
    return ev.auc_from_counts(points, runs, "run_id")
