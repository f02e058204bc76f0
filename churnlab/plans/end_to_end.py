"""The whole churn study from delivered CSV files, in one entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab import workspace
from churnlab.operators import profile
from churnlab.plans.loading import LINES
from churnlab.plans.study import ChurnStudy
from churnlab.schema import KEY, LABEL, SUBSCRIBER_SCHEMA
from churnlab.sources import tables
from churnlab.streaming.extract_load import ROWS, ExtractLoad


def run_churn_study(spark: SparkSession, source: str, work_dir: str, label: str = LABEL,
                    key: str = KEY, table_name: str | None = None) -> DataFrame:
    """Load, save, profile, clean, reduce, train five models and compare them.

    ``source`` holds delivered extract lines. Under ``work_dir`` the job keeps
    the load (rows and quarantined rejects), and per state of the loaded rows a
    folder with the profile report, the fitted features and models, the test
    predictions and the comparison. With a ``work_dir`` used before, only new
    deliveries are loaded, and the study covers all of them. The loaded rows are
    a Parquet catalog table, read by name before modelling.
    """
    load = ExtractLoad(spark, f"{work_dir}/load").run(source)
    name = table_name or workspace.fresh_name("subscribers")
    if workspace.path_exists(spark, load.rows_path):
        spark.catalog.createTable(name, path=load.rows_path, source="parquet", schema=ROWS, recursiveFileLookup="true")
    else:
        tables.save_table(load.rows(), name)
    table = tables.read_table(spark, name).select(*SUBSCRIBER_SCHEMA.fieldNames())
    out = f"{work_dir}/study-{workspace.fingerprint(spark, load.rows_path)}"
    profile.profile_report(spark, table, label).write.mode("overwrite").parquet(f"{out}/profile")
    study = ChurnStudy(spark, table, label=label, key=key, state_dir=f"{out}/state")
    comparison = study.compare(predictions_path=f"{out}/predictions")
    comparison.write.mode("overwrite").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def churn_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_churn_study(spark, tables.stream_source(data_dir, LINES), workspace.fresh_dir(spark, "churn_end_to_end"))
