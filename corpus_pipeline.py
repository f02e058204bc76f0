"""From raw documents to training data, stage by stage.

Each stage is a function of (spark, docs, data_dir), where ``docs`` has the columns of the documents
table and ``data_dir`` holds the other tables. A stage's result is written and read again before the
next one, so a failure costs one stage. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import common, decontamination, mixing, near_duplicates, quality_rules, token_store
from churnlab.sources.tables import read_named


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    into = common.unused_name(docs, "leaks")
    found = decontamination.find_leaks(docs, read_named(spark, data_dir, "benchmark"), into)
    return found.where(F.size(into) == 0).drop(into)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return token_store.store_tokens(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the documents table of ``data_dir``; returns the token store's documents."""
    docs = common.documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = common.saved(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
