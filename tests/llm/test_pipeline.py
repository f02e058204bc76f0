"""The corpus pipeline, stage by stage, over made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus import text_of


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(8)
    lines = lambda n: ".\n".join(text_of(rng, 12) for _ in range(n))
    item = text_of(rng, 30)
    docs = [(i, lines(rng.randint(8, 14)), "en", f"s{i % 2}", 0) for i in range(300)]
    docs += [(300 + i, docs[i][1] + " more", "en", "s0", 0) for i in range(5)]  # near copies of the first five
    docs += [(310, "too short", "en", "s0", 0), (311, "again and again it says " * 40, "en", "s1", 0), (312, None, None, None, None)]
    docs += [(313, f"{lines(6)} {item} {lines(3)}", "en", "s1", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    stages = dict(corpus_pipeline.STAGES)
    now, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name in ("quality rules", "near duplicates", "benchmark leaks"):
        now = corpus_pipeline.common.saved(stages[name](spark, now, str(tmp_path)), "test_pipeline")
        assert now.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"] for r in now.collect()}
    good = left["quality rules"]
    assert not good & {310, 311, 312} and len(good) > 280
    assert left["near duplicates"] == good - {300 + i for i in range(5) if i in good}
    assert left["benchmark leaks"] == left["near duplicates"] - {313}

    stored = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # the second source has twice the weight of the first, which is as large: it is taken whole and a third of it again
    second = {i for i in left["benchmark leaks"] if i % 2}
    assert second <= set(stored.doc_id) <= left["benchmark leaks"] and (stored.doc_id % 2).sum() == pytest.approx(len(second) * 4 / 3, rel=0.05)
    assert sorted(stored.start)[0] == 0 and stored.start.max() < stored.n_tokens.sum()
