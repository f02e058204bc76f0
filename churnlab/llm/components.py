"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import saved


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component) for every end of a link (a, b): the smallest id it is connected with.

    Each step gives a node the smallest label among itself and its neighbours and then that label's own
    label, which halves the distance left. Labels are written after each step, so plans stay short
    and a lost executor repeats one step.
    """
    both = saved(links.union(links.select("b", "a")).distinct().toDF("node", "next"), "component_links")
    labels = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("label"))
    while True:
        labels = saved(labels, "component_labels")
        near = (both.join(labels.toDF("next", "other"), "next").groupBy("node").agg(F.min("other").alias("other")))
        step = labels.join(near, "node").select("node", F.least("label", "other").alias("label"), F.col("label").alias("before"))
        roots = labels.toDF("label", "root")
        step = saved(step.join(roots, "label").select("node", F.least("label", "root").alias("label"), "before"), "component_steps")
        if step.where("label <> before").isEmpty():
            return labels.toDF("doc_id", "component")
        labels = step.select("node", "label")
