"""Mixing sources to target weights.

The mix is a schedule of slots. Slot ``j`` goes to the source in whose share of the unit interval
the golden-ratio point ``frac(j * phi)`` falls, so every stretch of the schedule, not only its
whole, has nearly the target proportions. A source's slots are numbered in order, and its n-th slot
takes its n-th block: the source's documents in shuffled order, cut into blocks of equal word
count. When the blocks are used up, the next pass over the source begins, up to MAX_REPEATS. Documents are taken whole, so a small
source with long documents may end far from its target; shorter documents then make up for it.

The order of a source's documents follows from a hash. Running word counts are summed in two
steps, within a stretch of the hash range and over the stretches, so a source that holds most of
the corpus is spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlab.llm.common import documents, saved, unused_name, words_of

MAX_REPEATS = 3
#: The schedule has about this many slots at any corpus size; a smaller corpus has one slot a word.
SLOTS = 1 << 20
#: Stretches of the hash range by which a source's documents are summed.
STRETCHES = 1 << 12
GOLDEN = 0.6180339887498949
CELLS = 1 << 10
#: A source that misses its target by more than this share is brought nearer with shorter documents.
NEAR = 0.005
#: Words of documents to choose from, as a multiple of the words missing.
CHOICE = 100


def targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target (in words) for sized documents.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, ... and share the size of the whole
    corpus. No target exceeds MAX_REPEATS times the source's size: what is above is shared again
    among the other sources by weight. A source is full exactly if, at the level that fills it, all
    sources together stay below the total, which running sums in order of that level tell.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = W.partitionBy()
    by_level = W.orderBy("level", "source").rowsBetween(W.unboundedPreceding, 0)
    t = (per_source.withColumn("weight", (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
         .withColumn("cap", MAX_REPEATS * F.col("source_size").cast("double"))
         .withColumn("level", F.col("cap") / F.col("weight"))
         .withColumn("total", F.sum("source_size").over(everything))
         .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_level))
         .withColumn("full", F.sum("cap").over(by_level) + F.col("level") * F.col("open") < F.col("total")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return t.select("source", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", left * F.col("weight") / free)).alias("target"))


def schedule(goals: DataFrame, n_slots: int) -> DataFrame:
    """slot, source, turn: which source fills each slot, and how many of its slots came before."""
    order, everything = W.orderBy(F.col("source").asc_nulls_last()), W.partitionBy()
    upto = F.sum("target").over(order.rowsBetween(W.unboundedPreceding, 0))
    shares = (goals.where("target > 0")
              .withColumn("high", upto / F.sum("target").over(everything))
              .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("high").over(order).isNull(), 1.0).otherwise(F.col("high")))
              .select("source", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS),
                                                                    F.floor(F.col("high") * CELLS))).alias("cell")))
    point = F.col("id") * F.lit(GOLDEN) - F.floor(F.col("id") * F.lit(GOLDEN))
    slots = (goals.sparkSession.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"))
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(shares, "cell").where("point >= low AND point < high"))
    return slots.select("slot", "source", (F.row_number().over(W.partitionBy("source").orderBy("slot")) - 1).alias("turn"))


def near_targets(taken: DataFrame, goals: DataFrame) -> DataFrame:
    """``taken`` (row, source, size, place, times) with the sources that miss their target brought nearer.

    Documents no longer than what is missing are taken once more in shuffled order, each if it still fits; if
    too much was taken, such documents are taken once less. Every document still takes part in each full pass
    over its source. A source misses its target by half a document or a few slots, so the documents chosen
    from, up to CHOICE times as much, are few at any size of the corpus.
    """
    words = taken.groupBy(F.col("source").alias("source_")).agg(F.sum(F.col("size") * F.col("times")).alias("words"))
    gaps = (goals.join(words, F.col("source").eqNullSafe(F.col("source_")))
            .withColumn("gap", F.round(F.col("target") - F.col("words")).cast("long"))
            .where(F.abs("gap") > NEAR * F.col("target"))
            .select("source_", "gap", "source_size", F.floor(F.col("target") / F.col("source_size")).alias("passes")))
    free = F.when(F.col("gap") > 0, F.col("times") < F.least(F.lit(MAX_REPEATS), F.col("passes") + 1)).otherwise(F.col("times") > F.col("passes"))
    drawn = F.abs(F.xxhash64("place") / F.lit(2.0 ** 63)) < CHOICE * F.abs("gap") / F.col("source_size")
    choice = (taken.join(gaps, F.col("source").eqNullSafe(F.col("source_"))).where(free & drawn & F.col("size").between(1, F.abs("gap")))
              .select("source", "gap", "row", "size", "place"))

    def fit(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["place", "row"])
        left, step, chosen = abs(int(docs.gap.iloc[0])), 1 if docs.gap.iloc[0] > 0 else -1, []
        for row, size in zip(docs.row, docs["size"]):
            if size <= left:
                left -= size
                chosen.append(row)
        return pd.DataFrame({"row_": chosen, "step": step})
    changes = choice.groupBy("source").applyInPandas(fit, "row_ bigint, step int")
    return (taken.join(changes, F.col("row") == F.col("row_"), "left")
            .withColumn("times", F.col("times") + F.coalesce("step", F.lit(0))).drop("row_", "step"))


def size_up(docs: DataFrame, into: str, text: str = "text") -> DataFrame:
    """Adds the struct column ``into``: the document's size in words and its place in the shuffled order.

    The place follows from all columns, so only rows that are equal throughout can tie, and reruns agree.
    """
    return docs.withColumn(into, F.struct(F.size(words_of(F.col(f"`{text}`"))).cast("long").alias("size"),
                                          F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("place")))


def mix(sized: DataFrame, into: str, source: str = "source") -> DataFrame:
    """Adds source_size, target and times to the struct column ``into`` that ``size_up`` made.

    ``times`` says how often the mix takes the document, 0 to MAX_REPEATS. A document belongs to the
    block its middle word falls in, so a source's taken words miss its target by half a document and a
    few slots at most, and by less where ``near_targets`` finds shorter documents. Documents without words take no room. A null source is a source of its own; an empty
    table gives an empty mix; other columns pass through.
    """
    row = unused_name(sized, "row")
    sized = saved(sized.withColumn(row, F.monotonically_increasing_id()), "mixing")
    slim = sized.select(F.col(row).alias("row"), F.col(f"`{source}`").alias("source"), f"{into}.size", f"{into}.place")
    total = slim.agg(F.sum("size")).first()[0] or 0
    slot_words = max(1, -(-total // SLOTS))
    goals = targets(slim)

    slim = slim.withColumn("stretch", F.shiftright("place", 64 - STRETCHES.bit_length() + 1))
    stretches = (slim.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
                 .select(F.col("source").alias("source_"), F.col("stretch").alias("stretch_"),
                         (F.sum("words").over(W.partitionBy("source").orderBy("stretch")) - F.col("words")).alias("before")))
    within = F.sum("size").over(W.partitionBy("source", "stretch").orderBy("place", "row").rowsBetween(W.unboundedPreceding, 0))
    placed = (slim.withColumn("within", within - F.col("size") / 2)
              .join(stretches, F.col("source").eqNullSafe(F.col("source_")) & (F.col("stretch") == F.col("stretch_")))
              .select("row", "source", "size", "place", F.floor((F.col("before") + F.col("within")) / slot_words).alias("block")))

    blocks = goals.withColumn("n_blocks", F.ceil(F.col("source_size") / slot_words)).withColumnRenamed("source", "source_")
    turns = (schedule(goals, total // slot_words).join(blocks, F.col("source").eqNullSafe(F.col("source_")))
             .where(F.col("turn") < MAX_REPEATS * F.col("n_blocks"))
             .groupBy("source_", (F.col("turn") % F.col("n_blocks")).alias("block_")).agg(F.count("*").alias("times")))
    taken = saved(placed.join(turns, F.col("source").eqNullSafe(F.col("source_")) & (F.col("block") == F.col("block_")), "left")
                  .select("row", "source", "size", "place", F.coalesce("times", F.lit(0)).alias("times")), "mixing")
    taken = near_targets(taken, goals).select(F.col("row").alias(row), "source", "times")
    goals = goals.withColumnRenamed("source", "source_")
    answer = (taken.join(goals, F.col("source").eqNullSafe(F.col("source_")))
              .select(row, F.struct("source_size", "target", "times").alias(row + "mix")))
    joined = sized.join(answer, row)
    for f in ("source_size", "target", "times"):
        joined = joined.withColumn(into, F.col(into).withField(f, F.col(row + "mix")[f]))
    return joined.drop(row, row + "mix")


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every document as often as the schedule takes it, with its columns as they were."""
    into = unused_name(docs, "mix")
    mixed = mix(size_up(docs, into, text), into, source).where(F.col(into)["times"] > 0)
    copies = F.explode(F.sequence(F.lit(1), F.col(into)["times"].cast("int")))
    return mixed.withColumn(into, copies).drop(into)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    sized = size_up(documents(spark, data_dir).select("doc_id", "text", "source"), "mix").drop("text")
    return mix(sized, "mix").select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                    (F.col("mix.size") * F.col("mix.times")).alias("taken"))
