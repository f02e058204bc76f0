"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs ("at most 0.1 symbols a word") reject whole languages or table-heavy
sources. Here every rule's cutoff is a fence around what is usual for a document's
language and source: the upper quartile plus a multiple of the interquartile range,
read from KLL quantile sketches. Sketches merge, so a group with few documents uses
its language's merged sketch, and a rare language the merged sketch of all documents.

Everything is a built-in column expression; the text is read once, its measures are
saved, and thresholds and verdicts come from the saved measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, saved, unused_name, words_of

#: Measure -> smallest distance of the fence from the upper quartile. Where nearly all documents of a
#: group are alike, the interquartile range is near 0 and would reject any harmless deviation.
MARGINS = {"symbols_per_word": 0.1, "chars_per_word": 3.0, "dup_line_share": 0.1}
FENCE = 3.0
#: A group with fewer documents than this takes the thresholds of its language, then of all documents.
MIN_GROUP = 200
WINDOW = 5


def text_measures(text: Column) -> Column:
    """Step one of the measures: the words and the lines that hold a word."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", ""))
    return F.struct(words_of(text).alias("words"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                    F.size(lines).cast("long").alias("n_lines"), symbols.cast("long").alias("n_symbols"))


def _windows(words: Column) -> Column:
    """A hash for each run of five words, by position."""
    hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    return F.when(F.size(words) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))), hashed))


def _sorted_windows(windows: Column) -> Column:
    """Windows with their positions in hash order; empty unless some window occurs twice."""
    empty = F.array().cast("array<struct<h:bigint,i:int>>")
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), empty).otherwise(
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _repeated_positions(ordered: Column) -> Column:
    same = lambda e, j: F.coalesce(F.get(ordered, j)["h"] == e["h"], F.lit(False))
    return F.sort_array(F.transform(F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1)),
                                    lambda e: e["i"]))


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at the sorted ``positions``."""
    step = lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, j + 1) - p, F.lit(WINDOW)))
    return F.aggregate(F.transform(positions, step), F.lit(0).cast("long"), lambda a, x: a + x)


def measure(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Adds the struct column ``into`` with the counts and ratios that the rules look at.

    A null text counts as empty: all counts and ratios are 0.
    """
    first, wins, order, places = (unused_name(docs, f"{into}_{x}") for x in ("text", "windows", "order", "places"))
    df = (docs.withColumn(first, text_measures(F.col(f"`{text}`")))
          .withColumn(wins, _windows(F.col(first)["words"]))
          .withColumn(order, _sorted_windows(F.col(wins)))
          .withColumn(places, _repeated_positions(F.col(order))))
    words = F.col(first)["words"]
    n, chars = F.size(words).cast("long"), F.char_length(F.array_join(words, "")).cast("long")
    counts = F.struct(n.alias("n_words"), chars.alias("word_chars"), F.col(first)["n_symbols"].alias("n_symbols"),
                      F.col(first)["n_dup_lines"].alias("n_dup_lines"), _covered(F.col(places)).alias("n_repeat_words"),
                      F.col(first)["n_lines"].alias("n_lines"))
    return df.withColumn(into, counts).drop(first, wins, order, places)


def ratios(m: Column) -> dict[str, Column]:
    """The adaptive rules' measures, from the counts; 0 for a document without words."""
    per_word = lambda x: F.when(m["n_words"] > 0, x / m["n_words"]).otherwise(F.lit(0.0)).cast("double")
    return {"symbols_per_word": per_word(m["n_symbols"]), "chars_per_word": per_word(m["word_chars"]),
            "dup_line_share": F.when(m["n_lines"] > 0, m["n_dup_lines"] / m["n_lines"]).otherwise(F.lit(0.0)).cast("double")}


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than a fifth of the words in repeated runs of five."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def thresholds(measured: DataFrame, m: Column, lang: str, source: str) -> DataFrame:
    """One row per language and source: the upper fence of every adaptive rule.

    Sketches cover the documents that pass the base rules, so junk does not widen its own fence.
    """
    sketch = {k: F.kll_sketch_agg_double(v) for k, v in ratios(m).items()}
    groups = (measured.where(~base_failed(m)).groupBy(F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source"))
              .agg(F.count("*").alias("n"), *[v.alias(k) for k, v in sketch.items()]))
    merged = [F.kll_merge_agg_double(k).alias(k) for k in MARGINS]
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = by_lang.agg(F.sum("n").alias("n"), *merged)

    def fences(df: DataFrame, name: str) -> DataFrame:
        def fence(k: str) -> Column:
            q = [F.kll_sketch_get_quantile_double(k, F.lit(p)) for p in (0.25, 0.75)]
            return q[1] + F.greatest(FENCE * (q[1] - q[0]), F.lit(MARGINS[k]))
        own = [c for c in ("lang", "source") if c in df.columns]
        return df.select(*own, F.struct(*[fence(k).alias(k) for k in MARGINS]).alias(name), F.col("n").alias(f"n_{name}"))

    g, l, o = fences(groups, "by_source"), fences(by_lang, "by_lang"), fences(overall, "overall")
    l = l.withColumnRenamed("lang", "lang_")
    pick = (F.when(F.col("n_by_source") >= MIN_GROUP, F.col("by_source"))
            .when(F.col("n_by_lang") >= MIN_GROUP, F.col("by_lang")).otherwise(F.col("overall")))
    return (g.join(l, F.col("lang").eqNullSafe(F.col("lang_"))).join(F.broadcast(o))  # one row
            .select("lang", "source", pick.alias("fence")))


def judge(measured: DataFrame, into: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the counts that ``measure`` put into the column ``into``.

    Null languages and sources form groups of their own. Repeated rows and ties are judged alike,
    an empty table gives an empty result, and all other columns pass through unchanged.
    """
    measured = saved(measured, "quality_rules")
    m = F.col(into)
    t = thresholds(measured, m, lang, source)
    renamed = {c: unused_name(measured, f"{into}_{c}") for c in t.columns}
    t = t.withColumnsRenamed(renamed)
    fence = F.col(renamed["fence"])
    usual = F.lit(True)
    for k, v in ratios(m).items():
        usual = usual & F.coalesce(v <= fence[k], F.lit(True))
    joined = measured.join(t, F.col(f"`{lang}`").eqNullSafe(F.col(renamed["lang"]))
                           & F.col(f"`{source}`").eqNullSafe(F.col(renamed["source"])), "left")
    failed = base_failed(m)
    verdict = m.withField("base_failed", failed).withField("kept", ~failed & usual)
    return joined.withColumn(into, verdict).drop(*renamed.values())


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass every rule, with their columns as they were."""
    into = unused_name(docs, "quality")
    return judge(measure(docs, text, into), into, lang, source).where(F.col(into)["kept"]).select(*[f"`{c}`" for c in docs.columns])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    measured = measure(docs, "text", "quality").drop("text")
    return judge(measured, "quality").select("doc_id", "quality.*").drop("n_lines")
