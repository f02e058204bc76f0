"""Sets of columns that go missing in the same rows.

Rows are reduced to their distinct patterns of missing columns first. Starting from no column, each set
found is extended by one more column; the columns that are then missing in all rows left belong to it too.
A set that covers enough rows goes on. Each pattern carries the sets it contains, so one grouped count
extends all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab import workspace
from churnlab.functions import is_missing

#: Columns per 64-bit number of a pattern.
WIDTH = 62


def missing_sets(df: DataFrame, share: float = 0.001) -> DataFrame:
    """(column_names, n_columns, n, expected, lift): closed sets of two or more columns missing together.

    A set is listed if all its columns are missing in at least ``share`` of the rows, and in one, and no other
    column is missing in all of those. ``expected`` is the number of such rows if columns went missing
    independently.
    """
    fields = df.schema.fields
    words = range(0, len(fields), WIDTH)
    m, x, y = ([f"{c}{k}" for k in range(len(words))] for c in "mxy")
    masks = [reduce(lambda a, b: a.bitwiseOR(b), [F.when(is_missing(f), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(fields[at:at + WIDTH])]) for at in words]
    patterns = workspace.cut_lineage(df.select(*[c.alias(name) for c, name in zip(masks, m)]).groupBy(*m).agg(F.count(F.lit(1)).alias("n")))
    bit = lambda c, i: F.getbit(F.col(f"{c}{i // WIDTH}"), F.lit(i % WIDTH))
    counts = patterns.agg(F.sum("n").alias("rows"), *[F.sum(F.when(bit("m", i) == 1, F.col("n")).otherwise(0)).alias(f"c{i}") for i in range(len(fields))]).first()
    rows = counts["rows"] or 0
    names = [f.name for f in fields]
    enough = F.col("n") >= F.greatest(F.lit(1.0), F.lit(share) * rows)

    # The columns missing in every row, mostly none, are the first set.
    always = [sum(1 << i % WIDTH for i in range(at, min(at + WIDTH, len(fields))) if rows and counts[f"c{i}"] == rows) for at in words]
    inside = patterns.select("*", *[F.lit(a).cast("long").alias(name) for a, name in zip(always, x)])
    found = patterns.limit(1).select(*[F.lit(a).cast("long").alias(name) for a, name in zip(always, y)], F.lit(rows).cast("long").alias("n"))
    while True:
        open_ = F.filter(F.array(*[F.when((bit("m", i) == 1) & (bit("x", i) == 0), i) for i in range(len(fields))]), lambda i: i.isNotNull())
        longer = inside.withColumn("next", F.explode(open_))
        closed = workspace.cut_lineage(longer.groupBy(*x, "next").agg(F.sum("n").alias("n"), *[F.bit_and(a).alias(b) for a, b in zip(m, y)]).where(enough))
        new = workspace.cut_lineage(closed.select(*y, "n").distinct().join(found, y, "left_anti"))
        if new.isEmpty():
            break
        found = found.unionByName(new)
        inside = workspace.cut_lineage(longer.join(closed.select(*x, "next", *y), [*x, "next"]).join(new.select(*y), y, "left_semi")
                                       .select(*m, "n", *[F.col(b).alias(a) for a, b in zip(x, y)]).distinct())
    members = F.filter(F.array(*[F.when(bit("y", i) == 1, i) for i in range(len(fields))]), lambda i: i.isNotNull())
    shares = F.array(*[F.lit((counts[f"c{i}"] or 0) / max(rows, 1)) for i in range(len(fields))])
    expected = F.aggregate("members", F.lit(float(rows)), lambda a, i: a * F.get(shares, i))
    return (found.withColumn("members", members).where((F.size("members") > 1) & enough)
            .select(F.array_join(F.transform("members", lambda i: F.get(F.array(*map(F.lit, names)), i)), ",").alias("column_names"),
                    F.size("members").alias("n_columns"), "n", expected.alias("expected")).withColumn("lift", F.col("n") / F.col("expected")))
