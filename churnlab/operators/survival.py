"""How long subscribers stay: survival curves and a test between groups.

A customer who left tells how long it stayed; one that is still there tells only that it stays at
least so long. Leaving is therefore counted among those still at risk: the customers with this or a
longer tenure. Customers are counted per group and tenure first, so a group costs a row per month of
tenure, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("column_name", "value")


def life_table(customers: DataFrame, columns: list[str], time: str, left: str) -> DataFrame:
    """(column_name, value, time, n, n_left, at_risk) for every value of ``columns`` and tenure at which one of its customers is.

    ``time`` is the whole number of months that a customer has stayed, ``left`` is 1 if it left then and
    0 if it is still there. Null values form no group.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]))
    counts = (customers.select(F.col(time).alias("time"), F.col(left).alias("left"), values.alias("g")).where("g.value IS NOT NULL")
              .groupBy("g.column_name", "g.value", "time").agg(F.count(F.lit(1)).alias("n"), F.sum("left").cast("bigint").alias("n_left")))
    longest_first = Window.partitionBy(*GROUP).orderBy(F.desc("time"))  # a row per month
    return counts.withColumn("at_risk", F.sum("n").over(longest_first))


def survival_curves(table: DataFrame) -> DataFrame:
    """(column_name, value, time, at_risk, n_left, survival) of a life table: the share that stays beyond each time.

    A row for each time at which someone left; the share is the product of 1 - n_left / at_risk so far.
    """
    upto = Window.partitionBy(*GROUP).orderBy("time")
    stayed = 1 - F.col("n_left") / F.col("at_risk")
    return table.where("n_left > 0").select(*GROUP, "time", "at_risk", "n_left", F.product(stayed).over(upto).alias("survival"))


def compare_with_column(table: DataFrame) -> DataFrame:
    """(column_name, value, n_customers, n_left, expected_left, chi_square): each group against all groups of its column.

    At every time at which anyone of the column left, as many of the group should have left as its share of
    those at risk. The log-rank statistic compares the sum with those who did. It is null where nothing can
    vary, as in a column with one value.
    """
    column = table.groupBy("column_name", "time").agg(F.sum("n").alias("n"), F.sum("n_left").alias("left"))
    risk = F.sum("n").over(Window.partitionBy("column_name").orderBy(F.desc("time")))
    leaving = (column.withColumn("risk", risk).where("left > 0").groupBy("column_name")
               .agg(F.collect_list(F.struct("time", F.col("left").cast("double").alias("left"), F.col("risk").cast("double").alias("risk"))).alias("leaving")))

    # A group's number at risk is the same from after one of its times up to the next.
    before = F.lag("time").over(Window.partitionBy(*GROUP).orderBy("time"))
    n = F.col("at_risk").cast("double")

    def total(term) -> Column:
        during = F.filter("leaving", lambda e: (e["time"] <= F.col("time")) & (F.col("before").isNull() | (e["time"] > F.col("before"))))
        return F.aggregate(during, F.lit(0.0), lambda found, e: found + term(e["left"], e["risk"]))

    spread = lambda left, risk: F.when(risk > 1, left * (n / risk) * (1 - n / risk) * (risk - left) / (risk - 1)).otherwise(0.0)
    sums = (table.withColumn("before", before).join(F.broadcast(leaving), "column_name", "left")  # a row per column, an entry per month
            .withColumn("leaving", F.coalesce("leaving", F.array().cast(leaving.schema["leaving"].dataType)))
            .groupBy(*GROUP).agg(F.sum("n").alias("n_customers"), F.sum("n_left").alias("n_left"),
                                 F.sum(total(lambda left, risk: left * n / risk)).alias("expected_left"), F.sum(total(spread)).alias("variance")))
    difference = F.col("n_left") - F.col("expected_left")
    return sums.select(*GROUP, "n_customers", "n_left", "expected_left", F.when(F.col("variance") > 0, difference * difference / F.col("variance")).alias("chi_square"))
