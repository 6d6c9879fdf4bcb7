"""Exact quantiles of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the value that each pass settles; a group has at most this power of two of ranges in a pass.
BITS = 22


def exact_quantile(rows: DataFrame, group: str, value: str, percent: int) -> DataFrame:
    """Per ``group`` the smallest ``value`` (a whole number) that at least ``percent`` % of its rows don't exceed.

    Three passes count rows per range of values, each within the range that the last one found,
    so no task ever sorts a group's rows: it sees one count for each range. ``rows`` should be
    stored or cheap, since every pass reads them.
    """
    rows = rows.select(group, F.col(value).cast("long").alias("v")).where("v IS NOT NULL")
    found = None
    for shift in range(2 * BITS, -1, -BITS):
        ranges = rows.withColumn("range", F.shiftright("v", shift))
        if found is not None:
            ranges = ranges.withColumn("within", F.shiftright("v", shift + BITS)).join(found, [group, "within"])
        counts = ranges.groupBy(group, "range").agg(F.count("*").alias("n"))
        order = Window.partitionBy(group).orderBy("range")
        if found is None:
            # The rank of the wanted row, rounded up in whole numbers.
            counts = counts.withColumn("rank", F.expr(f"(sum(n) OVER (PARTITION BY `{group}`) * {int(percent)} + 99) DIV 100"))
        else:
            counts = counts.join(found.select(group, "rank"), group)
        reached = counts.withColumn("upto", F.sum("n").over(order)).where("upto >= rank")
        first = reached.groupBy(group).agg(F.min_by(F.struct("range", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")), "range").alias("r"))
        found = first.select(group, F.col("r.range").alias("within"), F.col("r.rank").alias("rank"))
    return found.select(group, F.col("within").alias(value))
