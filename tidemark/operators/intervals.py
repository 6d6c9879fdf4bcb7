"""What held when, from changes alone.

Times are numbers or timestamps that only sort: a state holds from one change up to, not
including, the next one; a missing end means that it still holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stretches(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The unbroken stretches in which at least one span of the same ``keys`` holds.

    ``spans`` has ``keys``, `since` and `until`. Openings and closings are counted per time before
    they are put in order, so a key held by very many spans takes one row for each distinct time.
    NULL keys equal each other.
    """
    changes = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))
    )
    counts = (
        spans.select(*keys, F.inline(changes)).where("at IS NOT NULL").groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    )
    order = Window.partitionBy(*keys).orderBy("at")
    open_now = counts.withColumn("open", F.sum("change").over(order))
    edges = open_now.withColumn("before", F.coalesce(F.lag("open").over(order), F.lit(0))).where("(open = 0) != (before = 0)")
    return edges.withColumn("until", F.lead("at").over(order)).where("open > 0").select(*keys, F.col("at").alias("since"), "until")


def blocks_of_span(since: Column, until: Column, levels: int = 31) -> Column:
    """The few aligned blocks of 1, 2, 4, ... numbers that make up the whole numbers from ``since`` up to ``until``.

    At most two blocks of each size; a block is a struct of `level` and `index`. A number lies in
    one block of each level (:func:`blocks_of_number`), so what is summed up by block is found for
    any number with ``levels`` lookups.
    """
    block = lambda level, index: F.array(F.struct(level.alias("level"), index.cast("long").alias("index")))
    none = F.array().cast("array<struct<level:int,index:bigint>>")

    def step(state: Column, level: Column) -> Column:
        a, b = state["a"], state["b"]
        first = F.when((a < b) & (a % 2 == 1), block(level, a)).otherwise(none)
        a = F.when((a < b) & (a % 2 == 1), a + 1).otherwise(a)
        last = F.when((a < b) & (b % 2 == 1), block(level, b - 1)).otherwise(none)
        b = F.when((a < b) & (b % 2 == 1), b - 1).otherwise(b)
        half = lambda x: F.shiftright(x, 1)
        return F.struct(half(a).alias("a"), half(b).alias("b"), F.concat(state["blocks"], first, last).alias("blocks"))

    start = F.struct(since.cast("long").alias("a"), until.cast("long").alias("b"), none.alias("blocks"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels - 1)), start, step, lambda state: state["blocks"])


def blocks_of_number(number: Column, levels: int = 31) -> Column:
    """The block of each level that holds ``number``."""
    levels_up = F.sequence(F.lit(0), F.lit(levels - 1))
    holding = lambda level: F.struct(level.alias("level"), F.floor(number / F.pow(F.lit(2.0), level)).cast("long").alias("index"))
    return F.transform(levels_up, holding)
