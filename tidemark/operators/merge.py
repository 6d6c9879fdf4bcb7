"""Keyed merges: last arrival wins, matched rows are replaced whole, nothing is deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_write_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep, per key, the row that arrived last (greatest ``order``), whatever its times.

    ``row_number() == 1`` lets the planner insert a partial top-1 before the
    shuffle, so a hot key is reduced inside each map task first.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``source``, plus every ``source`` row.

    ``source`` must already hold one row per key. Columns are matched by name.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))
