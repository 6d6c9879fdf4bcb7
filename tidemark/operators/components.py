"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node reachable) for every node in links `a`, `b`.

    Nodes are numbers or texts; texts compare by code point. Alternates two steps until nothing
    changes: every node hands its larger neighbours to its smallest one, then every node hands its
    smaller neighbours to the smallest. Each step is an aggregation and a join on links only,
    written out, so no component is gathered in one task.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        large = stored(large, "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = stored(small.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct(), "links")
        total = lambda column: F.sum(F.xxhash64(column).cast("decimal(20,0)"))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))"), total("lo")).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("lo").alias("node")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))


def linked_by_values(values: DataFrame) -> DataFrame:
    """`node` and `root` for the nodes that share a `value` with another one, directly or through others.

    ``values`` has a row for each `node` and `value` it holds. Every node is linked to the
    smallest that holds the value, so a value that many share gives no pairs among them.
    """
    values = stored(values.distinct(), "values")
    least = values.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected_components(values.join(least, "value").select(F.col("node").alias("a"), "b"))
