"""A uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

In a uniformly random order of all rows, the number of rows that a given partition sends to a
given shard follows a multivariate hypergeometric distribution. So those numbers are drawn
first. Each partition then permutes its own rows to decide which of them go where, the rows
are exchanged, and each shard is permuted again, in blocks that rows fall into at random.

The matrix is never held as a whole. Its rows are drawn by splitting the partitions in halves:
every task repeats the few draws that lead to its own row, from the same seeds.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.rows import numbered, unpacked

#: Rows that one task permutes after the exchange. Larger shards consist of several blocks.
BLOCK_ROWS = 1 << 17
#: Rows up to which numpy draws hypergeometric numbers itself.
NUMPY_ROWS = 10**9
#: Row numbers hold the partition above this bit and the place in it below.
PLACE_BITS = 33


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of `taken` rows, drawn from `good` + `bad`, are good ones."""
    total = good + bad
    if total < NUMPY_ROWS:
        return int(rng.hypergeometric(good, bad, taken))
    mean = taken * good / total
    reach = 20 * sqrt(mean * (bad / total) * ((total - taken) / total)) + 20
    k = np.arange(max(0, taken - bad, int(mean - reach)), min(good, taken, int(mean + reach)) + 1, dtype=float)
    steps = np.log(good - k[:-1]) + np.log(taken - k[:-1]) - np.log(k[1:]) - np.log(bad - taken + k[1:])
    odds = np.concatenate([[0.0], np.cumsum(steps)])
    up_to = np.cumsum(np.exp(odds - odds.max()))
    return int(k[np.searchsorted(up_to, rng.random() * up_to[-1])])


def matrix_row(counts: np.ndarray, columns: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """How many rows a partition sends to each column; `counts` and `columns` have the same sum."""
    lo, hi, columns = 0, len(counts), columns.copy()
    while hi - lo > 1:
        middle = (lo + hi) // 2
        rng = np.random.default_rng([seed, lo, hi])
        left, total = int(counts[lo:middle].sum()), int(columns.sum())
        taken = np.zeros_like(columns)
        for i, size in enumerate(columns.tolist()):
            taken[i] = _draw(rng, size, total - size, left) if left else 0
            total, left = total - size, left - int(taken[i])
        if partition < middle:
            columns, hi = taken, middle
        else:
            columns, lo = columns - taken, middle
    return columns


def shard(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every input row and column with `shard` and `slot`, its place there, gapless from 0.

    All orders are equally likely, and shard sizes differ by one row at most. Rows are dealt as
    rows: equal ones may part, and nulls or long texts make no difference. The same input files
    and seed give the same result. With fewer rows than shards, the last shards stay empty.
    Input columns named like the added ones are replaced.
    """
    base = numbered(docs, "sharding")
    partition = F.shiftright("uid", PLACE_BITS)
    rows = base.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    names, counts = np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=np.int64)

    number = np.arange(shards)
    columns = int(counts.sum()) // shards + (number < int(counts.sum()) % shards)
    dealt: dict[int, np.ndarray] = {}

    def shards_of(partition: int) -> np.ndarray:
        """The shard of each row of a partition, by its place there."""
        if partition not in dealt:
            dealt.clear()
            sent = matrix_row(counts, columns, int(np.searchsorted(names, partition)), seed)
            order = np.random.default_rng([seed, 1, partition])
            dealt[partition] = order.permutation(np.repeat(number, sent))
        return dealt[partition]

    @F.pandas_udf("int")
    def destination(uids: pd.Series) -> pd.Series:
        partitions, places = uids.to_numpy() >> PLACE_BITS, uids.to_numpy() & ((1 << PLACE_BITS) - 1)
        shard = np.empty(len(uids), dtype=np.int32)
        for partition in np.unique(partitions):
            own = partitions == partition
            shard[own] = shards_of(int(partition))[places[own]]
        return pd.Series(shard)

    blocks = max(1, ceil(int(columns.max()) / block_rows))
    block = F.pmod(F.xxhash64("uid", F.lit(seed), F.lit("block")), F.lit(blocks))
    to_shard = lambda rows: rows.withColumn("to", destination("uid")).withColumn("block", block)
    # Where each block starts follows from the sizes of those before it; this pass reads row numbers only.
    sizes = to_shard(base.select("uid")).groupBy("to", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("to").orderBy("block")) - F.col("n")
    starts = sizes.select("to", "block", before.alias("start"))
    again = Window.partitionBy("to", "block").orderBy(F.xxhash64("uid", F.lit(seed)), "uid")
    placed = to_shard(base).withColumn("place", F.row_number().over(again) - 1).join(starts, ["to", "block"])
    return unpacked(placed, shard=F.col("to"), slot=F.col("start") + F.col("place"))
