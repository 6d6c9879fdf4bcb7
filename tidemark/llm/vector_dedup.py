"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors, the pivots, describe every vector by the order of the nearest ones. Vectors
with nearly the same direction see nearly the same pivots close by. An inverted list for each
pair of pivots holds the vectors that have both among their very nearest. Vectors that meet in a
list count the pivots they share, and only those that share enough get their exact cosine
computed. The number of pivots grows with the table, so that the lists stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import merge_labels
from tidemark.llm.rows import numbered, unpacked, with_group_facts
from tidemark.operators.components import connected_components
from tidemark.sinks.scratch import stored

#: The number of pivots is the square root of the number of vectors, within these bounds.
PIVOTS = (64, 2048)
#: Vectors looked at for each pivot, and the pivots' greatest cosine with each other.
SAMPLE = 8
PIVOT_COSINE = 0.8
#: How many of the nearest pivots describe a vector, and how many of them two vectors must share.
NEAREST = 12
SHARED = 5
#: How many of the nearest pivots form the pairs that name a vector's lists.
LEADING = 5
#: Vectors of one list that a task compares with as many others, and entries of short lists that share a task.
BLOCK_ROWS = 2048
TASK_ROWS = 8192


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares of very large or small numbers leave the range of doubles
    return found / np.sqrt(np.einsum("ij,ij->i", found, found))[:, None]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zeros, and no null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Unit vectors far from each other, from a sample that depends on the vectors alone."""
    wanted = min(max(isqrt(vectors.count()), PIVOTS[0]), PIVOTS[1])
    sample = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE * wanted).toPandas()
    if not len(sample):
        return np.zeros((0, 0))
    units = _unit(sample["vector"])
    pivots, n = np.zeros((wanted, units.shape[1])), 0
    for unit in units:
        if n < wanted and (not n or (pivots[:n] @ unit).max() < PIVOT_COSINE):
            pivots[n] = unit
            n += 1
    return pivots[:n]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pivots of each row of `a` the same row of `b` has too."""
    return (a[:, :, None] == b[:, None, :]).any(axis=2)


def _similar(rows: pd.DataFrame, near: np.ndarray, unit: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of similar pairs among rows sorted by list, each pair in the first list that both are in."""
    lists = rows[["label", "p", "q", "i", "j"]]
    size = lists.groupby(list(lists), sort=False)["p"].transform("size").to_numpy()
    first = np.r_[True, (lists.to_numpy()[1:] != lists.to_numpy()[:-1]).any(axis=1)]
    end = np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0)) + size
    p, q, own = (rows[c].to_numpy() for c in ("p", "q", "own"))
    across = rows["i"].to_numpy() != rows["j"].to_numpy()
    leading = near[:, :LEADING]
    row = np.arange(len(rows))
    for step in range(1, int(size.max())):
        row = row[row + step < end[row]]
        a = row[(own[row] != own[row + step]) == across[row]]
        before = _common(leading[a], leading[a + step]) & (leading[a] < q[a][:, None])
        a = a[before.sum(axis=1) == (p[a] < q[a])]
        a = a[_common(near[a], near[a + step]).sum(axis=1) >= min(SHARED, near.shape[1])]
        a = a[np.einsum("ij,ij->i", unit[a], unit[a + step]) >= cosine]
        if len(a):
            yield a, a + step


def links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Similar pairs among distinct `node`, `label`, `vector`, `copies`, summed up.

    Rows with `n_links` add to a node's number of links, `copies` counted. Rows with `other` are
    links enough to connect all that belong together.
    """
    pivots = choose_pivots(vectors)
    width = min(NEAREST, len(pivots))
    pairs = list(combinations(range(min(LEADING, width)), 2)) or [(0, 0)]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit(batch["vector"])
                near = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :width].astype(np.int16)
                leading = np.sort(near[:, :LEADING], axis=1).astype(np.int64)
                lists = np.stack([leading[:, a] << 32 | leading[:, b] for a, b in pairs], axis=1)
                yield pd.DataFrame({
                    "node": batch["node"], "label": batch["label"], "copies": batch["copies"],
                    "near": [x.tobytes() for x in near], "lists": lists.tolist(), "unit": [x.tobytes() for x in unit],
                })

    described = vectors.mapInPandas(describe, "node long, label string, copies long, near binary, lists array<long>, unit binary")
    described = stored(described, "pivot-permutations")
    lists = described.select("label", F.explode("lists").alias("list")).groupBy("label", "list").agg(F.count("*").alias("n")).where("n > 1")
    lists = stored(lists.select("label", "list", "n", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts")), "pivot-lists")
    tasks = (lists.agg(F.sum("n")).first()[0] or 0) // TASK_ROWS + 1
    entries = described.select("*", F.explode("lists").alias("list")).drop("lists").join(lists, ["label", "list"])
    # A long list is cut into parts, and each part meets itself and every later one in a task of its own.
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("own")
    dealt = entries.select("*", own, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("partner"))
    dealt = dealt.select("*", F.least("own", "partner").alias("i"), F.greatest("own", "partner").alias("j"))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("label", "list"), F.lit(tasks))).otherwise(F.xxhash64("label", "list", "i", "j"))
    p, q = F.shiftright("list", 32).cast("int").alias("p"), F.col("list").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("q")
    dealt = dealt.select(task.alias("task"), "label", p, q, "i", "j", "own", "node", "copies", "near", "unit")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "p", "q", "i", "j", "node"])
        near = np.frombuffer(b"".join(rows["near"]), np.int16).reshape(len(rows), -1)
        unit = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        n, label = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for a, b in _similar(rows, near, unit, cosine):
            n[a] += copies[b]
            n[b] += copies[a]
            merge_labels(label, a, b)
        linked = np.flatnonzero(n)
        return pd.DataFrame({"node": node[linked], "n_links": n[linked], "other": node[label[linked]]})

    return dealt.groupBy("task").applyInPandas(compare, "node long, n_links long, other long")


def mark_similar_vectors(table: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Every input row and column with `n_links`, `component_id` and `kept`.

    Vectors (`embedding`) link when their labels are equal and not null and their cosine, in
    double precision, is at least `cosine`. `n_links` counts the other rows linked directly,
    `component_id` is the smallest vec_id reachable, and `kept` marks the row that has it. A row
    without a label or a usable direction links with nothing and stays, and vectors of different
    lengths don't link. Equal vectors of one
    label link, also in repeated rows; of rows that share the smallest vec_id one is kept. Input
    columns named like the added ones are replaced.
    """
    base = numbered(table, "vector-dedup")
    vector = F.col("doc.embedding").cast("array<double>")
    rows = base.select("uid", F.col("doc.vec_id").alias("vec_id"), F.col("doc.label").cast("string").alias("label"), vector.alias("vector"))
    valid = rows.where(usable(F.col("vector")) & F.col("label").isNotNull())
    first = F.min(F.struct(F.col("vec_id").isNull().alias("missing"), "vec_id", "uid")).alias("first")
    distinct = valid.groupBy("label", F.size("vector").alias("dimensions"), "vector").agg(F.count("*").alias("copies"), first)
    distinct = stored(distinct.withColumn("node", F.col("first.uid")), "distinct-vectors")

    # Vectors of different lengths never meet: the length is part of their label. Zeros even them out for the pivots.
    longest = distinct.agg(F.max("dimensions")).first()[0] or 0
    even = F.concat("vector", F.array_repeat(F.lit(0.0), longest - F.col("dimensions"))).alias("vector")
    group = F.concat_ws(":", "dimensions", "label").alias("label")
    found = stored(links(distinct.select("node", group, even, "copies"), cosine), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = distinct.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    joined = stored(joined, "rooted-vectors")
    heads = stored(joined.groupBy("root").agg(F.min("first").alias("head"), F.count("*").alias("vectors")), "group-heads")
    total = (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    named = stored(with_group_facts(joined, heads, ["root"], "vectors").select("label", "vector", "copies", total, "head"), "named-vectors")
    groups = with_group_facts(valid, named, ["label", "vector"], "copies").select("uid", "n_links", "head")
    alone = F.col("head").isNull()
    return unpacked(
        base.join(groups, "uid", "left"),
        n_links=F.coalesce("n_links", F.lit(0)).cast("long"),
        component_id=F.when(alone, F.col("doc.vec_id")).otherwise(F.col("head.vec_id")),
        kept=alone | (F.col("uid") == F.col("head.uid")),
    )
