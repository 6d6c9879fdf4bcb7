"""Near-duplicates by SimHash, found through a hierarchical index in Gray order.

Fingerprints that follow each other in Gray-code order share most of their leading bits. The
index sorts them so, cuts the order into blocks, and puts over each block a tree whose nodes
hold the bits on which everything below agrees and no node above has settled. A search adds up
the differences node by node and leaves a whole group as soon as they exceed the distance.

Of four equal parts of two fingerprints that differ in three bits, one part is equal. So there is
an index for each part, over fingerprints turned until that part leads, and only blocks with
equal leading bits meet. Every fingerprint is sent a fixed number of times. Each pair of blocks
reports a spanning forest of the links it finds, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import merge_labels
from tidemark.llm.rows import numbered, unpacked, with_group_facts
from tidemark.operators.components import connected_components
from tidemark.sinks.scratch import stored

#: Fingerprints in one block of the index, and children of one node.
BLOCK_ROWS = 1 << 12
FAN_OUT = 8
#: Queries that walk the index together, and shingles hashed together: they bound a task's memory.
QUERY_ROWS = 1 << 10
SHINGLE_ROWS = 1 << 16

#: A-Z to a-z; every other byte stays. bytes.split() then cuts at the six ASCII white-space bytes.
_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))


def _fingerprint(text: str, words_per_shingle: int) -> int:
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(starts), SHINGLE_ROWS):
        part = zip(starts[lo : lo + SHINGLE_ROWS], ends[lo : lo + SHINGLE_ROWS])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Letters A-Z count as a-z. Fewer words than a shingle holds make one shingle; none give 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([_fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def _gray_rank(value: Column) -> Column:
    """Where a 64-bit value stands in Gray-code order, as a long that sorts like it."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value.bitwiseXOR(F.lit(-(2**63)))


def _turned(value: Column, bits: int) -> Column:
    """A 64-bit value turned to the left."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def _tree(leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the top down, each the masks and patterns of its nodes; the last are the leaves."""
    ones, zeros = leaves, ~leaves
    shared = [(ones, zeros)]
    while len(ones) > FAN_OUT:
        cuts = np.arange(0, len(ones), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
        shared.append((ones, zeros))
    levels, above = [], np.zeros(len(ones), dtype=np.uint64)
    for depth, (ones, zeros) in enumerate(reversed(shared)):
        if depth:
            above = np.repeat(above, FAN_OUT)[: len(ones)]
        agreed = ones | zeros
        levels.append((agreed & ~above, ones))
        above = agreed
    return levels


def _search(levels: list, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and leaves at most `distance` bits apart."""
    top = len(levels[0][0])
    query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
    differing = np.zeros(len(query), dtype=np.uint8)
    for depth, (mask, pattern) in enumerate(levels):
        if depth:
            width = len(mask)
            node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            query, differing = np.repeat(query, FAN_OUT), np.repeat(differing, FAN_OUT)
            real = node < width
            query, node, differing = query[real], node[real], differing[real]
        differing = differing + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
        near = differing <= distance
        query, node, differing = query[near], node[near], differing[near]
    return query, node


def _links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two blocks (or within one, if they are the same)."""
    every = np.concatenate([left, right])
    label, levels = np.arange(len(every)), _tree(right)
    for lo in range(0, len(left), QUERY_ROWS):
        query, leaf = _search(levels, left[lo : lo + QUERY_ROWS], distance)
        merge_labels(label, query + lo, leaf + len(left))
    child = np.flatnonzero(every != every[label])
    return every[child], every[label[child]]


def linked_fingerprints(distinct: DataFrame, distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints `fp` at most `distance` bits apart."""
    rows = distinct.count()
    width = 64 // (distance + 1)
    bits = min(max(ceil(log2(max(rows, 1) / block_rows)), 1), width, 24)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cut a sorted run into blocks of one index that share their leading bits."""
        number = 0
        for batch in batches:
            values = batch["fp"].to_numpy().view(np.uint64)
            lead = (values >> np.uint64(64 - bits)).astype(np.int64) | batch["turn"].to_numpy(np.int64) << 32
            cuts = np.flatnonzero(np.diff(lead)) + 1
            out = []
            for lo, hi in zip([0, *cuts], [*cuts, len(values)]):
                for at in range(lo, hi, block_rows):
                    out.append((int(lead[lo]), int(batch["task"].iloc[0]) << 32 | number, values[at : min(hi, at + block_rows)].tobytes()))
                    number += 1
            yield pd.DataFrame(out, columns=["lead", "block", "fps"])

    turned = distinct.select(F.posexplode(F.array(*[_turned(F.col("fp"), n * width) for n in range(distance + 1)])).alias("turn", "fp"))
    order = ["turn", _gray_rank(F.col("fp"))]
    ordered = turned.repartitionByRange(max(1, ceil(rows / block_rows)), *order).sortWithinPartitions(*order)
    made = stored(ordered.withColumn("task", F.spark_partition_id()).mapInPandas(blocks, "lead long, block long, fps binary"), "gray-blocks")

    left = made.select("lead", F.col("block").alias("left_block"), F.col("fps").alias("left_fps"))
    pairs = left.join(made, "lead").where("block >= left_block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lead, a, b in zip(batch["lead"], batch["left_fps"], batch["fps"]):
                back = np.uint64((lead >> 32) * width)
                found = _links(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), distance)
                a, b = (x >> back | x << np.uint64(64) - back if back else x for x in found)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.repartition("left_block", "block").select("lead", "left_fps", "fps").mapInPandas(search, "a long, b long")


def similar_groups(rows: DataFrame, distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`component_id` and `head` for each row of `uid`, `doc_id`, `fp`.

    Rows belong together when a chain of fingerprints, each at most `distance` bits from the
    next, connects them. `component_id` is the smallest doc_id of the group, `head` the uid of
    the row that carries it (the smallest uid among several).
    """
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "uid")).alias("least")
    distinct = stored(rows.groupBy("fp").agg(least, F.count("*").alias("copies")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct.select("fp"), distance, block_rows))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    rooted = stored(rooted, "rooted-fingerprints")
    heads = stored(rooted.groupBy("root").agg(F.min("least").alias("first"), F.count("*").alias("prints")), "group-heads")
    named = with_group_facts(rooted, heads, ["root"], "prints")
    named = stored(named.select("fp", "copies", F.col("first.doc_id").alias("component_id"), F.col("first.uid").alias("head")), "named-fingerprints")
    return with_group_facts(rows, named, ["fp"], "copies").drop("copies")


def _grouped(base: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    print_of = fingerprint(F.col("doc.text"), words_per_shingle).alias("fp")
    rows = stored(base.select("uid", F.col("doc.doc_id").alias("doc_id"), print_of), "simhash")
    return similar_groups(rows, distance).select("uid", "fp", "component_id", "head")


def mark_near_copies(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """Every input row and column, with `fingerprint` (16 hex digits), `component_id` and `kept`.

    One row of each group has `kept`: the one whose doc_id is the component's, also when rows
    repeat or doc_id is null (null only names a group without any doc_id). Null, empty and blank
    texts share fingerprint zero. An empty table gives an empty result, and input columns named
    like the added ones are replaced.
    """
    base = numbered(docs, "near-dedup")
    return unpacked(
        base.join(_grouped(base, words_per_shingle, distance), "uid"),
        fingerprint=F.lower(F.lpad(F.hex("fp"), 16, "0")),
        component_id=F.col("component_id"),
        kept=F.col("uid") == F.col("head"),
    )


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """The input without all but one row of each group that `mark_near_copies` finds."""
    base = numbered(docs, "near-dedup")
    dropped = _grouped(base, words_per_shingle, distance).where("uid != head").select("uid")
    return unpacked(base.join(dropped.hint("merge"), "uid", "left_anti"))  # grows with the corpus: never broadcast
