"""A Merkle tree over a corpus, with a proof for every row.

Rows are the leaves of one tree per source; the sources' roots are the leaves of a last tree.
Leaves are dealt out in aligned blocks of one power of the fanout. Each block hashes its own
subtree. Then the blocks exchange roots as in a butterfly: in every round a block fetches the
roots of its sibling groups, each from another member, and hashes the next ancestor itself. After
the last round each block knows the root and the upper part of all its proofs; nothing is
handed down again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sinks.scratch import stored

FANOUT = 3
#: Levels that a block hashes by itself: it has at most FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
STEP = "struct<before:string,after:string>"


def digest(values: Sequence[Column]) -> Column:
    """The SHA-256 of a row's values: `-` for a missing one, else its length in UTF-8 bytes, `:` and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _hashed(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: _hashed(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf up, left to right."""
    return _hashed(_joined(F.transform(proof, lambda step: F.concat(step["before"], step["after"]))))


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with each one's `index` in its `tree` and the tree's number of `leaves`; no task sees a whole tree."""
    by = ["tree", *order]
    sorted_rows = leaves.repartitionByRange(*by).sortWithinPartitions(*by)
    place = F.monotonically_increasing_id()
    rows = stored(sorted_rows.withColumn("place", place), "leaves").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves")
    )
    return rows.join(parts, ["tree", "part"]).withColumn("index", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _parents(nodes: Column) -> Column:
    """The digests of each run of nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: _hashed(_joined(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)))))


def _levels(blocks: DataFrame) -> DataFrame:
    """Add the nodes of every level of each block's subtree: `level0` (its leaves) to `level7` (one node)."""
    blocks = blocks.withColumn("level0", F.col("rows.leaf"))
    for level in range(BLOCK_LEVELS):
        nodes = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(_finished(level), nodes).otherwise(_parents(nodes)))
    return blocks


def _finished(level: int) -> Column:
    """A tree of one block ends where one node remains; in others every block reaches the same level."""
    return (F.size(f"level{level}") == 1) & (F.col("leaves") <= FANOUT**BLOCK_LEVELS)


def _siblings(nodes: Column, place: Column) -> Column:
    """The proof step of the node at ``place``: its run's other nodes, before and after it."""
    first = F.floor(place / FANOUT).cast("int") * FANOUT
    before, after = F.slice(nodes, first + 1, place - first), F.slice(nodes, place + 2, first + FANOUT - 1 - place)
    return F.struct(_joined(before).alias("before"), _joined(after).alias("after"))


def _lower_proof(place: Column) -> Column:
    steps = [
        F.when(~_finished(level), _siblings(F.col(f"level{level}"), F.floor(place / FANOUT**level).cast("int"))) for level in range(BLOCK_LEVELS)
    ]
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _exchanged(blocks: DataFrame) -> DataFrame:
    """Blocks (`tree`, `block`, `blocks`, `node`) with the root of their tree as `node` and the `upper` part of their proofs."""
    blocks = stored(blocks.withColumn("upper", F.array().cast(f"array<{STEP}>")), "block-roots")
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        groups = F.ceil(F.col("blocks") / span)
        group = F.floor(F.col("block") / span)
        first = F.floor(group / FANOUT) * FANOUT
        members = lambda g: F.least(F.lit(span), F.col("blocks") - g * span)
        # Any member of a group knows its root; those who ask are spread over all of them.
        ask = F.transform(
            F.sequence(first, F.least(first + FANOUT, groups) - 1),
            lambda g: F.struct(g.alias("group"), (g * span + F.col("block") % members(g)).alias("member")),
        )
        asking = blocks.where(groups > 1).select("tree", "block", group.alias("own"), F.inline(ask))
        known = blocks.select("tree", F.col("block").alias("member"), "node")
        run = asking.join(known, ["tree", "member"]).groupBy("tree", "block", "own").agg(F.sort_array(F.collect_list(F.struct("group", "node"))).alias("run"))
        part = lambda keep: _joined(F.transform(F.filter("run", keep), lambda x: x["node"]))
        step = F.struct(part(lambda x: x["group"] < F.col("own")).alias("before"), part(lambda x: x["group"] > F.col("own")).alias("after"))
        heard = run.select("tree", "block", _hashed(part(lambda x: F.lit(True))).alias("parent"), F.array(step).alias("step"))
        blocks = blocks.join(heard, ["tree", "block"], "left").select(
            "tree", "block", "blocks", F.coalesce("parent", "node").alias("node"),
            F.when(F.col("step").isNull(), F.col("upper")).otherwise(F.concat("upper", "step")).alias("upper"),
        )
        blocks = stored(blocks, "block-roots")
        span *= FANOUT
    return blocks


def _grown(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves in blocks, and each block's root and upper proof."""
    size = FANOUT**BLOCK_LEVELS
    ranked = _ranked(leaves, order)
    rest = [c for c in ranked.columns if c not in ("tree", "leaves", "index")]
    blocks = ranked.groupBy("tree", F.floor(F.col("index") / size).alias("block")).agg(
        F.first("leaves").alias("leaves"), F.sort_array(F.collect_list(F.struct("index", *rest))).alias("rows")
    )
    blocks = stored(blocks, "leaf-blocks")
    roots = _levels(blocks).select("tree", "block", F.ceil(F.col("leaves") / size).alias("blocks"), F.col(f"level{BLOCK_LEVELS}")[0].alias("node"))
    return blocks, _exchanged(roots)


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with `subroot` (of their source), `root` (of all) and `proof`.

    ``leaves`` has `source`, `doc_id` and `leaf` (see :func:`digest`), and may have more columns,
    which are kept. A proof lists, from the leaf up, the digests before and after the node among
    its siblings; :func:`fold` leads from leaf and proof to the root. Leaves are ordered by doc_id
    (nulls first, ties by digest, so repeated rows are leaves of their own), sources by their
    bytes, a null source first. An empty table gives an empty result.
    """
    names = leaves.columns
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n"))  # sorts as the sources do
    row = F.struct(*[F.col(f"`{name}`") for name in names]).alias("row")
    blocks, roots = _grown(leaves.select(tree.alias("tree"), "doc_id", "leaf", row), ["doc_id", "leaf"])

    sources = roots.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    source_blocks, top = _grown(sources, ["name"])
    top = _with_proofs(source_blocks, top).select(F.col("row.name").alias("tree"), "node", F.col("proof").alias("top"))
    top = top.withColumnRenamed("node", "root")
    upper = roots.join(top, "tree").select("tree", "block", "node", "root", F.concat("upper", "top").alias("upper"))
    found = _with_proofs(blocks, upper)
    kept = [F.col(f"row.row.`{name}`").alias(name) for name in names if name.lower() not in ("subroot", "root", "proof")]
    return found.select(*kept, F.col("node").alias("subroot"), "root", "proof")


def _with_proofs(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """One row per leaf: `row`, its `proof`, and the columns of ``roots``."""
    known = [c for c in roots.columns if c not in ("tree", "block", "upper", "blocks")]
    proved = F.transform("rows", lambda row, place: F.struct(row.alias("row"), F.concat(_lower_proof(place), F.col("upper")).alias("proof")))
    return _levels(blocks.join(roots, ["tree", "block"])).select(*known, F.inline(proved))
