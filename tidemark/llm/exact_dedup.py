"""Exact duplicates through composable polynomial fingerprints.

A text's UTF-8 bytes are the digits, base 256, of one large number; its fingerprint is that
number modulo two primes. The fingerprint of a concatenation follows from those of its parts:
each part's value, shifted by the bytes after it, adds up. So a huge document is hashed chunk
by chunk in many tasks, and the sum is the same as if it had been hashed in one piece.

Rows with equal fingerprints and lengths are only candidates. Each is compared with its group's
representative, one chunk at a time, and rows that differ form groups of their own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import numbered, unpacked, with_group_facts
from tidemark.sinks.scratch import stored

#: Two primes just below 2^61. Neither is of the form 2^k - 1, where shifts by bytes would cycle.
PRIMES = (2**61 - 31, 2**61 - 45)
CHUNK_BYTES = 1 << 20
#: Rows compared with one copy of their representative; larger groups get more copies of it.
MEMBERS = 1000


def _chunks(data: Column, chunk_bytes: int) -> Column:
    """Pieces of a binary value: an array of structs of `part` (from 0), `bytes` and `after` (bytes that follow)."""
    last = F.greatest(F.ceil(F.length(data) / chunk_bytes) - 1, F.lit(0)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(
            i.alias("part"),
            F.substring(data, i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("bytes"),
            F.greatest(F.length(data) - (i + 1) * chunk_bytes, F.lit(0)).cast("long").alias("after"),
        ),
    )


def _polynomial(primes: tuple[int, int]):
    @F.pandas_udf("h1 long, h2 long")
    def shifted(data: pd.Series, after: pd.Series) -> pd.DataFrame:
        numbers = [int.from_bytes(x, "big") for x in data]
        return pd.DataFrame(
            {
                name: [n % p * pow(256, shift, p) % p if shift else n % p for n, shift in zip(numbers, after)]
                for name, p in zip(("h1", "h2"), primes)
            },
            dtype="int64",
        )

    return shifted


def fingerprints(rows: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """`n_bytes`, `h1` and `h2` for each row of `uid`, `doc_id`, `data` (binary).

    Documents of more than one chunk are dealt out over all tasks by chunk before hashing.
    """
    shifted = _polynomial(primes)
    size = F.length("data").cast("long").alias("n_bytes")
    short = rows.where(F.length("data") <= chunk_bytes)
    short = short.select("uid", "doc_id", size, shifted("data", F.lit(0).cast("long")).alias("h"))
    huge = rows.where(F.length("data") > chunk_bytes).select("uid", "doc_id", size, F.inline(_chunks(F.col("data"), chunk_bytes)))
    summed = lambda name, p: (F.sum(F.col(f"h.{name}").cast("decimal(20,0)")) % F.lit(p)).cast("long").alias(name)
    huge = (
        huge.repartition("uid", "part")
        .select("uid", "doc_id", "n_bytes", shifted("bytes", "after").alias("h"))
        .groupBy("uid", "doc_id", "n_bytes")
        .agg(summed("h1", primes[0]), summed("h2", primes[1]))
    )
    return short.select("uid", "doc_id", "n_bytes", "h.h1", "h.h2").unionByName(huge)


def _differing(rows: DataFrame, pairs: DataFrame, chunk_bytes: int) -> DataFrame:
    """The pairs (`uid`, `head`, with `n` rows in the group) whose texts differ in some chunk."""
    parts = lambda key: F.inline(F.transform(_chunks(F.col("data"), chunk_bytes), lambda c: F.struct(c["part"].alias("part"), c["bytes"].alias(key))))
    shares = F.ceil(F.col("n") / MEMBERS)
    members = rows.join(pairs, "uid").select("uid", "head", F.pmod(F.xxhash64("uid"), shares).alias("share"), parts("own"))
    copies = pairs.select(F.col("head").alias("uid"), "n").distinct().select("uid", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    heads = rows.join(copies, "uid").select(F.col("uid").alias("head"), "share", parts("other"))
    compared = members.join(heads, ["head", "share", "part"], "left")
    return compared.where(~F.col("own").eqNullSafe(F.col("other"))).select("uid", "head").distinct()


def duplicate_groups(rows: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Groups of identical texts: `uid`, `keep_uid`, `keep_id` and `group_size` for each row of `uid`, `doc_id`, `data`.

    The row with the largest doc_id stays; among rows that share it, the one with the largest
    uid. A missing doc_id counts as smaller than any other.
    """
    open_rows = stored(fingerprints(rows, chunk_bytes, primes), "fingerprints")
    settled: list[DataFrame] = []
    while True:
        key = ["n_bytes", "h1", "h2"]
        heads = stored(open_rows.groupBy(*key).agg(F.max(F.struct("doc_id", "uid")).alias("best"), F.count("*").alias("n")), "heads")
        linked = with_group_facts(open_rows, heads, key, "n")
        linked = stored(linked.select("uid", F.col("best.uid").alias("head"), F.col("best.doc_id").alias("keep_id"), "n"), "linked")
        wrong = stored(_differing(rows, linked.where("uid != head").select("uid", "head", "n"), chunk_bytes), "differing")
        if wrong.isEmpty():
            settled.append(linked)
            break
        # Different texts with one fingerprint: the next pass compares them among themselves.
        left = linked.join(wrong, "uid", "left_anti").join(wrong.groupBy("head").agg(F.count("*").alias("gone")), "head", "left")
        settled.append(left.withColumn("n", F.col("n") - F.coalesce("gone", F.lit(0))).drop("gone"))
        open_rows = stored(open_rows.join(wrong.select("uid"), "uid"), "collided")
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    return every.select("uid", F.col("head").alias("keep_uid"), "keep_id", F.col("n").alias("group_size"))


def mark_exact_copies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Every input row and column, with `keep_id`, `group_size` and `kept`.

    Texts are equal when their bytes are; a null text equals an empty one. Exactly one row of
    each group has `kept`, also when whole rows repeat or doc_id is null. An empty table gives
    an empty result, and input columns named like the added ones are replaced.
    """
    base = numbered(docs, "exact-dedup")
    text = F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    groups = duplicate_groups(base.select("uid", F.col("doc.doc_id").alias("doc_id"), text.alias("data")), chunk_bytes, primes)
    return unpacked(
        base.join(groups, "uid"),
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.col("uid") == F.col("keep_uid"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The input without all but one row of each group of identical texts."""
    base = numbered(docs, "exact-dedup")
    text = F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    groups = duplicate_groups(base.select("uid", F.col("doc.doc_id").alias("doc_id"), text.alias("data")))
    dropped = groups.where("uid != keep_uid").select("uid")
    return unpacked(base.join(dropped.hint("merge"), "uid", "left_anti"))  # grows with the corpus: never broadcast
