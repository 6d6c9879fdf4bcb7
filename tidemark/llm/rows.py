"""Row identity for tables whose own keys may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.scratch import stored

#: Groups with more than one in so many of all rows are too large to be shuffled to one task.
LARGE = 10_000


def numbered(docs: DataFrame, purpose: str) -> DataFrame:
    """The table as `uid` (a unique number) and `doc` (a struct of all its columns).

    The numbers are written with the rows, so they stay the same however often a task runs,
    and no input column can clash with the columns an operator works with.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return stored(docs.select(F.monotonically_increasing_id().alias("uid"), row.alias("doc")), purpose)


def with_group_facts(rows: DataFrame, facts: DataFrame, key: list[str], size: str) -> DataFrame:
    """Each row with what `facts` says of its group: one stored row for each `key`, with the group's `size`.

    One group may hold a third of all rows. Those with more than one row in `LARGE`, and so fewer
    than `LARGE` groups, are broadcast, and their rows stay where they are. The others are shuffled.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total / LARGE
    large = F.broadcast(facts.where(is_large))
    rest = rows.join(F.broadcast(facts.where(is_large).select(*key)), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(facts.where(~is_large).hint("merge"), key))


def unpacked(frame: DataFrame, **added: Column) -> DataFrame:
    """The original columns of `doc`, then `added`; an added column replaces a namesake (in any case)."""
    taken = {name.lower() for name in added}
    kept = [F.col(f"doc.`{f.name}`").alias(f.name) for f in frame.schema["doc"].dataType if f.name.lower() not in taken]
    return frame.select(*kept, *[column.alias(name) for name, column in added.items()])
