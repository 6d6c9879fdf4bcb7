"""Owner mapping: who owns the stored records, and what is their email."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def owner_union(*record_tables: DataFrame) -> DataFrame:
    """Distinct (owner_id, owner_name) pairs of rows with an owner id, across all tables.

    Names compare exactly (case, trailing spaces, Unicode forms) and NULL names
    equal each other. Each table is reduced before the union so the distinct
    runs as a partial aggregate on every side.
    """
    pairs = [t.select("owner_id", "owner_name").filter(F.col("owner_id").isNotNull()).distinct() for t in record_tables]
    out = pairs[0]
    for p in pairs[1:]:
        out = out.unionByName(p)
    return out.distinct()


def owner_mapping_sql(record_tables: Sequence[str], users: str) -> str:
    """SQL for a view that names every owner seen in any of the tables.

    Each pair of owner id and name seen on records gives one row, so an owner seen under two
    names gives two. The user directory's name, even an empty one, comes before the records'.
    """
    seen = " UNION ALL ".join(f"SELECT owner_id, owner_name FROM {table}" for table in record_tables)
    return f"""
        WITH seen AS (SELECT DISTINCT * FROM ({seen}) WHERE owner_id IS NOT NULL),
             directory AS (SELECT record_id AS owner_id, full_name, email FROM {users})
        SELECT owner_id, ifnull(full_name, owner_name) AS owner_name, email
        FROM seen LEFT JOIN directory USING (owner_id)"""
