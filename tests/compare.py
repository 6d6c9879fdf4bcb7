"""Compare a Spark result with the DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = ("crm_runs", "crm_pages", "crm_records", "user_records")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when both hold the same multiset of rows over the Spark column order."""
    s_names, s_rows = spark_result
    d_names, d_rows = duck_result
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        return f"columns differ: spark {s_names} duckdb {d_names}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"{sum((a - b).values())} rows only in spark, e.g. {only_s}; {sum((b - a).values())} only in duckdb, e.g. {only_d}"
