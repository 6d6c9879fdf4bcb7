"""Stored tables as parquet, one partition for each write.

A write is a batch, numbered after the first run it applies. Applying a batch again, after a stop
at any point, replaces its partition, so the table ends as if it had been applied once, and the
cost of a sync follows the new runs, not the table. In tables with a key, each row names the batch
whose row it replaces. The current rows are all rows but the replaced ones: while these are few,
reading a table moves none of its payloads. One writer per store is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.owners import owner_mapping_sql
from tidemark.schemas import CONTACTS, DEALS, OWNER_MAPPING_VIEW, SMALL_TABLES, STATE, TABLE_KEYS, TABLES, USERS

_NAME = re.compile(r"[A-Za-z_]\w*", re.ASCII)
# Within each written file, rows are ordered by these columns so that parquet min/max
# statistics let time-bounded reads skip row groups (a local sort, no shuffle).
SORT_WITHIN_FILES = {CONTACTS.table: "modified_time_utc", DEALS.table: "modified_time_utc"}
#: Up to this many replaced rows (a key of at most 100 characters and a number each) are broadcast,
#: which sends them through the driver. More are joined where the rows are.
BROADCAST_REPLACED = 50_000


class TableStore:
    """The synced tables of one namespace, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str, tables: dict[str, StructType] | None = None):
        if not _NAME.fullmatch(namespace):
            raise ValueError(f"{namespace!r} can't name a database: only letters, digits and _ can, and no digit first")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.tables = dict(tables or TABLES)

    def qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def _stored(self, table: str) -> str:
        return f"{self.qualified(table)}_batches"

    def _columns(self, table: str) -> dict[str, str]:
        """The stored columns and their types, without `batch`, which comes last."""
        columns = {f.name: f.dataType.simpleString() for f in self.tables[table].fields} | {"run_id": "bigint"}
        return columns | {"replaces": "bigint"} if table in TABLE_KEYS else columns

    def ensure_tables(self) -> TableStore:
        """Create the namespace, any missing table and the views; idempotent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        for table in self.tables:
            listed = ", ".join(f"`{name}` {kind}" for name, kind in self._columns(table).items())
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._stored(table)} ({listed}, batch BIGINT) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (batch) LOCATION '{self.root}/{table}'"
            )
        self.define_views()
        return self

    def define_views(self) -> None:
        """Define the views anew; each broadcasts the table's replaced rows while they are few."""
        counts = [
            self.batches(t).where("replaces IS NOT NULL").select(F.lit(t).alias("table")) for t in TABLE_KEYS if self.batch_ids(t)
        ]
        many = set()
        if counts:
            every = counts[0]
            for more in counts[1:]:
                every = every.unionByName(more)
            many = {r["table"] for r in every.groupBy("table").count().where(F.col("count") > BROADCAST_REPLACED).collect()}
        for table, schema in self.tables.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS {self._current(table, schema, table not in many)}")
        records = [self.qualified(e.table) for e in (CONTACTS, DEALS)]
        view = owner_mapping_sql(records, self.qualified(USERS.table))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(OWNER_MAPPING_VIEW)} AS {view}")

    def _current(self, table: str, schema: StructType, few_replaced: bool) -> str:
        stored = self._stored(table)
        if table == STATE:
            return (
                f"SELECT entity_name, max_by(last_modified_time_utc, run_id) AS last_modified_time_utc, "
                f"max_by(updated_at_utc, run_id) AS updated_at_utc FROM {stored} GROUP BY entity_name"
            )
        columns = ", ".join(f"`{f.name}`" for f in schema.fields)
        if table not in TABLE_KEYS:
            return f"SELECT {columns} FROM {stored}"
        key, hint = TABLE_KEYS[table], "BROADCAST" if few_replaced else "MERGE"
        return (
            f"SELECT /*+ {hint}(gone) */ {columns} FROM {stored} AS rows "
            f"LEFT ANTI JOIN (SELECT {key}, replaces FROM {stored} WHERE replaces IS NOT NULL) AS gone "
            f"ON rows.{key} = gone.{key} AND rows.batch = gone.replaces"
        )

    def read(self, table: str) -> DataFrame:
        """The table's current rows."""
        return self.spark.table(self.qualified(table))

    def batches(self, table: str) -> DataFrame:
        """Every stored row with `run_id` and `batch`, replaced ones too."""
        return self.spark.table(self._stored(table))

    def batch_ids(self, table: str) -> set[int]:
        """The numbers of the stored batches, from the catalog."""
        return {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self._stored(table)}").collect()}

    def replacing(self, table: str, rows: DataFrame, writing: Collection[int]) -> DataFrame:
        """``rows`` (with `run_id` and `batch`, each key once in a batch) plus the batch each one `replaces`.

        ``writing`` lists the batches that ``rows`` belong to; what they hold so far doesn't count.
        A row of an earlier run than the stored row of its key is left out.
        """
        key = TABLE_KEYS[table]
        stored_before = F.lit(None).cast("bigint")
        if self.batch_ids(table) - set(writing):
            kept = self.batches(table).where(~F.col("batch").isin(*writing))
            gone = kept.where("replaces IS NOT NULL").select(key, F.col("replaces").alias("batch"))
            current = kept.select(key, "batch", F.col("run_id").alias("_run")).join(gone, [key, "batch"], "left_anti")
            rows = rows.join(current.withColumnRenamed("batch", "_before"), key, "left").where("_run IS NULL OR _run <= run_id")
            stored_before = F.col("_before")
        if len(writing) > 1:
            stored_before = F.coalesce(F.lag("batch").over(Window.partitionBy(key).orderBy("run_id")), stored_before)
        return rows.withColumn("replaces", stored_before).drop("_before", "_run")

    def insert(self, table: str, rows: DataFrame) -> None:
        """Store ``rows``, which hold all stored columns; they replace what their batches held before."""
        rows = rows.select(*self._columns(table), "batch")
        if table in SORT_WITHIN_FILES:
            rows = rows.sortWithinPartitions("batch", SORT_WITHIN_FILES[table])
        rows.write.insertInto(self._stored(table), overwrite=True)

    def write(self, table: str, rows: DataFrame, batch: int | None = None) -> None:
        """Store ``rows``, which hold `run_id`, as one batch; without ``batch`` each run is a batch of its own.

        Rows of a table with a key are written as one batch, each key once.
        """
        rows = rows.withColumn("batch", F.col("run_id") if batch is None else F.lit(batch).cast("bigint"))
        if table in TABLE_KEYS:
            rows = self.replacing(table, rows, [batch])
        elif batch is None:
            rows = rows.hint("rebalance", "batch")
        elif table in SMALL_TABLES:
            rows = rows.coalesce(1)
        self.insert(table, rows)
