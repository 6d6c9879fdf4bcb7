"""Owner analytics over the synced contacts, deals and users tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.jobs.common import replay
from tidemark.operators.owners import owner_union as union_of_owners
from tidemark.plans.replay import Replay
from tidemark.schemas import CONTACTS, DEALS, USERS
from tidemark.sinks.scratch import stored

STORED_SINCE = "2024-02-20 00:00:00"


def _tables(r: Replay) -> tuple[DataFrame, DataFrame, DataFrame]:
    return r.batch_rows(CONTACTS.module), r.batch_rows(DEALS.module), r.batch_rows(USERS.module)


def _records(r: Replay) -> DataFrame:
    contacts, deals, _ = _tables(r)
    return contacts.select(F.lit(CONTACTS.module).alias("module"), "*").unionByName(
        deals.select(F.lit(DEALS.module).alias("module"), "*")
    )


def owner_union(spark: SparkSession, path: str) -> DataFrame:
    """Distinct (owner_id, owner_name) pairs the synced contacts and deals carry."""
    contacts, deals, _ = _tables(replay(spark, path, parse_once=True))
    return union_of_owners(contacts, deals)


def owner_name_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Owners named in more than one way, with the sorted names and the directory's name."""
    r = replay(spark, path, parse_once=True)
    contacts, deals, users = _tables(r)
    pairs = union_of_owners(contacts, deals)
    per_owner = pairs.groupBy("owner_id").agg(
        F.count("*").alias("names"),
        F.array_sort(F.collect_list("owner_name")).alias("name_list"),
    ).filter(F.col("names") >= 2)
    directory = users.select(F.col("record_id").alias("owner_id"), F.col("full_name").alias("directory_name"))
    return per_owner.join(directory, "owner_id", "left").select("owner_id", "names", "name_list", "directory_name")


def owner_record_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored contacts and deals per owner, with the directory's name and email when known."""
    r = replay(spark, path, parse_once=True)
    records = _records(r)
    _, _, users = _tables(r)
    per_owner = records.groupBy("owner_id").agg(
        F.count_if(F.col("module") == CONTACTS.module).alias("contacts"),
        F.count_if(F.col("module") == DEALS.module).alias("deals"),
        F.max("owner_name").alias("_any_name"),
    )
    directory = users.select(F.col("record_id").alias("owner_id"), F.col("full_name").alias("_full_name"), "email")
    out = per_owner.join(directory, "owner_id", "left")
    return out.select(
        "owner_id", "contacts", "deals", (F.col("contacts") + F.col("deals")).alias("total"),
        F.coalesce(F.col("_full_name"), F.col("_any_name")).alias("display_name"), "email",
    )


def unmatched_owners(spark: SparkSession, path: str) -> DataFrame:
    """Owners with no directory entry, and how many stored records each holds."""
    r = replay(spark, path, parse_once=True)
    records = _records(r).filter(F.col("owner_id").isNotNull())
    _, _, users = _tables(r)
    orphans = records.join(users.select(F.col("record_id").alias("owner_id")), "owner_id", "left_anti")
    return orphans.groupBy("owner_id").agg(
        F.count_if(F.col("module") == CONTACTS.module).alias("contacts"),
        F.count_if(F.col("module") == DEALS.module).alias("deals"),
        F.max("owner_name").alias("any_name"),
    )


def disabled_owner_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored records whose owner's directory status is not active."""
    r = replay(spark, path, parse_once=True)
    _, _, users = _tables(r)
    owners = users.select(F.col("record_id").alias("owner_id"), "status")
    joined = _records(r).join(owners, "owner_id")
    inactive = F.coalesce(F.lower(strip(F.col("status"))) != "active", F.lit(True))
    return joined.filter(inactive).select("module", "record_id", "owner_id", "status")


def stored_changed_since(spark: SparkSession, path: str, since: str = STORED_SINCE) -> DataFrame:
    """Stored contacts and deals modified at or after ``since``; undated rows are left out."""
    records = stored(_records(replay(spark, path)), "current-records")
    return records.filter(F.col("modified_time_utc") >= F.lit(since).cast("timestamp_ntz"))
