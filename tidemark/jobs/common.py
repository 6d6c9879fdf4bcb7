"""Shared plumbing for the runnable jobs: landing, scratch space and stores."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession

from tidemark.plans.replay import Replay
from tidemark.sinks.scratch import shared_folder
from tidemark.sinks.tables import TableStore
from tidemark.sources.landing import Landing, read_landing

LOOKBACK_MINUTES = 5


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A fresh, empty store for one job run, under the session's checkpoint folder."""
    token = uuid.uuid4().hex[:12]
    return TableStore(spark, f"{shared_folder(spark)}/tidemark/{purpose}-{token}", f"tm_{purpose}_{token}").ensure_tables()


def landing(spark: SparkSession, path: str) -> Landing:
    return read_landing(spark, path)


def replay(spark: SparkSession, path: str, parse_once: bool = False, extra: dict[str, Column] | None = None) -> Replay:
    """The pure replay of every landed job, from empty tables."""
    return Replay(read_landing(spark, path), LOOKBACK_MINUTES, parse_once=parse_once, extra=extra)
