"""Intermediate tables in storage that every executor can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Folders named since each `stored_alone` that is still at work began, the innermost last.
_named: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse folder when none is set.

    On a cluster a warehouse on a machine's own disk is refused: other machines can't read it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name nobody else uses, under the shared folder."""
    path = f"{shared_folder(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"
    if _named:
        _named[-1].append(path)
    return path


def _written(frame: DataFrame, path: str, by: str | None = None) -> DataFrame:
    frame.write.parquet(path, partitionBy=by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Write a frame once and read it back, with a partition for each value of the column `by`.

    What follows starts from files: a lost executor costs a re-read, not a recomputation, and
    values such as generated row numbers stay as they were written.
    """
    return _written(frame, scratch_folder(frame.sparkSession, purpose), by)


def stored_alone(spark: SparkSession, purpose: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store the frame that `build` returns and remove the intermediate tables written for it."""
    path = scratch_folder(spark, purpose)
    _named.append([])
    try:
        return _written(build(), path)
    finally:
        for folder in _named.pop():
            made = spark._jvm.org.apache.hadoop.fs.Path(folder)
            made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
