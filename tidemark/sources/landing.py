"""Landed CRM extraction tables.

Whatever calls the CRM's REST API lands four tables: one row per run, per page
response, per contact or deal record and per user record, with each record's JSON
text untouched. Everything in this package starts from these tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import configure_session

RUN_COLUMNS = ("run_id", "job_id", "module", "trigger_type", "force_full", "since_header", "started_at")
PAGE_COLUMNS = (
    "page_id", "run_id", "module", "page_no", "http_status", "more_records", "record_count", "fetched_at",
    "error_text",
)
RECORD_COLUMNS = ("seq", "module", "run_id", "page_no", "pos", "landed_at", "payload")
USER_COLUMNS = ("seq", "run_id", "page_no", "pos", "landed_at", "payload")

TABLE_NAMES = {"runs": "crm_runs", "pages": "crm_pages", "records": "crm_records", "users": "user_records"}


@dataclass(frozen=True)
class Landing:
    """The four landed tables. ``runs`` decides which runs exist for a replay."""

    runs: DataFrame
    pages: DataFrame
    records: DataFrame
    users: DataFrame

    def with_runs(self, runs: DataFrame) -> Landing:
        return replace(self, runs=runs)

    def jobs_started_before(self, at: datetime | str) -> Landing:
        """Only the jobs whose earliest run started before ``at``."""
        return self.with_runs(_jobs_where(self.runs, job_start(self.runs) < _ntz(at)))

    def jobs_started_from(self, at: datetime | str) -> Landing:
        """Only the jobs whose earliest run started at or after ``at``."""
        return self.with_runs(_jobs_where(self.runs, job_start(self.runs) >= _ntz(at)))

    def runs_up_to(self, run_id: int) -> Landing:
        return self.with_runs(self.runs.filter(F.col("run_id") <= F.lit(run_id)))


def _ntz(at: datetime | str) -> Column:
    return F.lit(str(at)).cast("timestamp_ntz")


def job_start(runs: DataFrame) -> Column:
    from pyspark.sql import Window

    return F.min("started_at").over(Window.partitionBy("job_id"))


def _jobs_where(runs: DataFrame, cond: Column) -> DataFrame:
    return runs.withColumn("_keep", cond).filter("_keep").drop("_keep")


def read_landing(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> Landing:
    """Read the landed tables stored as parquet under ``path`` (``<path>/<name>.parquet``)."""
    configure_session(spark)
    names = {**TABLE_NAMES, **(names or {})}

    def load(key: str, columns: tuple[str, ...]) -> DataFrame:
        return spark.read.parquet(f"{path.rstrip('/')}/{names[key]}.parquet").select(*columns)

    return Landing(
        runs=load("runs", RUN_COLUMNS),
        pages=load("pages", PAGE_COLUMNS),
        records=load("records", RECORD_COLUMNS),
        users=load("users", USER_COLUMNS),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``seq``: a page landed twice repeats identical lines."""
    return lines.dropDuplicates(["seq"])


def changed_since(lines: DataFrame, time_column: str, since: datetime | str) -> DataFrame:
    """Lines modified at or after ``since`` (inclusive), keeping undated ones: re-reading is harmless.

    On a stored table's typed column the filter reaches the parquet scan.
    """
    t = F.col(time_column)
    return lines.filter(t.isNull() | (t >= _ntz(since)))
