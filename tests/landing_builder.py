"""Small landed tables built inside tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from tidemark.sinks.scratch import shared_folder
from tidemark.sources.landing import TABLE_NAMES, Landing

RUNS = "run_id bigint, job_id bigint, module string, trigger_type string, force_full boolean, since_header string, started_at timestamp_ntz"
PAGES = ("page_id bigint, run_id bigint, module string, page_no int, http_status int, more_records boolean, "
         "record_count int, fetched_at timestamp_ntz, error_text string")
RECORDS = "seq bigint, module string, run_id bigint, page_no int, pos int, landed_at timestamp_ntz, payload string"
USERS = "seq bigint, run_id bigint, page_no int, pos int, landed_at timestamp_ntz, payload string"

T0 = dt.datetime(2024, 1, 1, 1, 30)


class LandingBuilder:
    def __init__(self):
        self.runs, self.pages, self.records, self.users = [], [], [], []
        self._seq = 0

    def run(self, run_id, job_id, module, *, force_full=False, since=None, hours=0):
        self.runs.append((run_id, job_id, module, "timer", force_full, since, T0 + dt.timedelta(hours=hours)))
        return self

    def page(self, run_id, module, page_no, status=200, more=False, records=(), error=None, copies=1):
        count = len(records) if status == 200 and error is None else None
        self.pages.append((len(self.pages) + 1, run_id, module, page_no, status, more, count, T0, error))
        for pos, rec in enumerate(records):
            self._seq += 1
            text = rec if isinstance(rec, str) else json.dumps(rec)
            for _ in range(copies):
                if module == "users":
                    self.users.append((self._seq, run_id, page_no, pos, T0, text))
                else:
                    self.records.append((self._seq, module, run_id, page_no, pos, T0, text))
        return self

    def build(self, spark: SparkSession) -> Landing:
        return Landing(
            runs=spark.createDataFrame(self.runs, RUNS),
            pages=spark.createDataFrame(self.pages, PAGES),
            records=spark.createDataFrame(self.records, RECORDS),
            users=spark.createDataFrame(self.users, USERS),
        )

    def land(self, spark: SparkSession) -> str:
        """Write the tables to a new folder, as jobs read them, and return it."""
        folder = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:12]}"
        tables = self.build(spark)
        for name, table in TABLE_NAMES.items():
            getattr(tables, name).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        return folder
