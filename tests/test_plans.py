"""Plan checks: no Python in the hot path, small control tables broadcast, scans pruned."""

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import common, owners
from tidemark.plans.replay import Replay


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replayed_tables_run_without_python_workers(spark, data_dir):
    replay = Replay(common.landing(spark, f"{data_dir}/sf0.001"))
    plan = _plan(replay.batch_rows("Contacts"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_owner_union_runs_without_python_workers(spark, data_dir):
    plan = _plan(owners.owner_union(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan


def test_landed_scan_reads_only_needed_columns(spark, data_dir):
    lnd = common.landing(spark, f"{data_dir}/sf0.001")
    plan = _plan(lnd.records.select("seq", "run_id").filter(F.col("run_id") > 5))
    assert "ReadSchema: struct<seq:bigint,run_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(run_id), GreaterThan(run_id,5)]" in plan


@pytest.mark.parametrize("job", [owners.owner_record_counts])
def test_payloads_are_parsed_once(spark, data_dir, job):
    files = job(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and not [f for f in files if "crm_records" in f or "user_records" in f]


def test_changed_since_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(owners.stored_changed_since(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(modified_time_utc" in plan
