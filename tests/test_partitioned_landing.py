"""A landing partitioned by run_id is read only for the runs being applied."""

import tempfile

from pyspark.sql import functions as F

from tidemark.plans.replay import Replay
from tidemark.sources.landing import read_landing


def test_pending_runs_prune_the_landed_partitions(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    copy = tempfile.mkdtemp(prefix="tidemark-partitioned-")
    for name in ("crm_runs", "crm_pages", "user_records"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    spark.read.parquet(f"{source}/crm_records.parquet").write.partitionBy("run_id").parquet(f"{copy}/crm_records.parquet")
    lnd = read_landing(spark, copy)
    wanted = [r["run_id"] for r in lnd.runs.filter(F.col("module") == "Contacts").orderBy(F.desc("run_id")).limit(2).collect()]
    replay = Replay(lnd.with_runs(lnd.runs.filter(F.col("run_id").isin(wanted))))
    lines = replay.record_lines
    lines.collect()
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
    assert {r["run_id"] for r in lines.select("run_id").distinct().collect()} <= set(wanted)
