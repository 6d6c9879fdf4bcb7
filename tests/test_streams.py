import tempfile
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from test_sync import _landing, _rows

from tidemark.operators.pages import lines_of_complete_runs, page_verdicts
from tidemark.plans import sync
from tidemark.plans.replay import Replay
from tidemark.plans.sync import freeze, sync_pending
from tidemark.schemas import OWNER_MAPPING_VIEW
from tidemark.sinks import tables
from tidemark.sinks.scratch import shared_folder
from tidemark.sinks.tables import TableStore
from tidemark.streaming.runs import STATE_STORE, dedup_lines, line_stream, marker_stream, run_stream, sync_handler


def _store(spark):
    token = uuid.uuid4().hex[:10]
    return TableStore(spark, f"{shared_folder(spark)}/tests/{token}", f"s_{token}").ensure_tables()


def test_stream_of_markers_landed_in_steps_with_restarts_equals_batch(spark):
    lnd = _landing(spark)
    batch = _store(spark)
    sync_pending(lnd, batch)

    streamed = _store(spark)
    markers_dir = tempfile.mkdtemp(prefix="tidemark-markers-")
    checkpoint = f"{streamed.root}/_stream_checkpoint"
    run_ids = [r["run_id"] for r in lnd.runs.orderBy("run_id").collect()]
    # Land the markers a few runs at a time; stop and restart the stream after each step.
    for step in (run_ids[:2], run_ids[2:5], run_ids[5:]):
        lnd.runs.filter(lnd.runs.run_id.isin(step)).coalesce(1).write.mode("append").parquet(markers_dir)
        markers = marker_stream(spark, markers_dir, lnd.runs.schema, is_file=False)
        run_stream(markers, sync_handler(lnd, streamed), checkpoint).awaitTermination()
    # A restart with nothing new changes nothing.
    markers = marker_stream(spark, markers_dir, lnd.runs.schema, is_file=False)
    run_stream(markers, sync_handler(lnd, streamed), checkpoint).awaitTermination()

    for table in ("contacts_raw", "deals_raw", "users_raw", "sync_state"):
        cols = batch.read(table).columns
        assert _rows(streamed.read(table), *cols) == _rows(batch.read(table), *cols)
    assert streamed.read("sync_log").count() == len(run_ids)


def test_a_stop_between_two_runs_leaves_the_first_one_complete(spark, monkeypatch):
    lnd = _landing(spark)
    store, straight = _store(spark), _store(spark)
    insert = TableStore.insert

    def stopping(self, table, rows):
        if table == "deals_raw":
            raise RuntimeError("stopped")
        insert(self, table, rows)

    monkeypatch.setattr(TableStore, "insert", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        sync_handler(lnd, store, run_by_run=True)(lnd.runs, 0)
    assert _rows(store.batches("contacts_raw"), "run_id") == [(1,)]
    assert _rows(store.batches("sync_state"), "run_id") == [(1,)]
    monkeypatch.undo()
    sync_handler(lnd, store, run_by_run=True)(lnd.runs, 0)
    sync_pending(lnd, straight)
    for table in ("contacts_raw", "deals_raw", "users_raw", "sync_state", "sync_log"):
        columns = [c for c in straight.read(table).columns if not c.endswith("_utc")]
        assert _rows(store.read(table), *columns) == _rows(straight.read(table), *columns)


def test_a_runs_write_reads_no_other_runs_rows(spark, monkeypatch):
    insert, plans = TableStore.insert, []

    def watched(self, table, rows):
        if table in ("contacts_raw", "deals_raw", "users_raw"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        insert(self, table, rows)

    monkeypatch.setattr(TableStore, "insert", watched)
    lnd = _landing(spark)
    sync_handler(lnd, _store(spark), run_by_run=True)(lnd.runs, 0)
    assert len(plans) == 4
    assert all("PartitionFilters: [isnotnull(batch" in plan for plan in plans)


def test_each_landed_line_passes_once_across_restarts(spark):
    lines = _landing(spark).records
    root = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:10]}"
    before = spark.conf.get(STATE_STORE)
    for _ in range(2):  # the second landing repeats every line of the first
        lines.coalesce(1).write.mode("append").parquet(f"{root}/landed")
        arriving = marker_stream(spark, f"{root}/landed", lines.schema, is_file=False)
        dedup_lines(arriving, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    out = spark.read.schema(lines.schema).parquet(f"{root}/out")
    assert sorted(r.seq for r in out.collect()) == sorted({r.seq for r in lines.collect()})
    assert spark.conf.get(STATE_STORE) == before


def test_waiting_line_files_share_a_batch(spark):
    lines = _landing(spark).records
    root = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:10]}"
    for _ in range(3):
        lines.coalesce(1).write.mode("append").parquet(f"{root}/landed")
    query = dedup_lines(line_stream(spark, f"{root}/landed", lines.schema, is_file=False), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3 * lines.count()]
    out = spark.read.schema(lines.schema).parquet(f"{root}/out")
    assert sorted(r.seq for r in out.collect()) == sorted({r.seq for r in lines.collect()})


def test_runs_are_broadcast_to_lines_and_kept_in_one_part(spark):
    lnd = _landing(spark)
    path = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:10]}"
    lnd.users.write.parquet(path)
    lines = lines_of_complete_runs(spark.read.parquet(path), page_verdicts(lnd.runs, lnd.pages))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "BuildLeft" not in plan
    assert freeze(Replay(lnd)).rdd.getNumPartitions() == 1


def test_lines_of_one_file_are_parsed_in_many_tasks(spark):
    lnd = _landing(spark)
    path = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:10]}"
    lnd.records.coalesce(1).write.parquet(path)
    plan = Replay(replace(lnd, records=spark.read.parquet(path))).record_lines._jdf.queryExecution().optimizedPlan().toString()
    # Operators are listed from the last to the first: the payloads are parsed after the lines are spread.
    assert 0 <= plan.find("is_object") < plan.find("RepartitionByExpression [seq")


def _store_with_replaced_rows(spark):
    lnd, store = _landing(spark), _store(spark)
    sync_pending(lnd, store)
    again = store.batches("contacts_raw").drop("batch", "replaces").withColumn("run_id", F.lit(99).cast("bigint"))
    store.write("contacts_raw", again, 99)
    store.define_views()
    assert store.batches("contacts_raw").where("replaces IS NOT NULL").count() > 0
    return store


def test_many_replaced_rows_stay_out_of_the_driver(spark, monkeypatch):
    store = _store_with_replaced_rows(spark)

    def plan():
        return store.read("contacts_raw")._jdf.queryExecution().executedPlan().toString()

    columns = store.read("contacts_raw").columns
    few, rows = plan(), _rows(store.read("contacts_raw"), *columns)
    monkeypatch.setattr(tables, "BROADCAST_REPLACED", 0)
    store.define_views()
    assert "BroadcastHashJoin" in few and "Broadcast" not in plan()
    assert _rows(store.read("contacts_raw"), *columns) == rows


def test_the_owner_mapping_joins_many_replaced_rows_where_they_are(spark, monkeypatch):
    store = _store_with_replaced_rows(spark)
    rows = _rows(store.read(OWNER_MAPPING_VIEW), "owner_id", "owner_name", "email")
    monkeypatch.setattr(tables, "BROADCAST_REPLACED", 0)
    store.define_views()
    mapping = store.read(OWNER_MAPPING_VIEW)
    assert "strategy=merge" in mapping._jdf.queryExecution().optimizedPlan().toString()
    assert _rows(mapping, "owner_id", "owner_name", "email") == rows


def test_a_sync_keeps_each_payload_once(spark, monkeypatch):
    kept = []

    def watched(replay):
        kept.append([c for lines in (replay.record_lines, replay.user_lines) for c in lines.columns if c.startswith("payload")])
        return freeze(replay)

    monkeypatch.setattr(sync, "freeze", watched)
    sync_pending(_landing(spark), _store(spark))
    assert kept == [["payload_json", "payload_json"]]
