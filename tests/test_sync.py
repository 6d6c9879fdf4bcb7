import datetime as dt
import uuid

import pytest
from landing_builder import LandingBuilder
from pyspark.sql import functions as F

from tidemark.jobs import sync as jobs
from tidemark.sinks.scratch import shared_folder
from tidemark.plans.replay import Replay
from tidemark.plans.sync import BatchRejected, SyncStopped, sync_entity, sync_pending
from tidemark.sinks.tables import TableStore


def _store(spark):
    token = uuid.uuid4().hex[:10]
    return TableStore(spark, f"{shared_folder(spark)}/tests/{token}", f"t_{token}").ensure_tables()


def _landing(spark):
    b = LandingBuilder()
    # Job 1: an older version of key 1 arrives last; the keyless line is the newest.
    b.run(1, 1, "Contacts", hours=0).page(1, "Contacts", 1, records=[
        {"id": "1", "Modified_Time": "2024-01-01T10:00:00Z", "Owner": {"id": "7", "name": "Owner 7"}},
        {"id": "1", "Modified_Time": "2024-01-01T09:00:00Z"},
        {"Modified_Time": "2024-01-01T11:00:00Z"},
    ])
    b.run(2, 1, "Deals", hours=1).page(2, "Deals", 1, records=[{"id": "D1", "Owner": {"id": "7", "name": "Owner 7"}}])
    b.run(3, 1, "users", hours=2).page(3, "users", 1, records=[{"id": "7", "full_name": "Seven", "email": "s@x"}])
    # Job 2: contacts move the mark backwards; deals fail, so users are skipped.
    b.run(4, 2, "Contacts", since="2024-01-01T10:55:00+00:00", hours=24).page(4, "Contacts", 1, records=[
        {"id": "2", "Modified_Time": "2024-01-01T08:00:00Z"},
    ])
    b.run(5, 2, "Deals", hours=25).page(5, "Deals", 1, status=500, error="internal error")
    b.run(6, 2, "users", hours=26).page(6, "users", 1, records=[{"id": "8", "full_name": "Eight"}])
    # Job 3: an owner name beyond 255 characters rejects the whole contacts batch.
    b.run(7, 3, "Contacts", hours=48).page(7, "Contacts", 1, records=[
        {"id": "3", "Modified_Time": "2024-01-03T08:00:00Z", "Owner": {"id": "9", "name": "x" * 256}},
    ])
    return b.build(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sync_applies_last_arrival_marks_and_skip_rules(spark):
    lnd = _landing(spark)
    store = _store(spark)
    log = sync_pending(lnd, store)
    contacts = store.read("contacts_raw")
    assert _rows(contacts, "record_id", "modified_time_utc", "owner_id") == [
        ("1", dt.datetime(2024, 1, 1, 9), None),
        ("2", dt.datetime(2024, 1, 1, 8), None),
    ]
    assert _rows(store.read("deals_raw"), "record_id") == [("D1",)]
    assert _rows(store.read("users_raw"), "record_id") == [("7",)]
    state = {r["entity_name"]: r["last_modified_time_utc"] for r in store.read("sync_state").collect()}
    # The mark moved backwards with job 2, job 3's rejected batch left it alone, and
    # the deals batch had no valid time, so deals never received a mark.
    assert state == {"contacts": dt.datetime(2024, 1, 1, 8)}
    written = {r["run_id"]: r["written"] for r in log.collect()}
    assert written == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False}
    counts = {r["run_id"]: r["rows_upserted"] for r in log.filter("written").collect()}
    assert counts[1] == 3


def test_replaying_applied_runs_changes_nothing(spark):
    lnd = _landing(spark)
    store = _store(spark)
    sync_pending(lnd, store)
    before = _rows(store.read("contacts_raw"), "record_id", "payload_json", "last_synced_at_utc")
    assert sync_pending(lnd, store).count() == 0
    assert _rows(store.read("contacts_raw"), "record_id", "payload_json", "last_synced_at_utc") == before


def test_restart_after_a_stop_between_data_and_mark_equals_uninterrupted(spark):
    lnd = _landing(spark)
    straight = _store(spark)
    sync_pending(lnd, straight)
    stopped = _store(spark)
    sync_pending(lnd.with_runs(lnd.runs.filter("run_id < 4")), stopped)
    with pytest.raises(SyncStopped):
        sync_pending(lnd.runs_up_to(4), stopped, stop_after_data_of="contacts")
    restarted = TableStore(spark, stopped.root, stopped.namespace).ensure_tables()
    sync_pending(lnd, restarted)
    for table in ("contacts_raw", "deals_raw", "users_raw", "sync_state"):
        cols = straight.read(table).columns
        assert _rows(restarted.read(table), *cols) == _rows(straight.read(table), *cols)


def test_store_tables_equal_the_pure_replay(spark):
    lnd = _landing(spark)
    store = _store(spark)
    sync_pending(lnd, store)
    replay = Replay(lnd)
    cols = store.read("contacts_raw").columns
    assert _rows(replay.batch_rows("Contacts"), *cols) == _rows(store.read("contacts_raw"), *cols)


def test_single_entity_cycle_rejects_bad_batches_and_unknown_entities(spark):
    lnd = _landing(spark)
    store = _store(spark)
    with pytest.raises(BatchRejected):
        sync_entity(lnd, store, "contacts", 7)
    assert store.read("contacts_raw").count() == 0
    with pytest.raises(ValueError):
        sync_entity(lnd, store, "leads", 1)
    row = sync_entity(lnd, store, "contacts", 1).first()
    assert (row["rows_upserted"], row["keys_inserted"], row["keys_updated"]) == (3, 1, 0)
    assert row["mark_after"] == dt.datetime(2024, 1, 1, 11)


def test_stored_time_filter_reaches_the_parquet_scan(spark):
    lnd = _landing(spark)
    store = _store(spark)
    sync_pending(lnd, store)
    q = store.read("contacts_raw").filter(F.col("modified_time_utc") >= F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(modified_time_utc), GreaterThanOrEqual(modified_time_utc" in plan


def _files(store, table):
    return sorted(r[0] for r in store.batches(table).selectExpr("_metadata.file_path").distinct().collect())


def test_only_new_runs_are_written(spark):
    lnd = _landing(spark)
    store = _store(spark)
    sync_pending(lnd.with_runs(lnd.runs.filter("run_id < 3")), store)
    contacts, log = _files(store, "contacts_raw"), _files(store, "sync_log")
    sync_pending(lnd.with_runs(lnd.runs.filter("run_id < 4")), store)
    assert _files(store, "contacts_raw") == contacts and _rows(store.read("users_raw"), "record_id") == [("7",)]
    after = _files(store, "sync_log")
    assert set(log) < set(after)
    assert sync_pending(lnd.with_runs(lnd.runs.filter("run_id < 4")), store).count() == 0
    assert _files(store, "sync_log") == after


def test_a_half_written_run_is_replaced(spark):
    lnd = _landing(spark)
    store = _store(spark)
    half = Replay(lnd).run_rows("Contacts").filter("run_id = 1").withColumn("payload_json", F.lit("broken"))
    store.write("contacts_raw", half.limit(1), 1)
    sync_pending(lnd, store)
    assert store.batches("contacts_raw").filter("payload_json = 'broken'").count() == 0
    assert store.read("contacts_raw").count() == 2


def test_bounds_after_a_stop_ignore_marks_of_runs_applied_again(spark):
    lnd = _landing(spark)
    straight, stopped = _store(spark), _store(spark)
    want = _rows(sync_pending(lnd, straight).filter("written"), "run_id", "mark_before", "incremental_from_utc", "mark_after")
    with pytest.raises(SyncStopped):
        sync_pending(lnd, stopped, stop_after_data_of="deals")  # the contacts marks are saved by then
    assert stopped.read("sync_state").count() == 1
    assert _rows(sync_pending(lnd, stopped).filter("written"), "run_id", "mark_before", "incremental_from_utc", "mark_after") == want


def test_later_modules_wait_for_a_missing_run(spark):
    b = LandingBuilder()
    b.run(1, 1, "Deals", hours=0).page(1, "Deals", 1, records=[{"id": "D1"}])
    b.run(2, 2, "Contacts", hours=24).page(2, "Contacts", 1, records=[{"id": "1"}])
    b.run(3, 2, "users", hours=25).page(3, "users", 1, records=[{"id": "7"}])
    log = sync_pending(b.build(spark), _store(spark))
    assert {r["run_id"]: r["written"] for r in log.collect()} == {1: False, 2: True, 3: False}


def test_owner_mapping_view(spark):
    store = _store(spark)
    b = LandingBuilder()
    owned = [("1", "7", "Old name"), ("2", "7", "New name"), ("3", "8", None), ("4", "9", "Nobody's"), ("5", "10", "Kept")]
    records = [{"id": i, "Owner": {"id": o, "name": n}} for i, o, n in owned]
    b.run(1, 1, "Contacts", hours=0).page(1, "Contacts", 1, records=records)
    b.run(2, 1, "Deals", hours=1).page(2, "Deals", 1, records=[{"id": "1", "Owner": {"id": "7", "name": "Old name"}}, {"id": "2"}])
    people = [{"id": "7", "full_name": "Seven", "email": "s@x"}, {"id": "8", "full_name": "Eight"}, {"id": "11", "full_name": "Idle"}]
    b.run(3, 1, "users", hours=2).page(3, "users", 1, records=people)
    sync_pending(b.build(spark), store)
    found = sorted((r["owner_id"], r["owner_name"], r["email"]) for r in store.read("vw_owner_mapping").collect())
    assert found == [("10", "Kept", None), ("7", "Seven", "s@x"), ("7", "Seven", "s@x"), ("8", "Eight", None), ("9", "Nobody's", None)]


def test_backfill_writes_the_first_batches_and_their_marks(spark, monkeypatch):
    b = LandingBuilder()
    changed = lambda i, hour: {"id": i, "Modified_Time": f"2024-01-01T{hour:02}:00:00Z"}
    # Job 1's deals fail and job 2's break a limit, so deals begin with job 3; contacts begin with job 1.
    b.run(1, 1, "Contacts", hours=0).page(1, "Contacts", 1, records=[changed("1", 1)])
    b.run(2, 1, "Deals", hours=1).page(2, "Deals", 1, status=500, error="internal error")
    b.run(3, 2, "Contacts", hours=24).page(3, "Contacts", 1, records=[changed("2", 2)])
    b.run(4, 2, "Deals", hours=25).page(4, "Deals", 1, records=[changed("D" * 101, 3)])
    b.run(5, 3, "Contacts", hours=48).page(5, "Contacts", 1, records=[changed("3", 4)])
    b.run(6, 3, "Deals", hours=49).page(6, "Deals", 1, records=[changed("D1", 5)])
    stores = []
    monkeypatch.setattr(jobs, "new_store", lambda *args: stores.append(_store(spark)) or stores[-1])
    found = _rows(jobs.full_backfill(spark, b.land(spark)), "module", "record_id")
    assert found == [("Contacts", "1"), ("Deals", "D1")]
    marks = _rows(stores[0].read("sync_state"), "entity_name", "last_modified_time_utc")
    assert marks == [("contacts", dt.datetime(2024, 1, 1, 1)), ("deals", dt.datetime(2024, 1, 1, 5))]


def test_reading_moves_no_payload_while_few_rows_are_replaced(spark):
    lnd, store = _landing(spark), _store(spark)
    for last in (3, 7):
        sync_pending(lnd.runs_up_to(last), store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        plan = store.read("contacts_raw")._jdf.queryExecution().sparkPlan().toString()
        planned = store.read("contacts_raw")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in planned
