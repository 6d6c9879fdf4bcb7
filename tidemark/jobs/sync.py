"""Sync jobs that write stored tables: full replay, partial replays, restart and single cycles.

Each job opens a fresh store under the session's checkpoint folder, applies the
landed runs with :func:`tidemark.plans.sync.sync_pending`, and returns what the
stored tables hold afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import LOOKBACK_MINUTES, landing, new_store
from tidemark.operators.merge import last_write_per_key
from tidemark.plans.replay import Replay
from tidemark.plans.sync import SyncStopped, extraction_bounds, first_batches, freeze, sync_entity as run_entity_cycle, sync_pending
from tidemark.schemas import CONTACTS, DEALS, ENTITIES, OWNER_MAPPING_VIEW, USERS, Entity
from tidemark.sinks.scratch import stored
from tidemark.sinks.tables import TableStore
from tidemark.sources.pages import land_pages
from tidemark.sources.responses import response_pages, response_runs

RECORD_COLUMNS = (
    "record_id", "owner_id", "owner_name", "created_time_utc", "modified_time_utc", "payload_json",
    "last_synced_at_utc",
)
USER_COLUMNS = ("record_id", "full_name", "email", "status", "payload_json", "last_synced_at_utc")

# The second source account's own names for its modules.
RESPONSE_MODULES = {CONTACTS.name: "Contacts", DEALS.name: "Opportunities"}

# Parameters of the partial replays.
AS_OF = "2024-02-01 00:00:00"
INCREMENTAL_FROM = "2024-02-01 00:00:00"
UPSERT_TARGET_BEFORE = "2024-02-15 00:00:00"
RESUME_FROM = "2024-01-20 00:00:00"


def synced_store(spark: SparkSession, path: str, purpose: str) -> TableStore:
    """A new store with every landed job applied."""
    store = new_store(spark, purpose)
    sync_pending(landing(spark, path), store, LOOKBACK_MINUTES)
    return store


def _with_module(df: DataFrame, module: str) -> DataFrame:
    return df.select(F.lit(module).alias("module"), *RECORD_COLUMNS)


def _both_tables(store: TableStore) -> DataFrame:
    return _with_module(store.read(CONTACTS.table), CONTACTS.module).unionByName(
        _with_module(store.read(DEALS.table), DEALS.module)
    )


def job_report(log: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per job from the run log: status and each module's rows, bound and mark."""
    facts = log.join(runs.select("run_id", "trigger_type", "force_full"), "run_id")

    def of(module: str, col: str) -> Column:
        return F.max(F.when((F.col("module_api_name") == module) & F.col("written"), F.col(col)))

    per_job = facts.groupBy("job_id").agg(
        F.min_by("trigger_type", "run_id").alias("trigger_type"),
        F.min_by("force_full", "run_id").alias("force_full"),
        F.count_if(F.col("written")).alias("_written"),
        of(CONTACTS.module, "rows_upserted").alias("contacts_rows"),
        of(CONTACTS.module, "incremental_from_utc").alias("contacts_since"),
        of(CONTACTS.module, "last_modified_written_utc").alias("contacts_mark"),
        of(DEALS.module, "rows_upserted").alias("deals_rows"),
        of(DEALS.module, "incremental_from_utc").alias("deals_since"),
        of(DEALS.module, "last_modified_written_utc").alias("deals_mark"),
        of(USERS.module, "rows_upserted").alias("users_rows"),
    )
    status = F.when(F.col("_written") == len(ENTITIES), F.lit("ok")).otherwise(F.lit("failed"))
    return per_job.select(
        "job_id", "trigger_type", "force_full", status.alias("status"),
        "contacts_rows", "contacts_since", "contacts_mark", "deals_rows", "deals_since", "deals_mark", "users_rows",
    )


def sync_all(spark: SparkSession, path: str) -> DataFrame:
    """Replay every landed job into new tables and report each job."""
    store = synced_store(spark, path, "sync_all")
    return job_report(store.read("sync_log"), landing(spark, path).runs)


def sync_contacts(spark: SparkSession, path: str) -> DataFrame:
    """The contacts table after every landed job: one row per key, last arrival winning."""
    return synced_store(spark, path, "sync_contacts").read(CONTACTS.table).select(*RECORD_COLUMNS)


def sync_deals(spark: SparkSession, path: str) -> DataFrame:
    """The deals table after every landed job."""
    return synced_store(spark, path, "sync_deals").read(DEALS.table).select(*RECORD_COLUMNS)


def sync_users(spark: SparkSession, path: str) -> DataFrame:
    """The users table after every written directory snapshot; nobody is removed."""
    return synced_store(spark, path, "sync_users").read(USERS.table).select(*USER_COLUMNS)


def checkpoint_table(spark: SparkSession, path: str) -> DataFrame:
    """The checkpoint table after every landed job."""
    return synced_store(spark, path, "checkpoint_table").read("sync_state")


def next_extraction_bounds(spark: SparkSession, path: str) -> DataFrame:
    """From which change time the next extraction should read contacts and deals, and the header to send."""
    return extraction_bounds(synced_store(spark, path, "next_extraction_bounds"), LOOKBACK_MINUTES)


def sync_page_responses(spark: SparkSession, path: str) -> DataFrame:
    """Contacts and deals of an account whose page responses are landed as they came."""
    responses = spark.read.parquet(f"{path.rstrip('/')}/page_responses.parquet")
    # Taken apart once; the checks and the tables all read the stored pages.
    lnd = land_pages(response_runs(responses), stored(response_pages(responses), "response-pages"), RESPONSE_MODULES)
    store = new_store(spark, "sync_page_responses")
    sync_pending(lnd, store, LOOKBACK_MINUTES)
    of = lambda e: store.read(e.table).select(F.lit(e.name).alias("entity"), *RECORD_COLUMNS)
    return of(CONTACTS).unionByName(of(DEALS))


def owner_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Owner id to display name and email, read through the store's view over the synced tables."""
    store = synced_store(spark, path, "owner_mapping")
    return store.read(OWNER_MAPPING_VIEW)


def full_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Contacts and deals from each module's first written batch alone, a full read from empty tables."""
    lnd = landing(spark, path)
    runs = lnd.runs.filter(F.col("run_id").isin(first_batches(lnd, LOOKBACK_MINUTES)))
    store = new_store(spark, "full_backfill")
    sync_pending(lnd.with_runs(runs), store, LOOKBACK_MINUTES, alone=True)
    return _both_tables(store)


def incremental_sync(spark: SparkSession, path: str) -> DataFrame:
    """Apply the jobs from the cut-over onward to the saved tables; report each key they wrote."""
    lnd = landing(spark, path)
    store = new_store(spark, "incremental_sync")
    sync_pending(lnd.jobs_started_before(INCREMENTAL_FROM), store, LOOKBACK_MINUTES)
    baseline = {e.table: store.batch_ids(e.table) for e in (CONTACTS, DEALS)}
    sync_pending(lnd, store, LOOKBACK_MINUTES)
    action = F.when(F.col("replaces").isNull(), F.lit("insert")).otherwise(F.lit("update"))

    def written(e: Entity) -> DataFrame:
        rows = store.batches(e.table).filter(~F.col("batch").isin(*baseline[e.table]))
        return rows.select(F.lit(e.module).alias("module"), "record_id", action.alias("action"), *RECORD_COLUMNS[1:])

    return written(CONTACTS).unionByName(written(DEALS))


def resume_sync(spark: SparkSession, path: str) -> DataFrame:
    """Stop between a contacts data write and its mark write, restart, and finish all jobs."""
    lnd = landing(spark, path)
    replay = Replay(lnd, LOOKBACK_MINUTES)
    job_start = lnd.runs.groupBy("job_id").agg(F.min("started_at").alias("job_start"))
    stop_run = (
        replay.run_facts.filter(F.col("written") & (F.col("module") == CONTACTS.module))
        .join(job_start, "job_id")
        .filter(F.col("job_start") >= F.lit(RESUME_FROM).cast("timestamp_ntz"))
        .agg(F.min("run_id").alias("run_id"))
        .first()["run_id"]
    )
    store = new_store(spark, "resume_sync")
    if stop_run is not None:
        sync_pending(lnd.with_runs(lnd.runs.filter(F.col("run_id") < stop_run)), store, LOOKBACK_MINUTES)
        try:
            sync_pending(lnd.runs_up_to(stop_run), store, LOOKBACK_MINUTES, stop_after_data_of=CONTACTS.name)
        except SyncStopped:
            pass
    restarted = TableStore(spark, store.root, store.namespace).ensure_tables()
    sync_pending(lnd, restarted, LOOKBACK_MINUTES)
    return _both_tables(restarted)


def contacts_as_of(spark: SparkSession, path: str) -> DataFrame:
    """The contacts table as it stood after the jobs that started before the given time."""
    store = new_store(spark, "contacts_as_of")
    sync_pending(landing(spark, path).jobs_started_before(AS_OF), store, LOOKBACK_MINUTES)
    return store.read(CONTACTS.table).select(*RECORD_COLUMNS)


def owner_mapping_as_of(spark: SparkSession, path: str) -> DataFrame:
    """The owner mapping as it stood after the jobs that started before the given time."""
    store = new_store(spark, "owner_mapping_as_of")
    sync_pending(landing(spark, path).jobs_started_before(AS_OF), store, LOOKBACK_MINUTES)
    return store.read(OWNER_MAPPING_VIEW)


def _first_written_after(replay: Replay, module: str, before: str) -> int | None:
    lnd = replay.landing
    job_start = lnd.runs.groupBy("job_id").agg(F.min("started_at").alias("job_start"))
    row = (
        replay.run_facts.filter(F.col("written") & (F.col("module") == module))
        .join(job_start, "job_id")
        .filter(F.col("job_start") >= F.lit(before).cast("timestamp_ntz"))
        .agg(F.min("run_id").alias("run_id"))
        .first()
    )
    return row["run_id"]


def _upsert_one_batch(spark: SparkSession, path: str, module: str, purpose: str) -> DataFrame:
    lnd = landing(spark, path)
    e = next(x for x in ENTITIES if x.module == module)
    store = new_store(spark, purpose)
    sync_pending(lnd.jobs_started_before(UPSERT_TARGET_BEFORE), store, LOOKBACK_MINUTES)
    replay = Replay(lnd, LOOKBACK_MINUTES)
    freeze(replay)
    run_id = _first_written_after(replay, module, UPSERT_TARGET_BEFORE)
    if run_id is None:
        return store.read(e.table).select(*(USER_COLUMNS if module == USERS.module else RECORD_COLUMNS))
    store.write(e.table, replay.run_rows(module).filter(F.col("run_id") == run_id), run_id)
    return store.read(e.table).select(*(USER_COLUMNS if module == USERS.module else RECORD_COLUMNS))


def upsert_records(spark: SparkSession, path: str) -> DataFrame:
    """One contacts batch merged into the stored contacts table: matched keys replaced whole, others kept."""
    return _upsert_one_batch(spark, path, CONTACTS.module, "upsert_records")


def upsert_users(spark: SparkSession, path: str) -> DataFrame:
    """One directory snapshot merged into the stored users table without removing anyone."""
    return _upsert_one_batch(spark, path, USERS.module, "upsert_users")


def sync_entity(spark: SparkSession, path: str) -> DataFrame:
    """One contacts cycle over the last complete Contacts run, from the tables of the jobs before it."""
    lnd = landing(spark, path)
    replay = Replay(lnd, LOOKBACK_MINUTES)
    row = (
        replay.verdicts.filter(F.col("complete") & (F.col("module") == CONTACTS.module))
        .agg(F.max("run_id").alias("run_id")).first()
    )
    run_id = row["run_id"]
    job_id = lnd.runs.filter(F.col("run_id") == run_id).first()["job_id"]
    store = new_store(spark, "sync_entity")
    sync_pending(lnd.with_runs(lnd.runs.filter(F.col("job_id") < job_id)), store, LOOKBACK_MINUTES)
    return run_entity_cycle(lnd, store, CONTACTS.name, run_id, LOOKBACK_MINUTES)


def jdbc_upsert_sink(spark: SparkSession, path: str) -> DataFrame:
    """The synced contacts upserted batch by batch into a relational table, read back.

    The database is an embedded in-memory Derby created for this run; it lives in
    this process only. Pass another JDBC URL to :class:`JdbcTable` for a real one.
    """
    from tidemark.sinks.jdbc import RECORD_COLUMN_TYPES, JdbcTable, upsert_batches

    replay = Replay(landing(spark, path), LOOKBACK_MINUTES)
    lines = replay.written_lines(CONTACTS.module)
    per_batch = last_write_per_key(lines, ["run_id", "record_id"], "seq").select(
        F.col("run_id").alias("batch_id"), *RECORD_COLUMNS
    )
    order = [r["run_id"] for r in replay.written_runs(CONTACTS.module).select("run_id").orderBy("run_id").collect()]
    token = new_store(spark, "jdbc_upsert_sink").namespace
    target = JdbcTable(spark, f"jdbc:derby:memory:{token};create=true", "contacts_raw", RECORD_COLUMN_TYPES,
                       ["record_id"])
    upsert_batches(target, per_batch, order)
    return target.read().select(*RECORD_COLUMNS)
