"""The sync against a table store: validate, upsert, then save marks.

:func:`sync_pending` applies every landed run the store has not applied yet, in
one pass per table (see :mod:`tidemark.plans.replay` for why one pass equals
applying the jobs one by one). For each incremental entity the data is written
before its mark, and the run log is written last, so a stop anywhere leaves runs
that are simply applied again on the next call; re-applying a run rewrites the
same values and the same stamp.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import minus_minutes, since_header
from tidemark.operators.pages import page_verdicts
from tidemark.plans.replay import DEFAULT_LOOKBACK_MINUTES, Replay
from tidemark.schemas import ENTITIES, INCREMENTAL, RECORD_MODULES, STATE, entity
from tidemark.sinks.scratch import stored
from tidemark.sinks.tables import TableStore
from tidemark.sources.landing import Landing


class SyncStopped(RuntimeError):
    """Raised when a sync is told to stop between a data write and its mark write."""


class BatchRejected(RuntimeError):
    """Raised when a single-entity cycle meets an incomplete run or a constraint violation."""


def _pending_replay(landing: Landing, store: TableStore, lookback_minutes: int, alone: bool) -> tuple[Replay | None, int | None]:
    """The runs the store's log lacks, with the first one's id."""
    applied = store.read("sync_log").select("run_id", F.lit(True).alias("_applied"))
    runs = landing.runs.join(applied, "run_id", "left")
    pending_jobs = runs.filter(F.col("_applied").isNull()).select("job_id").distinct()
    runs = runs.join(pending_jobs, "job_id", "left_semi")
    runs = runs.withColumn("pending", F.col("_applied").isNull()).drop("_applied")
    first = runs.filter("pending").agg(F.min("run_id")).first()[0]
    if first is None:
        return None, None
    # A stopped call may have saved marks of runs that are applied again now; they don't count.
    saved = store.batches(STATE).filter(F.col("run_id") < first)
    marks = saved.groupBy("entity_name").agg(F.max_by("last_modified_time_utc", "run_id").alias("last_modified_time_utc"))
    replay = Replay(landing.with_runs(runs), lookback_minutes, marks_before=marks, pending=F.col("pending"), alone=alone)
    return replay, first


def freeze(replay: Replay) -> DataFrame:
    """Checkpoint the small per-run table so each write reuses it instead of recomputing it.

    It is kept in one part: every read of it starts a task for each part.
    """
    computed = replay.run_facts.persist(StorageLevel.MEMORY_AND_DISK)
    facts = computed.coalesce(1).checkpoint(eager=True)
    computed.unpersist()
    replay.__dict__["run_facts"] = facts
    return facts


def _log_rows(facts: DataFrame) -> DataFrame:
    return facts.filter("pending").select(
        "run_id",
        "job_id",
        F.col("module").alias("module_api_name"),
        F.col("written"),
        F.when(F.col("written"), F.col("lines").cast("bigint")).alias("rows_upserted"),
        F.when(F.col("written"), F.col("since_utc")).alias("incremental_from_utc"),
        F.when(F.col("written"), F.col("batch_mark")).alias("last_modified_written_utc"),
        F.when(F.col("written"), F.col("mark_before")).alias("mark_before"),
        F.col("mark_after"),
    )


def _logged(store: TableStore, facts: DataFrame) -> DataFrame:
    return store.read("sync_log").join(facts.filter("pending").select("run_id"), "run_id", "left_semi")


def _write_in_order(store: TableStore, replay: Replay) -> None:
    """Write the applied runs one after another, each one's mark after its data."""
    marks = {r["run_id"] for r in replay.marks().select("run_id").collect()}
    runs = replay.written_runs().select("run_id", "module").orderBy("run_id").collect()
    staged = {}
    for e in ENTITIES:
        batches = [r["run_id"] for r in runs if r["module"] == e.module]
        if batches:
            rows = store.replacing(e.table, replay.run_rows(e.module).withColumn("batch", F.col("run_id")), batches)
            # A partition for each run, so that each write starts tasks for its own rows only.
            staged[e.module] = e.table, stored(rows.hint("rebalance", "batch"), "staged-runs", by="batch")
    mark_rows = stored(replay.marks().coalesce(1), "staged-marks")
    for run_id, module in runs:
        table, rows = staged[module]
        store.insert(table, rows.filter(F.col("batch") == run_id))
        if run_id in marks:
            store.write(STATE, mark_rows.filter(F.col("run_id") == run_id), run_id)


def _write_at_once(store: TableStore, replay: Replay, stop_after_data_of: str | None) -> None:
    """Write each table's applied runs as one batch, an entity's marks after its data."""
    first = {r["module"]: r["batch"] for r in replay.written_runs().groupBy("module").agg(F.min("run_id").alias("batch")).collect()}
    for e in ENTITIES:
        if e.module not in first:
            continue
        store.write(e.table, replay.final_rows(e.module), first[e.module])
        if stop_after_data_of == e.name:
            raise SyncStopped(f"stopped after writing {e.table}, before saving its mark")
        if e.incremental:
            store.write(STATE, replay.marks().filter(F.col("entity_name") == e.name), first[e.module])


def sync_pending(
    landing: Landing,
    store: TableStore,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    stop_after_data_of: str | None = None,
    run_by_run: bool = False,
    alone: bool = False,
) -> DataFrame:
    """Apply all runs not yet in the store's run log; return this call's log rows.

    With ``run_by_run`` each run's data and then its mark are written before the next run's, in
    order of run_id. Checks and projection still take one pass over all pending runs. With
    ``alone`` a run is written whatever became of the earlier modules of its job.

    ``stop_after_data_of`` names an entity after whose data write the call stops
    with :class:`SyncStopped`, before that entity's mark is saved, as a crash
    there would.
    """
    replay, first = _pending_replay(landing, store, lookback_minutes, alone)
    if replay is None:
        return store.read("sync_log").limit(0)
    # Both line sets feed the per-run facts and then the upserts; keep them for the call, each payload once.
    for lines in ("record_lines", "user_lines"):
        replay.__dict__[lines] = getattr(replay, lines).drop("payload").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        facts = freeze(replay)
        if run_by_run:
            _write_in_order(store, replay)
        else:
            _write_at_once(store, replay, stop_after_data_of)
        store.write("sync_log", _log_rows(facts), first)
    finally:
        replay.record_lines.unpersist()
        replay.user_lines.unpersist()
    store.define_views()
    return _logged(store, facts)


def first_batches(landing: Landing, lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES) -> list[int]:
    """The runs with which contacts and deals, starting from empty tables, are written first.

    Only the jobs up to the first that can have written both are checked; while a limit rejects
    their batches, twice as many are.
    """
    jobs = landing.runs.select("job_id").distinct()
    complete = page_verdicts(landing.runs, landing.pages).filter("complete").select("run_id")
    landed = landing.runs.join(complete, "run_id", "left_semi").filter(F.col("module").isin(*RECORD_MODULES))
    both = landed.groupBy("job_id").agg(F.count_distinct("module").alias("n")).filter(F.col("n") == len(RECORD_MODULES))
    last = both.agg(F.min("job_id")).first()[0]
    total = jobs.count()
    checked = total if last is None else jobs.filter(F.col("job_id") <= last).count()
    while True:
        some = jobs.orderBy("job_id").limit(checked)
        replay = Replay(landing.with_runs(landing.runs.join(some, "job_id", "left_semi")), lookback_minutes)
        found = replay.written_runs().filter(F.col("module").isin(*RECORD_MODULES)).groupBy("module").agg(F.min("run_id").alias("run_id")).collect()
        if len(found) == len(RECORD_MODULES) or checked >= total:
            return [r["run_id"] for r in found]
        checked *= 2


def sync_entity(
    landing: Landing,
    store: TableStore,
    entity_name: str,
    run_id: int,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """One entity cycle over one run: read the mark, check, upsert, then save the mark.

    Raises :class:`BatchRejected` and writes nothing when the run is incomplete
    or breaks a limit; an entity other than contacts or deals raises ValueError.
    """
    e = entity(entity_name)
    runs = landing.runs.filter((F.col("run_id") == F.lit(run_id)) & (F.col("module") == e.module))
    replay = Replay(landing.with_runs(runs), lookback_minutes, marks_before=store.read("sync_state"), alone=True)
    facts = freeze(replay)
    row = facts.select("complete", "ok", "reason").first()
    if row is None or not row["complete"]:
        raise BatchRejected(f"run {run_id} is not a complete {e.module} extraction")
    if not row["ok"]:
        raise BatchRejected(f"run {run_id} breaks a stored-table limit")
    store.write(e.table, replay.final_rows(e.module), run_id)
    store.write(STATE, replay.marks(), run_id)
    store.write("sync_log", _log_rows(facts), run_id)
    store.define_views()
    total, existing = store.batches(e.table).filter(F.col("batch") == run_id).agg(F.count("*"), F.count("replaces")).first()
    return facts.select(
        "run_id",
        "entity_name",
        F.col("since_utc").alias("incremental_from_utc"),
        F.col("lines").cast("bigint").alias("rows_upserted"),
        F.lit(total - existing).cast("bigint").alias("keys_inserted"),
        F.lit(existing).cast("bigint").alias("keys_updated"),
        F.col("batch_mark").alias("last_modified_written_utc"),
        F.col("mark_after"),
    )


def extraction_bounds(store: TableStore, lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES, force_full: bool = False) -> DataFrame:
    """Where the next extraction of each incremental entity starts: the saved mark minus the lookback.

    `header` is the text to send to the source. Without a mark, or with ``force_full``, both are
    NULL: read everything.
    """
    entities = store.spark.createDataFrame([(name,) for name in INCREMENTAL], "entity_name string")
    saved = store.read("sync_state").select("entity_name", F.col("last_modified_time_utc").alias("saved_mark"))
    since = F.when(~F.lit(force_full), minus_minutes(F.col("saved_mark"), lookback_minutes))
    bounds = entities.join(saved, "entity_name", "left").withColumn("since_utc", since)
    return bounds.withColumn("header", since_header(F.col("since_utc")))
