"""Structured Streaming over landed runs.

Whatever lands the pages writes one completion marker per run (a ``crm_runs``
row) once the run's pages and lines are landed. The markers are read with the
file stream source; each micro-batch applies the runs that have arrived with
:func:`tidemark.plans.sync.sync_pending`. All state lives in the store (tables,
marks and the run log), so the stream checkpoint only tracks which marker files
were read, a replayed micro-batch finds its runs already logged, and a restart
from the checkpoint resumes where the store says.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.pages import lines_of_complete_runs, page_verdicts
from tidemark.operators import constraints as C
from tidemark.operators.project import project_records
from tidemark.plans.replay import DEFAULT_LOOKBACK_MINUTES
from tidemark.plans.sync import sync_pending
from tidemark.schemas import RECORD_MODULES
from tidemark.sinks.tables import TableStore
from tidemark.sources.landing import Landing, distinct_lines

BatchHandler = Callable[[DataFrame, int], None]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, so it may outgrow an executor's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How many bytes of the waiting lines one micro-batch takes. Each batch opens every part of the state, however few its lines.
LINES_PER_BATCH = 16 * 1024**3


def _exact_file_glob(path: str) -> str:
    """A glob matching exactly one file, since the file source needs a directory or a pattern."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def marker_stream(spark: SparkSession, path: str, schema, is_file: bool) -> DataFrame:
    """Run markers as a stream, from a folder of marker files or one landed runs file."""
    source = _exact_file_glob(path) if is_file else path
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


def line_stream(spark: SparkSession, path: str, schema, is_file: bool) -> DataFrame:
    """Landed lines as a stream, many files to a micro-batch; ``path`` as in :func:`marker_stream`."""
    source = _exact_file_glob(path) if is_file else path
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", LINES_PER_BATCH).parquet(source)


def run_stream(markers: DataFrame, handler: BatchHandler, checkpoint: str) -> StreamingQuery:
    """Drain the available markers through ``handler`` and stop; rerun to resume."""
    return (
        markers.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def known_runs(landing: Landing, store: TableStore, arrived: DataFrame) -> Landing:
    """The landing restricted to runs whose markers arrived now or were applied before."""
    ids = arrived.select("run_id").unionByName(store.read("sync_log").select("run_id"))
    return landing.with_runs(landing.runs.join(ids.distinct(), "run_id", "left_semi"))


def sync_handler(landing: Landing, store: TableStore, lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES, run_by_run: bool = False) -> BatchHandler:
    """Apply each micro-batch's arrived runs to the store: check, upsert, then marks.

    With ``run_by_run`` a run's mark is saved before the next run's data, at the cost of a write
    or two for each run. Without it a batch takes one write per table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sync_pending(known_runs(landing, store, batch), store, lookback_minutes, run_by_run=run_by_run)

    return handle


def verdict_handler(landing: Landing, store: TableStore, table: str) -> BatchHandler:
    """Append one completeness verdict per arrived run, never revising an earlier one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = batch.select("run_id", "module").dropDuplicates(["run_id"])
        fresh = runs.join(store.read(table).select("run_id"), "run_id", "left_anti")
        store.write(table, page_verdicts(fresh, landing.pages))

    return handle


def quarantine_handler(landing: Landing, store: TableStore) -> BatchHandler:
    """Append the unstorable lines of each arrived complete Contacts or Deals run, each line once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = batch.filter(F.col("module").isin(*RECORD_MODULES)).select("run_id", "module")
        verdicts = page_verdicts(runs.dropDuplicates(["run_id"]), landing.pages)
        lines = distinct_lines(project_records(lines_of_complete_runs(landing.records, verdicts)))
        rows = lines.select("seq", "module", "run_id", C.quarantine_reason().alias("reason"), "payload").filter(
            F.col("reason").isNotNull()
        )
        store.write("quarantine", rows)

    return handle


def dedup_lines(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Pass each landed line on once: copies of a line share ``seq`` and are dropped.

    The dedup state holds every ``seq`` seen, in RocksDB; the parquet file sink commits each
    micro-batch through its log, so a restart emits no line twice.
    """
    writer = (
        lines.dropDuplicates(["seq"])
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)
