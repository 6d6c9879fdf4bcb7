"""Landed page files: one JSON envelope per page response.

Layout: ``<root>/module=<module>/run_id=<run>/page-<n>.json``, each file holding the
response body ``{"data": [...], "info": {"more_records": ...}}`` (``users`` instead of
``data`` for the directory). An empty 204/304 response is landed as ``{}`` so that it
still gives a row. Each array element keeps its exact JSON text.

Pages from files or from raw responses become landed tables with :func:`land_pages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import configure_session
from tidemark.schemas import ENTITIES, RECORD_MODULES, USERS
from tidemark.sources.landing import PAGE_COLUMNS, RECORD_COLUMNS, RUN_COLUMNS, USER_COLUMNS, Landing

# A line's place in landing order is one number: the run, then the page, then the position. Page
# and position take their whole range of values, so any three fit into the 38 digits of a decimal.
RANGE = 1 << 31


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed page file: module, run_id, page_no, fetched_at, more_records, records.

    Reading fails on a truncated file instead of returning a row of NULLs, which
    would look like a last page.
    """
    schema = "data array<string>, users array<string>, info struct<more_records: boolean>"
    pages = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("basePath", root)
        .json(f"{root.rstrip('/')}/module=*/run_id=*/page-*.json")
    )
    # module and run_id come from the folder names; the page number from the file name.
    page_no = F.regexp_extract(F.col("_metadata.file_path"), r"page-(\d+)\.json$", 1).cast("int")
    return pages.select(
        F.col("module").cast("string").alias("module"), F.col("run_id").cast("bigint").alias("run_id"),
        page_no.alias("page_no"), F.to_utc_timestamp("_metadata.file_modification_time", F.current_timezone()).cast("timestamp_ntz").alias("fetched_at"),
        F.col("info.more_records").alias("more_records"), F.coalesce("data", "users").alias("records"),
    )


def page_lines(pages: DataFrame) -> DataFrame:
    """Flatten pages into lines in arrival order; a page without records gives none."""
    kept = [c for c in ("fetched_at",) if c in pages.columns]
    exploded = pages.select("module", "run_id", "page_no", *kept, F.posexplode("records").alias("pos", "payload"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    seq = whole("run_id") * F.lit(RANGE * RANGE).cast("decimal(19,0)") + (F.col("page_no").cast("bigint") * RANGE + F.col("pos"))
    return exploded.select(seq.alias("seq"), "module", "run_id", "page_no", "pos", *kept, "payload")


def page_table(pages: DataFrame) -> DataFrame:
    """The page rows a run's cut-off needs: a 200 page per file with its paging info and count."""
    return pages.select(
        "run_id", "module", "page_no", "fetched_at", "records",
        F.when(F.col("records").isNull() & F.col("more_records").isNull(), F.lit(204)).otherwise(F.lit(200)).alias(
            "http_status"
        ),
        "more_records",
        F.size("records").alias("record_count"),
        F.lit(None).cast("string").alias("error_text"),
    )


def land_pages(runs: DataFrame, pages: DataFrame, modules: dict[str, str] | None = None) -> Landing:
    """The landed tables of pages that still hold their `records`.

    ``modules`` gives the source's own module name for `contacts`, `deals` or `users` where it
    differs from the usual one. Runs and pages of other modules are left out. ``runs`` has the
    columns of landed runs, ``pages`` those of landed pages, with `records` for `record_count`.
    """
    configure_session(runs.sparkSession)
    names = {(modules or {}).get(e.name, e.module): e.module for e in ENTITIES}
    usual = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])

    def renamed(frame: DataFrame) -> DataFrame:
        return frame.filter(F.col("module").isin(*names)).withColumn("module", usual[F.col("module")])

    pages = renamed(pages)
    lines = page_lines(pages).withColumnRenamed("fetched_at", "landed_at")
    return Landing(
        runs=renamed(runs).select(*RUN_COLUMNS),
        pages=pages.withColumn("record_count", F.coalesce(F.array_size("records"), F.lit(0))).select(*PAGE_COLUMNS),
        records=lines.filter(F.col("module").isin(*RECORD_MODULES)).select(*RECORD_COLUMNS),
        users=lines.filter(F.col("module") == USERS.module).select(*USER_COLUMNS),
    )


def land_page_files(runs: DataFrame, root: str, modules: dict[str, str] | None = None) -> Landing:
    """The landed tables of page files under ``root``; ``runs`` has a row for each extraction to sync."""
    files = read_page_files(runs.sparkSession, root)
    return land_pages(runs, page_table(files).withColumn("page_id", F.lit(None).cast("bigint")), modules)
