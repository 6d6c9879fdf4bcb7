"""Jobs over stored versions: what each table held over time, worked out from the changes alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.fields import comparable_fields, shown
from tidemark.functions.timestamps import minus_minutes
from tidemark.jobs.common import LOOKBACK_MINUTES, new_store, replay
from tidemark.operators.intervals import blocks_of_number, blocks_of_span, stretches
from tidemark.operators.project import keyed, project_records
from tidemark.plans.replay import Replay
from tidemark.schemas import CONTACTS, DEALS, HISTORY, RECORD_MODULES, USERS
from tidemark.sinks.scratch import stored


def _writes(r: Replay, module: str, *columns: str) -> DataFrame:
    """Each written batch's winning line per key: `run_id`, `job_id`, `record_id`, `seq` and ``columns``."""
    last = F.max(F.struct("seq", "job_id", *columns)).alias("w")
    return r.written_lines(module).groupBy("record_id", "run_id").agg(last).select("record_id", "run_id", "w.*")


def _begun_versions(r: Replay, module: str, *columns: str) -> DataFrame:
    """The writes that changed a key's stored text, found by the texts' checksums."""
    before = F.lag("text_sha256").over(Window.partitionBy("record_id").orderBy("run_id"))
    return _writes(r, module, "text_sha256", *columns).withColumn("before", before).where("NOT text_sha256 <=> before")


def _with_payload(r: Replay, lines: DataFrame) -> DataFrame:
    """Lines with their text. A page landed twice repeats its lines; any copy of a line has its text."""
    texts = r.landing.records.join(lines.select("seq"), "seq", "left_semi").groupBy("seq").agg(F.first("payload").alias("payload_json"))
    return lines.join(texts, "seq")


def record_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version of each contact and deal with the period in which it was current, as a table.

    A version begins where a key's stored text differs from the one stored before. Texts are
    compared by checksum, on rows without payloads; only lines that begin a version fetch theirs.
    """
    r = replay(spark, path, parse_once=True, extra={"text_sha256": F.sha2("payload", 256)})
    store = new_store(spark, "record_history")
    for e in (CONTACTS, DEALS):
        order = Window.partitionBy("record_id").orderBy("run_id")
        begun = _begun_versions(r, e.module, "owner_id", "owner_name", "created_time_utc", "modified_time_utc", "last_synced_at_utc")
        begun = begun.withColumn("valid_to_utc", F.lead("last_synced_at_utc").over(order))
        versions = _with_payload(r, begun).select(F.lit(e.module).alias("module"), "*", F.col("last_synced_at_utc").alias("valid_from_utc"))
        first = r.written_runs(e.module).agg(F.min("run_id")).first()[0]
        if first is not None:
            store.write(HISTORY, versions, first)
    return store.read(HISTORY)


def field_changes(spark: SparkSession, path: str) -> DataFrame:
    """Each field that differs between a stored contact or deal and what was stored before it: an audit trail.

    Only lines whose text changed are parsed. Values are compared as JSON values, so other spacing,
    escapes, field order or forms of a number are no change.
    """
    r = replay(spark, path, parse_once=True, extra={"text_sha256": F.sha2("payload", 256)})
    versions = None
    for module in RECORD_MODULES:
        rows = _with_payload(r, _begun_versions(r, module)).select(
            F.lit(module).alias("module"), "record_id", "run_id", comparable_fields(F.col("payload_json")).alias("new")
        )
        versions = rows if versions is None else versions.unionByName(rows)
    old = F.lag("new").over(Window.partitionBy("module", "record_id").orderBy("run_id"))
    both = versions.withColumn("old", old).where("old IS NOT NULL")
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    value = lambda side, name: F.try_element_at(F.col(side), name).alias(f"{side}_field")
    fields = both.select("module", "record_id", "run_id", F.inline(F.transform(names, lambda n: F.struct(n.alias("field"), value("old", n), value("new", n)))))
    change = F.when(F.col("old_field").isNull(), "added").when(F.col("new_field").isNull(), "removed").otherwise("changed")
    return fields.where("NOT old_field <=> new_field").select(
        "module", "record_id", "run_id", "field", change.alias("change"),
        shown(F.col("old_field")).alias("old_value"), shown(F.col("new_field")).alias("new_value"),
    )


def missing_from_full_read(spark: SparkSession, path: str) -> DataFrame:
    """Stored contacts and deals that neither the module's latest full read nor any later batch returned.

    The source no longer has them; the tables keep them, since a sync deletes nothing.
    """
    r = replay(spark, path, parse_once=True)
    full = r.written_runs().where("since_utc IS NULL").groupBy("module").agg(F.max("run_id").alias("full_run_id"))
    found = None
    for module in RECORD_MODULES:
        rows = r.final_rows(module).withColumn("module", F.lit(module)).join(full, "module").where("run_id < full_run_id").select(
            "module", "record_id", "full_run_id", F.col("run_id").alias("last_run_id"), "owner_id", "modified_time_utc", "last_synced_at_utc"
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def mark_regressions(spark: SparkSession, path: str) -> DataFrame:
    """Written batches after which the saved mark lies before a stored time, and what the next bound would skip.

    A stored row is current from the batch that wrote it up to the next one that wrote its key.
    Rows are counted per day of change for blocks of consecutive batches, so the table after any
    batch is summed up from a few blocks; only the day of the bound is looked at row by row.
    """
    r = replay(spark, path, parse_once=True)
    runs = r.written_runs().filter(F.col("module").isin(*RECORD_MODULES))
    place = (F.row_number().over(Window.partitionBy("module").orderBy("run_id")) - 1).cast("long")
    runs = stored(
        runs.select(
            "run_id", "job_id", "module", "entity_name", F.col("mark_after").alias("saved_mark"), place.alias("place"),
            F.count("*").over(Window.partitionBy("module")).alias("end"),
        ).withColumn("next_bound", minus_minutes(F.col("saved_mark"), LOOKBACK_MINUTES)),
        "written-runs",
    )
    rows = _writes(r, CONTACTS.module, "module", "modified_time_utc").unionByName(_writes(r, DEALS.module, "module", "modified_time_utc"))
    following = F.lead("place").over(Window.partitionBy("module", "record_id").orderBy("place"))
    rows = rows.join(runs.select("run_id", "place", "end"), "run_id").select(
        "module", "modified_time_utc", F.to_date("modified_time_utc").alias("day"), F.col("place").alias("since"),
        F.coalesce(following, "end").alias("until"),
    )
    rows = stored(rows, "current-spans")
    total = [F.sum("n").alias("n"), F.max("newest").alias("newest")]
    spans = rows.groupBy("module", "since", "until", "day").agg(F.count("*").alias("n"), F.max("modified_time_utc").alias("newest"))
    blocks = spans.select("module", "day", "n", "newest", F.inline(blocks_of_span(F.col("since"), F.col("until"))))
    blocks = blocks.groupBy("module", "level", "index", "day").agg(*total)
    held = runs.select("*", F.inline(blocks_of_number(F.col("place")))).join(blocks, ["module", "level", "index"])
    bound_day = F.to_date("next_bound")
    tables = held.groupBy("run_id").agg(
        F.max("newest").alias("newest_stored"), F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).alias("undated"),
        F.coalesce(F.sum(F.when(F.col("day") < bound_day, F.col("n"))), F.lit(0)).alias("days_before"),
    )
    behind = runs.join(tables, "run_id").where("saved_mark < newest_stored")
    that_day = behind.select("run_id", "module", "place", "next_bound", bound_day.alias("day")).join(rows, ["module", "day"])
    that_day = that_day.where("since <= place AND place < until AND modified_time_utc < next_bound")
    that_day = that_day.groupBy("run_id").agg(F.count("*").alias("that_day"))
    skipped = F.col("days_before") + F.coalesce("that_day", F.lit(0))
    return behind.join(that_day, "run_id", "left").select(
        "run_id", "job_id", "entity_name", "saved_mark", "newest_stored", "next_bound", skipped.alias("skipped"),
        (F.col("rows") - F.col("undated") - skipped).alias("reread"), "undated",
    )


def owner_mapping_history(spark: SparkSession, path: str) -> DataFrame:
    """From which job to which each row of the owner mapping was there.

    Each record names its owner from the job that wrote it up to the next job that wrote it again;
    each user likewise has a name and an email. The mapping's periods follow from these changes,
    without building the mapping after every job.
    """
    r = replay(spark, path, parse_once=True)
    until = lambda: F.lead("job_id").over(Window.partitionBy("record_id").orderBy("job_id")).alias("until")
    named = None
    for module in RECORD_MODULES:
        rows = _writes(r, module, "owner_id", "owner_name").select("owner_id", "owner_name", F.col("job_id").alias("since"), until())
        named = rows if named is None else named.unionByName(rows)
    named = stretches(named.where("owner_id IS NOT NULL"), ["owner_id", "owner_name"])

    users = _writes(r, USERS.module, "full_name", "email").select(
        F.col("record_id").alias("owner_id"), "full_name", "email", F.col("job_id").alias("since"), until()
    )
    users = stretches(users, ["owner_id", "full_name", "email"])
    # Before a user's first snapshot the mapping has neither name nor email for them.
    unknown = users.groupBy("owner_id").agg(F.min("since").alias("until")).select(
        "owner_id", F.lit(None).cast("string").alias("full_name"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("bigint").alias("since"), "until",
    )
    users = users.unionByName(unknown).withColumnsRenamed({"since": "user_since", "until": "user_until"})
    both = named.join(users, "owner_id", "left").select(
        "owner_id", F.coalesce("full_name", "owner_name").alias("owner_name"), "email",
        F.greatest("since", "user_since").alias("since"), F.least("until", "user_until").alias("until"),
    )
    rows = stretches(both.where("until IS NULL OR since < until"), ["owner_id", "owner_name", "email"])
    jobs = r.landing.runs.groupBy(F.col("job_id").alias("since")).agg(F.min("started_at").alias("from_utc"))
    return rows.join(jobs, "since").select(
        "owner_id", "owner_name", "email", F.col("since").alias("from_job_id"), "from_utc", F.col("until").alias("until_job_id")
    )


def unstored_changes(spark: SparkSession, path: str) -> DataFrame:
    """Contacts and deals whose newest landed change never reached the tables, to fetch them again.

    Landed lines count wherever they lie: in failed and skipped runs and beyond a run's last page.
    """
    r = replay(spark, path, parse_once=True)
    every = keyed(project_records(r.landing.records)).groupBy("module", "record_id").agg(
        F.max(F.struct(F.col("modified_time_utc").alias("at"), (-F.col("run_id")).alias("run"))).alias("newest")
    )
    written = None
    for module in RECORD_MODULES:
        lines = r.written_lines(module).groupBy("module", "record_id").agg(F.max("modified_time_utc").alias("newest_written"), F.lit(True).alias("stored"))
        written = lines if written is None else written.unionByName(lines)
    both = every.join(written, ["module", "record_id"], "left").select(
        "module", "record_id", F.coalesce("stored", F.lit(False)).alias("stored"), F.col("newest.at").alias("newest_landed"), "newest_written", (-F.col("newest.run")).alias("run_id")
    )
    return both.where("NOT stored OR newest_landed > newest_written OR (newest_landed IS NOT NULL AND newest_written IS NULL)")
