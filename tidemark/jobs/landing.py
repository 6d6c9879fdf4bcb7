"""Jobs over the landed lines: scans, projections, checks and extraction monitoring.

Every function takes the session and the folder holding the landed tables and
returns a DataFrame; none of them writes, except where a side table is the point.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidemark.functions import payload as P
from tidemark.functions.text import strip
from tidemark.functions.timestamps import seconds_between
from tidemark.jobs.common import landing, new_store, replay
from tidemark.operators import constraints as C
from tidemark.operators import project as proj
from tidemark.operators.pages import lines_of_complete_runs
from tidemark.operators.quantiles import exact_quantile
from tidemark.schemas import RECORD_MODULES, USERS
from tidemark.sinks.scratch import stored
from tidemark.sources.landing import changed_since, distinct_lines

INCREMENTAL_SINCE = "2024-02-15 00:00:00"
HOT_KEYS_PER_MODULE = 20
LAG_THRESHOLD_SECONDS = 86_400  # a day, as the sync runs daily


def _all_record_lines(spark: SparkSession, path: str) -> DataFrame:
    return proj.project_records(distinct_lines(landing(spark, path).records))


def _batch_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Distinct projected lines of complete Contacts and Deals runs, up to the terminal page."""
    return distinct_lines(replay(spark, path).record_lines)


# ----------------------------------------------------------------- scans
def scan_record_pages(spark: SparkSession, path: str) -> DataFrame:
    """Contact and deal lines of complete runs up to the terminal page, one row per line."""
    r = replay(spark, path)
    cut = r.verdicts.filter(F.col("module").isin(*RECORD_MODULES))
    lines = lines_of_complete_runs(r.landing.records, cut)
    return distinct_lines(lines).select("seq", "module", "run_id", "page_no", "pos", "payload")


def scan_user_pages(spark: SparkSession, path: str) -> DataFrame:
    """User directory lines of complete users runs up to the terminal page."""
    r = replay(spark, path)
    cut = r.verdicts.filter(F.col("module") == USERS.module)
    lines = lines_of_complete_runs(r.landing.users, cut)
    return distinct_lines(lines).select("seq", "run_id", "page_no", "pos", "payload")


def page_cutoff(spark: SparkSession, path: str) -> DataFrame:
    """Per run: complete or not, the terminal page, the records kept and why a run fails."""
    return replay(spark, path).verdicts


def incremental_scan(spark: SparkSession, path: str, since: str = INCREMENTAL_SINCE) -> DataFrame:
    """Lines modified at or after ``since`` (inclusive), plus undated lines, from every run."""
    kept = changed_since(_all_record_lines(spark, path), "modified_time_utc", since)
    return kept.select("seq", "module", "run_id", "modified_time_utc", "payload")


# ----------------------------------------------------------- projections
def record_key_filter(spark: SparkSession, path: str) -> DataFrame:
    """Each landed line's stripped key; lines without a usable key are dropped."""
    lines = distinct_lines(landing(spark, path).records)
    parsed = lines.select("seq", "module", P.record_key(P.field(P.parse(F.col("payload")), "id")).alias("record_id"))
    return parsed.filter(F.col("record_id").isNotNull())


def resolve_owner(spark: SparkSession, path: str) -> DataFrame:
    """Each landed line's owner from the first non-empty owner object."""
    return _all_record_lines(spark, path).select("seq", "module", "owner_id", "owner_name")


def normalize_timestamps(spark: SparkSession, path: str) -> DataFrame:
    """Each landed line's creation and modification times as UTC."""
    return _all_record_lines(spark, path).select("seq", "module", "created_time_utc", "modified_time_utc")


def payload_preserve(spark: SparkSession, path: str) -> DataFrame:
    """The landed text of every keyed scanned line, byte for byte."""
    return proj.keyed(_batch_record_lines(spark, path)).select("seq", "record_id", "payload_json")


def project_records(spark: SparkSession, path: str) -> DataFrame:
    """The stored contact or deal row for every landed line, keyless ones included."""
    return _all_record_lines(spark, path).select(
        "seq", "module", "record_id", "owner_id", "owner_name", "created_time_utc", "modified_time_utc",
        "payload_json",
    )


def project_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored user row for every landed user line."""
    lines = proj.project_users(distinct_lines(landing(spark, path).users))
    return lines.select("seq", "record_id", "full_name", "email", "status", "payload_json")


@pandas_udf(StringType())
def _source_encoding(payloads: pd.Series) -> pd.Series:
    """Compact JSON in source key order with non-ASCII escaped, as the source app re-encodes."""

    def encode(text: str) -> str | None:
        try:
            return json.dumps(json.loads(text), separators=(",", ":"), default=str)
        except ValueError:
            return None

    return payloads.map(encode)


def reference_payload_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Each keyed line with its payload re-encoded the way the source app stores it.

    The encoder is a small per-line Python helper run over Arrow batches; the
    lines are still scanned, keyed and partitioned by Spark.
    """
    lines = proj.keyed(_all_record_lines(spark, path))
    return lines.select("seq", "module", "run_id", "record_id", _source_encoding(F.col("payload")).alias("payload_json"))


# ---------------------------------------------------------------- checks
def high_water_mark(spark: SparkSession, path: str) -> DataFrame:
    """Per complete Contacts or Deals run: the greatest modification time over all its lines."""
    r = replay(spark, path)
    runs = r.verdicts.filter(F.col("complete") & F.col("module").isin(*RECORD_MODULES)).select("run_id", "module")
    stats = runs.join(r.run_stats, "run_id", "left")
    return stats.select(
        "run_id", "module", F.col("batch_mark").alias("mark"), F.coalesce(F.col("lines"), F.lit(0)).alias("lines")
    )


def enforce_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Per complete run of any module: limit violations; any non-zero count fails the batch."""
    facts = replay(spark, path).run_facts.filter("complete")
    return facts.select(
        "run_id", "module", *[F.col(c).cast("bigint").alias(c) for c in C.COUNT_COLUMNS],
        C.all_ok().alias("ok"),
    )


def quarantine_rows(spark: SparkSession, path: str) -> DataFrame:
    lines = _batch_record_lines(spark, path)
    return lines.select("seq", "module", "run_id", C.quarantine_reason().alias("reason"), "payload").filter(
        F.col("reason").isNotNull()
    )


def quarantine_records(spark: SparkSession, path: str) -> DataFrame:
    """Scanned contact and deal lines that cannot be stored, with the first reason, kept in a side table."""
    store = new_store(spark, "quarantine")
    store.write("quarantine", quarantine_rows(spark, path))
    return store.read("quarantine")


def relanded_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines landed more than once, as a repeated page landing causes."""
    lnd = landing(spark, path)

    def repeated(df: DataFrame, source: str) -> DataFrame:
        counts = df.groupBy("seq").agg(F.first("run_id").alias("run_id"), F.count("*").alias("copies"))
        return counts.filter(F.col("copies") > 1).select(F.lit(source).alias("source"), "seq", "run_id", "copies")

    return repeated(lnd.records, "crm_records").unionByName(repeated(lnd.users, "user_records"))


def duplicate_keys_in_run(spark: SparkSession, path: str) -> DataFrame:
    """Keys a complete run returned more than once, as shifting pages cause."""
    lines = proj.keyed(_batch_record_lines(spark, path))
    per_key = lines.groupBy("run_id", "record_id").agg(
        F.first("module").alias("module"),
        F.count("*").alias("copies"),
        (F.min("payload") == F.max("payload")).alias("same_payload"),
        F.max("seq").alias("winner_seq"),
    )
    return per_key.filter(F.col("copies") >= 2)


def last_write_per_key(spark: SparkSession, path: str) -> DataFrame:
    """Each batch reduced to its last arrival per key, with the number of versions it had."""
    lines = proj.keyed(_batch_record_lines(spark, path))
    per_key = lines.groupBy("run_id", "record_id").agg(
        F.first("module").alias("module"),
        F.max_by(F.struct("seq", "modified_time_utc"), "seq").alias("w"),
        F.count("*").alias("versions"),
    )
    return per_key.select("run_id", "record_id", "module", "w.seq", "w.modified_time_utc", "versions")


def reconcile_run_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per complete run: landed = beyond_terminal + keyless + repeated + stored_keys, line by line."""
    r = replay(spark, path)
    done = r.verdicts.filter("complete").select("run_id", "module", "last_page")

    def counts(lines: DataFrame, modules: tuple[str, ...]) -> DataFrame:
        runs = done.filter(F.col("module").isin(*modules))
        keyed_lines = distinct_lines(lines).join(runs.select("run_id", "last_page"), "run_id").select(
            "run_id",
            (F.col("page_no") > F.col("last_page")).alias("beyond"),
            P.record_key(P.field(P.parse(F.col("payload")), "id")).alias("record_id"),
        )
        fetched = ~F.col("beyond")
        agg = keyed_lines.groupBy("run_id").agg(
            F.count("*").alias("landed"),
            F.count_if(F.col("beyond")).alias("beyond_terminal"),
            F.count_if(fetched & F.col("record_id").isNull()).alias("keyless"),
            F.count_distinct(F.when(fetched, F.col("record_id"))).alias("stored_keys"),
            F.count_if(fetched & F.col("record_id").isNotNull()).alias("_keyed"),
        )
        return runs.select("run_id", "module").join(agg, "run_id", "left")

    both = counts(r.landing.records, RECORD_MODULES).unionByName(counts(r.landing.users, (USERS.module,)))
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("landed", "beyond_terminal", "keyless", "stored_keys", "_keyed")}
    return both.select(
        "run_id", "module", z["landed"].alias("landed"), z["beyond_terminal"].alias("beyond_terminal"),
        (z["landed"] - z["beyond_terminal"]).alias("fetched"), z["keyless"].alias("keyless"),
        (z["_keyed"] - z["stored_keys"]).alias("repeated"), z["stored_keys"].alias("stored_keys"),
    )


# ------------------------------------------------------------ monitoring
def run_page_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per run: pages, error pages, distinct landed lines and fetch duration."""
    lnd = landing(spark, path)
    status = F.col("http_status")
    pages = lnd.pages.groupBy("run_id").agg(
        F.count("*").alias("pages"),
        F.count_if(~status.isin(200, 204, 304) | F.col("error_text").isNotNull()).alias("error_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    rec = lnd.records.groupBy("run_id").agg(F.count_distinct("seq").alias("_rec_lines"))
    usr = lnd.users.groupBy("run_id").agg(F.count_distinct("seq").alias("_usr_lines"))
    out = lnd.runs.join(pages, "run_id", "left").join(rec, "run_id", "left").join(usr, "run_id", "left")
    lines = F.when(F.col("module") == USERS.module, F.col("_usr_lines")).otherwise(F.col("_rec_lines"))
    return out.select(
        "run_id", "module", "trigger_type", "started_at",
        F.coalesce(F.col("pages"), F.lit(0)).alias("pages"),
        F.coalesce(F.col("error_pages"), F.lit(0)).alias("error_pages"),
        F.coalesce(lines, F.lit(0)).alias("lines"),
        "first_fetch", "last_fetch",
        seconds_between(F.col("started_at"), F.col("last_fetch")).alias("duration_seconds"),
    )


def _lags(spark: SparkSession, path: str) -> DataFrame:
    lines = _batch_record_lines(spark, path).filter(F.col("modified_time_utc").isNotNull())
    return lines.withColumn("lag", seconds_between(F.col("modified_time_utc"), F.col("landed_at")))


def sync_lag_by_run(spark: SparkSession, path: str) -> DataFrame:
    """Per complete run: how long changes waited between modification and landing, in seconds."""
    return _lags(spark, path).groupBy("run_id").agg(
        F.first("module").alias("module"),
        F.count("*").alias("lines"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )


def lag_sla_breaches(spark: SparkSession, path: str, threshold: int = LAG_THRESHOLD_SECONDS) -> DataFrame:
    """Runs whose 95th-percentile lag exceeds ``threshold`` seconds, with the owners of their late lines.

    Owners rank by the number of late lines; those with equal numbers share a rank.
    """
    lines = distinct_lines(replay(spark, path, parse_once=True).record_lines).filter(F.col("modified_time_utc").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", "modified_time_utc", "landed_at")
    lags = stored(lines.select("run_id", "module", "owner_id", micros.alias("lag")), "lags")
    limit, seconds = threshold * 1_000_000, lambda c: (F.col(c) / F.lit(1_000_000.0))
    slow = exact_quantile(lags, "run_id", "lag", 95).filter(F.col("lag") > limit).select("run_id", seconds("lag").alias("p95_lag"))
    owners = lags.filter(F.col("lag") > limit).groupBy("run_id", "module", "owner_id").agg(F.count("*").alias("late_lines"), F.max("lag").alias("_max"))
    rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.col("late_lines").desc())).cast("bigint")
    return owners.join(slow, "run_id").select(
        "run_id", "owner_id", "module", "p95_lag", "late_lines", seconds("_max").alias("max_lag"), rank.alias("owner_rank")
    )


def owner_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    """Landed changes per owner, module and modification day."""
    lines = proj.keyed(_batch_record_lines(spark, path)).filter(F.col("modified_time_utc").isNotNull())
    return lines.groupBy(F.to_date("modified_time_utc").alias("day_utc"), "module", "owner_id").agg(
        F.count("*").alias("changes"), F.count_distinct("record_id").alias("distinct_keys")
    )


def hot_keys(spark: SparkSession, path: str, top: int = HOT_KEYS_PER_MODULE) -> DataFrame:
    """The keys with the most landed lines per module, ties to the smaller key.

    Counting is a partial aggregate; the per-module ranking keeps only each
    partition's local top entries before its shuffle, so no task sees all keys.
    """
    lines = record_key_filter(spark, path)
    counts = lines.groupBy("module", "record_id").agg(F.count("*").alias("lines"))
    w = Window.partitionBy("module").orderBy(F.col("lines").desc(), F.col("record_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("module", F.col("rank").cast("int"), "record_id", "lines")


def record_version_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per key: lines, runs and distinct modification times delivered, first and last landing."""
    lines = proj.keyed(_all_record_lines(spark, path))
    return lines.groupBy("module", "record_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("run_id").alias("runs"),
        (F.count_distinct("modified_time_utc") + F.max(F.when(F.col("modified_time_utc").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("versions"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )


# ------------------------------------------------------------- profiling
def payload_field_profile(spark: SparkSession, path: str) -> DataFrame:
    """Top-level payload fields per module and JSON type, with their share of parsed lines."""
    lnd = landing(spark, path)
    rec = distinct_lines(lnd.records).select("module", "payload")
    usr = distinct_lines(lnd.users).select(F.lit(USERS.module).alias("module"), "payload")
    parsed = rec.unionByName(usr).select("module", "payload", P.parse(F.col("payload")).alias("v"))
    objects = parsed.filter(P.is_object(F.col("payload"), F.col("v"))).select(
        "module", F.try_variant_get("v", "$", "map<string,variant>").alias("fields")
    )
    totals = objects.groupBy("module").agg(F.count("*").alias("_parsed"))
    fields = objects.select("module", F.explode("fields").alias("field", "value"))
    per_field = fields.groupBy("module", "field", P.field_type(F.col("value")).alias("json_type")).agg(
        F.count("*").alias("lines")
    )
    return per_field.join(totals, "module").select(
        "module", "field", "json_type", "lines", (F.col("lines") / F.col("_parsed")).cast("double").alias("share")
    )


# Shapes of Modified_Time text, checked in this order after stripping.
_ISO_DATE_TIME = r"^\d{4}-?\d\d-?\d\d[T ]\d\d(:?\d\d(:?\d\d([.,]\d+)?)?)?"
FORM_SHAPES = (
    ("iso_offset", _ISO_DATE_TIME + r"[+-]\d\d:\d\d$"),
    ("iso_z", _ISO_DATE_TIME + r"Z$"),
    ("iso_local", r"^\d{4}-?\d\d-?\d\d([T ]\d\d(:?\d\d(:?\d\d([.,]\d+)?)?)?)?$"),
    ("day_first", r"^\d\d?-\d\d?-\d{4}\s+\d\d?:\d\d?(:\d\d?)?$"),
)


def _form(value):
    """The text form of a Modified_Time value."""
    kind = P.field_type(value)
    text = strip(P.text_of(value))
    form = (
        F.when(value.isNull(), F.lit("missing"))
        .when(kind == "null", F.lit("null"))
        .when(kind == "number", F.lit("number"))
        .when((kind == "string") & (text == ""), F.lit("empty"))
    )
    for name, shape in FORM_SHAPES:
        form = form.when(text.rlike(shape), F.lit(name))
    return form.otherwise(F.lit("other"))


def timestamp_format_profile(spark: SparkSession, path: str) -> DataFrame:
    """Which text forms Modified_Time takes per module and landing day, and how many fail to parse."""
    lines = distinct_lines(landing(spark, path).records)
    projected = proj.project_records(lines).withColumn("_v", P.parse(F.col("payload")))
    profiled = projected.select(
        "module", F.to_date("landed_at").alias("day_utc"), _form(P.field(F.col("_v"), "Modified_Time")).alias("form"),
        "modified_time_utc",
    )
    return profiled.groupBy("module", "day_utc", "form").agg(
        F.count("*").alias("lines"), F.count_if(F.col("modified_time_utc").isNull()).alias("unparsed")
    )
