"""Set-based replay of landed sync jobs.

A sync job extracts Contacts, then Deals, then users, and stops at the first
module whose run is incomplete or breaks a stored-table limit. Applying many
jobs one after the other has a closed form, which is what this module builds:

* whether a run is written depends only on its own pages and lines and on the
  earlier modules of its job, never on stored state;
* upserting batches in order equals one upsert of their union reduced to the
  last arrival (greatest ``seq``) per key, since landing order follows run order;
* the saved mark after a run is the last non-NULL batch mark among the written
  runs of that entity up to it, a running window over a small per-run table.

So a replay of any number of jobs is a handful of joins, aggregates and windows
instead of a loop over jobs. The per-run table (:attr:`Replay.run_facts`) has one
row per run and stays small; the line-level work scales with the landed data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import minus_minutes, since_header
from tidemark.operators import constraints as C
from tidemark.operators.merge import last_write_per_key
from tidemark.operators.pages import lines_of_complete_runs, page_verdicts
from tidemark.operators.project import RECORD_ROW, USER_ROW, keyed, project_records, project_users
from tidemark.schemas import ENTITIES, RECORD_MODULES, entity_name_of, module_rank
from tidemark.sinks.scratch import stored
from tidemark.sources.landing import Landing

DEFAULT_LOOKBACK_MINUTES = 5


class Replay:
    """The landed jobs of ``landing.runs`` applied in order, from ``marks_before``.

    ``marks_before`` (``entity_name``, ``last_modified_time_utc``) holds the marks
    saved before these runs; ``pending`` (a boolean column over ``landing.runs``)
    marks the runs to apply, the other runs only inform the job skip rule.
    ``alone`` applies each run by itself, whatever the earlier modules of its job did.
    ``parse_once`` writes the projected lines and the per-run table when first used. What is built
    on them then reads typed columns and parses no payload twice; the rows come without payloads.
    ``extra`` adds columns to the contact and deal lines (see :func:`project_records`).
    """

    def __init__(
        self,
        landing: Landing,
        lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
        marks_before: DataFrame | None = None,
        pending: Column | None = None,
        alone: bool = False,
        parse_once: bool = False,
        extra: dict[str, Column] | None = None,
    ) -> None:
        self.landing = landing
        self.lookback_minutes = lookback_minutes
        self.marks_before = marks_before
        self.alone = alone
        self.parse_once = parse_once
        self.extra = extra or {}
        self.pending = pending if pending is not None else F.lit(True)

    def _parsed(self, projected: DataFrame, purpose: str) -> DataFrame:
        if not self.parse_once:
            return projected
        return stored(projected.drop("payload", "payload_json"), purpose)

    # ------------------------------------------------------------------ runs
    @cached_property
    def verdicts(self) -> DataFrame:
        """page_cutoff: one row per run."""
        return page_verdicts(self.landing.runs, self.landing.pages)

    def _complete(self, modules: tuple[str, ...]) -> DataFrame:
        return self.verdicts.filter(F.col("module").isin(*modules))

    @cached_property
    def record_lines(self) -> DataFrame:
        """Projected contact and deal lines of complete runs, up to the terminal page.

        Copies of a line (equal ``seq``) are not removed here; consumers that count
        lines deduplicate narrow columns, and the key reduction treats copies as ties.
        Parsing costs far more than reading, so the lines are spread over all cores first:
        a few large files or row groups would keep only as many tasks busy.
        """
        lines = lines_of_complete_runs(self.landing.records, self._complete(RECORD_MODULES)).repartition("seq")
        return self._parsed(project_records(lines, self.extra), "record-lines")

    @cached_property
    def user_lines(self) -> DataFrame:
        """Projected user lines of complete users runs, up to the terminal page."""
        lines = lines_of_complete_runs(self.landing.users, self._complete(("users",)))
        return self._parsed(project_users(lines), "user-lines")

    @cached_property
    def run_stats(self) -> DataFrame:
        """Per complete run: distinct lines, violation counts and the batch mark."""
        rec = (
            self.record_lines.select(
                "run_id", "seq", "mark_time",
                (~F.col("is_object")).alias("bad_json"),
                C.too_long_key().alias("too_long_key"),
                C.too_long_owner().alias("too_long_owner"),
                F.lit(False).alias("too_long_user"),
            )
        )
        usr = self.user_lines.select(
            "run_id", "seq", F.lit(None).cast("timestamp_ntz").alias("mark_time"),
            (~F.col("is_object")).alias("bad_json"),
            C.too_long_key().alias("too_long_key"),
            F.lit(False).alias("too_long_owner"),
            C.too_long_user().alias("too_long_user"),
        )
        narrow = rec.unionByName(usr).dropDuplicates(["seq", "run_id"])
        return narrow.groupBy("run_id").agg(
            F.count("*").alias("lines"),
            *[F.count_if(F.col(c)).alias(c) for c in C.COUNT_COLUMNS],
            F.max("mark_time").alias("batch_mark"),
        )

    @cached_property
    def run_facts(self) -> DataFrame:
        """One row per run: verdict, constraint counts, written flag, marks and bounds."""
        runs = self.landing.runs.withColumn("pending", self.pending)
        facts = (
            runs.join(self.verdicts.drop("module"), "run_id", "left")
            .join(self.run_stats, "run_id", "left")
            .withColumn("entity_name", entity_name_of(F.col("module")))
            .withColumn("rank", module_rank(F.col("module")))
        )
        complete = F.col("complete")
        counts = {c: F.when(complete, F.coalesce(F.col(c), F.lit(0))) for c in C.COUNT_COLUMNS}
        facts = facts.select(
            *[c for c in facts.columns if c not in C.COUNT_COLUMNS and c != "lines"],
            F.when(complete, F.coalesce(F.col("lines"), F.lit(0))).alias("lines"),
            *[v.alias(k) for k, v in counts.items()],
        )
        ok = complete & (F.greatest(*[F.col(c) for c in C.COUNT_COLUMNS]) == 0)
        facts = facts.withColumn("ok", F.coalesce(ok, F.lit(False)))
        # A module is written only after every earlier one of its job was; a missing run counts as failed.
        earlier = Window.partitionBy("job_id").orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
        before_ok = F.size(F.collect_set(F.when(F.col("ok"), F.col("rank"))).over(earlier)) == F.col("rank") - 1
        facts = facts.withColumn("written", F.col("ok") & (F.lit(self.alone) | before_ok))

        chain = Window.partitionBy("module").orderBy("run_id")
        written_mark = F.when(F.col("written") & F.col("pending"), F.col("batch_mark"))
        prior = F.last(written_mark, ignorenulls=True).over(chain.rowsBetween(Window.unboundedPreceding, -1))
        if self.marks_before is not None:
            seed = self.marks_before.select(
                "entity_name", F.col("last_modified_time_utc").alias("_seed_mark")
            )
            facts = facts.join(seed, "entity_name", "left")
            mark_before = F.coalesce(prior, F.col("_seed_mark"))
        else:
            mark_before = prior
        incremental = F.col("module").isin(*RECORD_MODULES)
        facts = facts.withColumn("mark_before", F.when(incremental, mark_before))
        since = F.when(~F.col("force_full") & F.col("mark_before").isNotNull(),
                       minus_minutes(F.col("mark_before"), self.lookback_minutes))
        facts = (
            facts.withColumn("batch_mark", F.when(incremental, F.col("batch_mark")))
            .withColumn("mark_after", F.when(F.col("written") & incremental,
                                              F.coalesce(F.col("batch_mark"), F.col("mark_before"))))
            .withColumn("since_utc", F.when(incremental, since))
            .withColumn("header", since_header(F.col("since_utc")))
            .drop("_seed_mark")
        )
        return stored(facts, "run-facts") if self.parse_once else facts

    def written_runs(self, module: str | None = None) -> DataFrame:
        """Runs whose batch is applied (pending and written), optionally of one module."""
        df = self.run_facts.filter(F.col("written") & F.col("pending"))
        return df.filter(F.col("module") == module) if module else df

    # --------------------------------------------------------------- tables
    def written_lines(self, module: str) -> DataFrame:
        """Keyed projected lines of the applied batches of ``module``, with the run's stamp."""
        lines = self.user_lines if module == "users" else self.record_lines.filter(F.col("module") == module)
        runs = self.written_runs(module).select("run_id", "job_id", F.col("started_at").alias("last_synced_at_utc"))
        return keyed(lines).join(F.broadcast(runs), "run_id")

    def _rows(self, module: str, keys: list[str]) -> DataFrame:
        row = USER_ROW if module == "users" else (*RECORD_ROW, *self.extra)
        winners = last_write_per_key(self.written_lines(module), keys, "seq")
        return winners.select("run_id", *[c for c in row if c in winners.columns], "last_synced_at_utc")

    def final_rows(self, module: str) -> DataFrame:
        """The applied batches reduced to their last arrival per key, in stored row shape with ``run_id``."""
        return self._rows(module, ["record_id"])

    def batch_rows(self, module: str) -> DataFrame:
        """As :meth:`final_rows`, without ``run_id``."""
        return self.final_rows(module).drop("run_id")

    def run_rows(self, module: str) -> DataFrame:
        """The applied batches, each reduced to its last arrival per key, with ``run_id``."""
        return self._rows(module, ["run_id", "record_id"])

    # -------------------------------------------------------------- reports
    def run_report(self) -> DataFrame:
        """One row per applied run: what it fetched, the bound it started from, the mark it saved."""
        return self.written_runs().select(
            "run_id",
            "job_id",
            F.col("module").alias("module_api_name"),
            F.col("lines").cast("bigint").alias("rows_upserted"),
            F.col("since_utc").alias("incremental_from_utc"),
            F.col("batch_mark").alias("last_modified_written_utc"),
        )

    def marks(self) -> DataFrame:
        """The mark each applied run saves for its entity; undated batches save none."""
        runs = self.written_runs().filter(F.col("module").isin(*RECORD_MODULES) & F.col("batch_mark").isNotNull())
        return runs.select(
            "run_id", "entity_name", F.col("batch_mark").alias("last_modified_time_utc"), F.col("started_at").alias("updated_at_utc")
        )
