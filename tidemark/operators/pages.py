"""Run completeness and the page cut-off.

An extraction walks its pages from 1 and stops at the first page that is empty
(204 or 304) or says no more records follow. A failed request, an unreadable
page or a missing page fails the whole run, so nothing of it is written. Pages
after the terminal page never matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OK_STATUSES = (200, 204, 304)
EMPTY_STATUSES = (204, 304)


def page_flags(pages: DataFrame) -> DataFrame:
    """Per page: ``bad`` (error status or error text) and ``terminal`` (ends the run)."""
    status = F.col("http_status")
    bad = ~status.isin(*OK_STATUSES) | F.col("error_text").isNotNull()
    ends = status.isin(*EMPTY_STATUSES) | ((status == 200) & ~F.coalesce(F.col("more_records"), F.lit(False)))
    return pages.select(
        "run_id", "page_no", "record_count", bad.alias("bad"), (~bad & ends).alias("terminal")
    ).filter(F.col("page_no") >= 1)


def page_verdicts(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per run: complete, last_page, kept_records and reason.

    The walk is expressed as three minima per run: the first absent page number,
    the first bad page and the first terminal page. Whichever comes first decides.
    """
    by_run = Window.partitionBy("run_id").orderBy("page_no")
    flagged = (
        page_flags(pages)
        .withColumn("_next", F.lead("page_no").over(by_run))
        .withColumn("_kept", F.sum("record_count").over(by_run.rowsBetween(Window.unboundedPreceding, 0)))
    )
    gap_after = F.when(F.col("_next").isNull() | (F.col("_next") > F.col("page_no") + 1), F.col("page_no") + 1)
    per_run = flagged.groupBy("run_id").agg(
        F.min("page_no").alias("_first_page"),
        F.min(gap_after).alias("_first_gap"),
        F.min(F.when(F.col("bad"), F.col("page_no"))).alias("_first_bad"),
        F.min(F.when(F.col("terminal"), F.struct(F.col("page_no").alias("p"), F.col("_kept").alias("k")))).alias(
            "_term"
        ),
    )
    first_missing = F.when(
        F.col("_first_page").isNull() | (F.col("_first_page") > 1), F.lit(1)
    ).otherwise(F.col("_first_gap"))
    term = F.col("_term.p")
    stop = F.least(first_missing, F.col("_first_bad"), term)
    complete = F.coalesce(term == stop, F.lit(False))
    return (
        runs.select("run_id", "module")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            "module",
            complete.alias("complete"),
            F.when(complete, term).cast("int").alias("last_page"),
            F.when(complete, F.col("_term.k")).cast("bigint").alias("kept_records"),
            F.when(complete, F.lit(None).cast("string"))
            .when(stop == first_missing, F.lit("missing_page"))
            .otherwise(F.lit("error_page"))
            .alias("reason"),
        )
    )


def lines_of_complete_runs(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of complete runs on pages up to the terminal page; all other lines are rejected.

    ``verdicts`` has one small row per run and is the side to broadcast. Left to choose, the
    planner may broadcast the lines: files of repeated snapshots are far smaller than their rows.
    """
    cut = verdicts.filter("complete").select("run_id", "last_page")
    return lines.join(F.broadcast(cut), "run_id").filter(F.col("page_no") <= F.col("last_page")).drop("last_page")
