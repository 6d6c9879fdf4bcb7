"""Fixed-memory summaries of the landed changes: distinct keys, lag quantiles, heavy owners.

Each aggregate keeps a sketch of bounded size per group (HLL for distinct
counts, Greenwald-Khanna for quantiles, a frequent-items sketch for heavy
hitters), merged map-side before the shuffle, so memory does not grow with the
number of lines per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.landing import _batch_record_lines, _lags
from tidemark.operators.project import keyed

HLL_LG_CONFIG_K = 14          # ~0.8% relative standard error
QUANTILE_ACCURACY = 10_000    # rank error about 1/10000
TOP_OWNERS_TRACKED = 4_096    # frequent-items map size per day
TOP_OWNERS_K = 32             # at most 20 owners can each hold 5% of a day
HEAVY_SHARE = 0.05
LIGHT_SHARE = 0.04


def approx_distinct_keys_daily(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct keys changed per module and landing day."""
    lines = keyed(_batch_record_lines(spark, path))
    per_day = lines.groupBy("module", F.to_date("landed_at").alias("day_utc")).agg(
        F.hll_sketch_agg("record_id", HLL_LG_CONFIG_K).alias("_sketch")
    )
    return per_day.select("module", "day_utc", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_keys"))


def approx_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimated median and 95th percentile of sync lag per module and landing day."""
    lags = _lags(spark, path)
    per_day = lags.groupBy("module", F.to_date("landed_at").alias("day_utc")).agg(
        F.percentile_approx("lag", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q")
    )
    return per_day.select(
        "module", "day_utc", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p95")
    )


def approx_top_owners(spark: SparkSession, path: str) -> DataFrame:
    """Each landing day's heaviest owners of changes, from a frequent-items sketch.

    Owners whose estimated share passes the midpoint of the 4%-5% band are kept;
    the sketch's estimates are far tighter than that band at these map sizes.
    """
    lines = _batch_record_lines(spark, path).filter(F.col("owner_id").isNotNull())
    per_day = lines.groupBy(F.to_date("landed_at").alias("day_utc")).agg(
        F.count("*").alias("_total"),
        F.expr(f"approx_top_k(owner_id, {TOP_OWNERS_K}, {TOP_OWNERS_TRACKED})").alias("_top"),
    )
    items = per_day.select("day_utc", "_total", F.explode("_top").alias("t"))
    threshold = F.col("_total") * F.lit((HEAVY_SHARE + LIGHT_SHARE) / 2)
    return items.filter(F.col("t.count") >= threshold).select(
        "day_utc", F.col("t.item").alias("owner_id"), F.col("t.count").cast("double").alias("est_lines")
    )
