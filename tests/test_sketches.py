"""The fixed-memory summaries stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from tidemark.jobs import approx
from tidemark.jobs.landing import _batch_record_lines, _lags
from tidemark.operators.project import keyed


def test_distinct_keys_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {
        (r["module"], r["day_utc"]): r["n"]
        for r in keyed(_batch_record_lines(spark, folder))
        .groupBy("module", F.to_date("landed_at").alias("day_utc"))
        .agg(F.count_distinct("record_id").alias("n"))
        .collect()
    }
    got = {(r["module"], r["day_utc"]): r["approx_keys"] for r in approx.approx_distinct_keys_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _exact_quantile(values, q):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


def test_lag_quantiles_within_rank_or_relative_band(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lags = {}
    for r in _lags(spark, folder).select("module", F.to_date("landed_at").alias("d"), "lag").collect():
        lags.setdefault((r["module"], r["d"]), []).append(r["lag"])
    got = {(r["module"], r["day_utc"]): (r["p50"], r["p95"]) for r in approx.approx_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for key, values in lags.items():
        for q, estimate in zip((0.5, 0.95), got[key]):
            exact = _exact_quantile(values, q)
            lo, hi = _exact_quantile(values, max(q - 0.01, 0.0)), _exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= estimate <= hi or abs(estimate - exact) <= 0.05 * abs(exact)


def test_heavy_owners_band_and_estimates(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = _batch_record_lines(spark, folder).filter(F.col("owner_id").isNotNull())
    counts = lines.groupBy(F.to_date("landed_at").alias("d"), "owner_id").agg(F.count("*").alias("n")).collect()
    totals, exact = {}, {}
    for r in counts:
        totals[r["d"]] = totals.get(r["d"], 0) + r["n"]
        exact[(r["d"], r["owner_id"])] = r["n"]
    got = {(r["day_utc"], r["owner_id"]): r["est_lines"] for r in approx.approx_top_owners(spark, folder).collect()}
    for (day, owner), n in exact.items():
        share = n / totals[day]
        if share >= 0.05:
            assert (day, owner) in got
        if share < 0.04:
            assert (day, owner) not in got
    assert all(abs(est - exact[k]) <= 0.10 * exact[k] for k, est in got.items())
