import datetime as dt
import random

import pytest
from landing_builder import T0, LandingBuilder
from pyspark.sql import functions as F

from tidemark.jobs import landing, sync, versions
from tidemark.operators.intervals import blocks_of_number, blocks_of_span, stretches
from tidemark.operators.quantiles import exact_quantile

HOUR = dt.timedelta(hours=1)


def _time(hours):
    return (T0 + hours * HOUR).isoformat() + "Z"


@pytest.fixture(scope="module")
def folder(spark):
    """Five made-up jobs; the fourth fails at its deals, the third contacts batch looks into the future."""
    b = LandingBuilder()
    contact = lambda i, hours, owner="7", name="Old": {"id": i, "Modified_Time": _time(hours), "Owner": {"id": owner, "name": name}}
    batches = [
        [contact("1", -50), contact("2", -40), {"id": "3"}],
        [contact("1", -50), contact("2", 20, "8", "Eight")],
        [contact("1", 5000), contact("4", 40)],
        [contact("4", 60, "9", "Nine")],
        [contact("1", -50)],
    ]
    for job, records in enumerate(batches, start=1):
        run = 10 * job
        full = job in (1, 3)
        b.run(run, job, "Contacts", hours=24 * job, force_full=full).page(run, "Contacts", 1, records=records)
        b.run(run + 1, job, "Deals", hours=24 * job + 1).page(run + 1, "Deals", 1, status=500 if job == 4 else 200, records=[])
        name = {"full_name": "Seven"} if job > 1 else {}
        b.run(run + 2, job, "users", hours=24 * job + 2).page(run + 2, "users", 1, records=[{"id": "7", "email": "s@x", **name}])
    return b.land(spark)


def test_history_holds_each_text_while_it_was_current(spark, folder):
    rows = versions.record_history(spark, folder).collect()
    found = sorted((r["record_id"], r["run_id"], r["valid_from_utc"], r["valid_to_utc"]) for r in rows if r["record_id"] != "3")
    day = lambda n: T0 + 24 * n * HOUR
    assert [(k, run, start) for k, run, start, _ in found] == [
        ("1", 10, day(1)), ("1", 30, day(3)), ("1", 50, day(5)), ("2", 10, day(1)), ("2", 20, day(2)), ("4", 30, day(3)), ("4", 40, day(4)),
    ]
    assert [end for *_, end in found] == [day(3), day(5), None, day(2), None, day(4), None]
    columns = ("record_id", "owner_id", "owner_name", "modified_time_utc", "payload_json")
    current = {tuple(r[c] for c in columns) for r in rows if r["valid_to_utc"] is None}
    assert current == {tuple(r[c] for c in columns) for r in sync.sync_contacts(spark, folder).collect()}


def test_records_the_latest_full_read_lacks(spark, folder):
    found = [(r["record_id"], r["full_run_id"], r["last_run_id"]) for r in versions.missing_from_full_read(spark, folder).collect()]
    assert sorted(found) == [("2", 30, 20), ("3", 30, 10)]


def test_marks_behind_the_stored_times(spark, folder):
    found = [tuple(r)[:2] + tuple(r)[3:] for r in sorted(versions.mark_regressions(spark, folder).collect())]
    # After job 4 contact 1 still lies in the future; after job 5 the mark is older than three rows.
    at = lambda hours: T0 + hours * HOUR
    bound = lambda hours: at(hours) - dt.timedelta(minutes=5)
    assert found == [(40, 4, at(60), at(5000), bound(60), 1, 2, 1), (50, 5, at(-50), at(60), bound(-50), 0, 3, 1)]


def test_owner_mapping_periods(spark, folder):
    found = {tuple(r[c] for c in ("owner_id", "owner_name", "email", "from_job_id", "until_job_id")) for r in versions.owner_mapping_history(spark, folder).collect()}
    assert found == {
        ("7", "Old", "s@x", 1, 2), ("7", "Seven", "s@x", 2, None), ("8", "Eight", None, 2, None), ("9", "Nine", None, 4, None),
    }


def test_stretches_of_overlapping_and_touching_spans(spark):
    spans = spark.createDataFrame([("a", 1, 3), ("a", 2, 5), ("a", 5, 6), ("a", 8, None), (None, 1, 2), (None, 3, 4)], "k string, since int, until int")
    found = sorted((r["k"] or "", r["since"], r["until"]) for r in stretches(spans, ["k"]).collect())
    assert found == [("", 1, 2), ("", 3, 4), ("a", 1, 6), ("a", 8, None)]


def test_blocks_meet_exactly_the_numbers_of_their_span(spark):
    spans = [(a, b) for a in range(12) for b in range(a, 12)]
    frame = spark.createDataFrame(spans, "a long, b long").select("a", "b", blocks_of_span(F.col("a"), F.col("b"), 5).alias("blocks"))
    held = {n: set(map(tuple, blocks)) for n, blocks in spark.range(12).select("id", blocks_of_number(F.col("id"), 5)).collect()}
    for a, b, blocks in frame.collect():
        for n in range(12):
            assert len(held[n] & set(map(tuple, blocks))) == len([x for x in blocks if tuple(x) in held[n]]) == (a <= n < b)


def test_quantiles_equal_a_sorted_list(spark):
    rng = random.Random(3)
    groups = {g: [rng.choice([-5, 7, rng.randrange(-10**15, 10**15), rng.randrange(100)]) for _ in range(n)] for g, n in (("a", 1), ("b", 20), ("c", 501))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    for percent in (50, 95, 100):
        want = {g: sorted(values)[-(-len(values) * percent // 100) - 1] for g, values in groups.items()}
        assert {r["g"]: r["v"] for r in exact_quantile(rows, "g", "v", percent).collect()} == want


def test_late_lines_per_owner(spark):
    b = LandingBuilder()
    late = lambda i, owner, days: {"id": str(i), "Modified_Time": _time(-24 * days), **({"Owner": {"id": owner}} if owner else {})}
    # Run 1: two of 20 lags exceed a day, so the 95th percentile does. Run 2: one of 20, so it doesn't.
    b.run(1, 1, "Contacts").page(1, "Contacts", 1, records=[late(i, "5", 0) for i in range(17)] + [late(17, "7", 3), late(18, None, 2), late(19, "7", 4)])
    b.run(2, 1, "Deals").page(2, "Deals", 1, records=[late(i, "5", 0) for i in range(19)] + [late(19, "7", 3)])
    found = [tuple(r) for r in landing.lag_sla_breaches(spark, b.land(spark)).collect()]
    day = 86400.0
    assert sorted(found, key=lambda r: r[-1]) == [(1, "7", "Contacts", 3 * day, 2, 4 * day, 1), (1, None, "Contacts", 3 * day, 1, 2 * day, 2)]


def test_changes_that_no_written_batch_delivered(spark):
    b = LandingBuilder()
    at = lambda i, hours: {"id": i, "Modified_Time": _time(hours)}
    b.run(1, 1, "Contacts").page(1, "Contacts", 1, records=[at("1", 1), at("2", 5), {"id": "3"}, {"id": "6"}])
    # The second run breaks off after its first page; the third delivers one of its changes again.
    b.run(2, 2, "Contacts", hours=24).page(2, "Contacts", 1, more=True, records=[at("1", 2), at("2", 4), at("3", 3), at("4", 1), {"id": "5"}, at("7", 9)])
    b.run(3, 3, "Contacts", hours=48).page(3, "Contacts", 1, records=[at("7", 9)])
    found = {r["record_id"]: (r["stored"], r["newest_landed"], r["newest_written"], r["run_id"]) for r in versions.unstored_changes(spark, b.land(spark)).collect()}
    hour = lambda n: T0 + n * HOUR
    assert found == {
        "1": (True, hour(2), hour(1), 2), "3": (True, hour(3), None, 2), "4": (False, hour(1), None, 2), "5": (False, None, None, 2),
    }
