"""Upserting batches one by one equals one upsert of their union reduced to the last arrival."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.merge import last_write_per_key, upsert

SCHEMA = "record_id string, value string, seq bigint"

rows = st.lists(st.tuples(st.sampled_from(list("abcde")), st.sampled_from(["x", "y", None])), min_size=0, max_size=12)


def _df(spark, items, start=0):
    return spark.createDataFrame([(k, v, start + i) for i, (k, v) in enumerate(items)], SCHEMA)


def _key_rows(df):
    return sorted((r["record_id"], r["value"], r["seq"]) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(target=rows, batch=rows, cut=st.integers(min_value=0, max_value=12))
def test_splitting_a_batch_changes_nothing(spark, target, batch, cut):
    base = last_write_per_key(_df(spark, target), ["record_id"])
    whole = _df(spark, batch, start=100)
    first, second = whole.filter(whole.seq < 100 + cut), whole.filter(whole.seq >= 100 + cut)
    one_pass = upsert(base, last_write_per_key(whole, ["record_id"]), ["record_id"])
    two_pass = upsert(
        upsert(base, last_write_per_key(first, ["record_id"]), ["record_id"]),
        last_write_per_key(second, ["record_id"]),
        ["record_id"],
    )
    assert _key_rows(one_pass) == _key_rows(two_pass)
    again = upsert(one_pass, last_write_per_key(whole, ["record_id"]), ["record_id"])
    assert _key_rows(again) == _key_rows(one_pass)
    keys_before = {k for k, _ in target} | {k for k, _ in batch}
    assert {r[0] for r in _key_rows(one_pass)} == keys_before
