from collections import defaultdict

import numpy as np

from tidemark.llm import sharding
from tidemark.llm.sharding import matrix_row, shard


def test_shards_are_whole_exact_and_repeatable(spark):
    rows = spark.range(1003).selectExpr("id as doc_id", "if(id % 9 = 0, null, repeat('x', id)) as text", "'a' as shard").repartition(7)
    found = shard(rows, 10, block_rows=30).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1003))
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in shard(rows, 10, block_rows=30).collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in found}


def test_matrix_adds_up_and_is_fair():
    counts, columns = np.array([50, 0, 30, 20]), np.array([40, 35, 25])
    total = np.zeros((4, 3))
    for seed in range(2000):
        matrix = np.array([matrix_row(counts, columns, p, seed) for p in range(4)])
        assert (matrix.sum(axis=1) == counts).all() and (matrix.sum(axis=0) == columns).all()
        total += matrix
    assert np.allclose(total / 2000, np.outer(counts, columns) / 100, atol=0.3)


def test_own_draws_follow_the_law(monkeypatch):
    rng = np.random.default_rng(1)
    want = rng.hypergeometric(60, 140, 50, 20000)
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 0)
    found = np.array([sharding._draw(rng, 60, 140, 50) for _ in range(20000)])
    assert abs(found.mean() - 15) < 0.1 and abs(found.var() - want.var()) < 0.4
    assert sharding._draw(rng, 5, 0, 3) == 3 and sharding._draw(rng, 0, 5, 3) == 0 and sharding._draw(rng, 5, 5, 10) == 5


def test_odd_rows(odd_documents, no_documents):
    assert sorted(r["shard"] for r in shard(odd_documents, 3).select("shard").collect()) == sorted(i % 3 for i in range(odd_documents.count()))
    assert shard(no_documents, 3).count() == 0
