import numpy as np

from tidemark.llm import vector_dedup
from tidemark.llm.vector_dedup import mark_similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain_answer(rows, cosine):
    """Links by comparing every pair."""
    usable = [r[2] is not None and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1]) for r in rows]
    unit = [np.array(r[1], np.float64) / np.linalg.norm(np.array(r[1], np.float64)) if ok else None for r, ok in zip(rows, usable)]
    near = {i: [j for j in range(len(rows)) if i != j and usable[i] and usable[j] and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= cosine] for i in range(len(rows))}
    least = {}
    for i in range(len(rows)):
        if i not in least:
            group, todo = {i}, [i]
            while todo:
                new = set(near[todo.pop()]) - group
                group |= new
                todo += new
            least |= dict.fromkeys(group, min((rows[j][0] for j in group if rows[j][0] is not None), default=None))
    return [(rows[i][0], len(near[i]), least[i]) for i in range(len(rows))]


def test_finds_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    rows = []
    for i in range(600):
        vector = centres[i % 40 if i % 3 else 0] + rng.normal(size=32) * (0.1 if i % 5 else 1)
        rows.append((i, vector.astype(np.float32).tolist(), i % 2, "x"))
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, []]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    rows += [(7, rows[7][1], 1, "x"), (None, rows[7][1], 1, "x"), (2000, rows[7][1], None, "x"), (2001, rows[7][1], None, "x")]
    want = plain_answer(rows, 0.98)
    found = mark_similar_vectors(spark.createDataFrame(rows, SCHEMA), 0.98).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    got = sorted(key((r["vec_id"], r["n_links"], r["component_id"])) for r in found)
    want = sorted(map(key, want))
    assert [r[0] for r in got] == [r[0] for r in want]
    assert all(a[1] <= b[1] for a, b in zip(got, want))
    assert sum(r[1] for r in got) >= 0.99 * sum(r[1] for r in want) > 1000
    assert np.mean([a == b for a, b in zip(got, want)]) > 0.95
    assert sum(r["kept"] for r in found) == len({r["component_id"] for r in found})


def test_empty_table(spark):
    assert mark_similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_different_lengths_never_link(spark):
    rows = [(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0, 0.0], 1, "x"), (3, [2.0, 4.0], 1, "x")]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in mark_similar_vectors(spark.createDataFrame(rows, SCHEMA), 0.98).collect()}
    assert found == {1: (1, 1), 2: (0, 2), 3: (1, 1)}
