import math
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixing import mix, mixed, weights_in_turn, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(words, weights, share):
    """Reshare the excess over twice a source's words until none is above."""
    total, full, target = share * sum(words.values()), set(), {}
    while True:
        rest = total - sum(2 * words[s] for s in full)
        free = sum(weights[s] for s in words if s not in full)
        target = {s: 2 * words[s] if s in full else rest * weights[s] / free for s in words}
        more = {s for s in words if target[s] > 2 * words[s]}
        if not more:
            return target
        full |= more


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (1 + i * 7919 % 97 + (900 if i % 211 == 0 else 0)), "abcde"[min(i % 13, 4)] if i % 17 else None) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_meet_their_targets(documents):
    rows = mix(documents, weights_in_turn(documents), 1.5, word_count(F.col("text"))).collect()
    words, taken, target = {}, {}, {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r["text"])) and 0 <= r["copies"] <= 2
        words[r["source"]] = words.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    want = plain_targets(words, dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2])), 1.5)
    for source in words:
        assert math.isclose(target[source], want[source], rel_tol=1e-9)
        assert abs(taken[source] - target[source]) <= 1000  # one document
    given = {s: sum(r["rate"] * r["size"] for r in rows if r["source"] == s) for s in words}
    assert all(math.isclose(given[s], target[s], rel_tol=1e-6) for s in words)


def test_reruns_agree_and_rows_repeat(documents):
    weights = weights_in_turn(documents)
    copies = lambda: {r["doc_id"]: r["copies"] for r in mix(documents.repartition(5), weights, 1.5, word_count(F.col("text"))).collect()}
    first = copies()
    assert first == copies()
    counts = {r["doc_id"]: r["count"] for r in mixed(documents, weights, 1.5).groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in first.items() if n}


def test_odd_rows(odd_documents, no_documents):
    result = mix(odd_documents, weights_in_turn(odd_documents), 1.5, word_count(F.col("text")))
    assert result.count() == odd_documents.count() and result.where("copies is null or copies > 2").count() == 0
    assert mixed(odd_documents, weights_in_turn(odd_documents), 1.5).columns == odd_documents.columns
    assert mixed(no_documents, weights_in_turn(no_documents), 1.5).count() == 0
