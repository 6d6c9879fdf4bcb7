import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import language_model
from tidemark.llm.language_model import _discounts, score, train


def plain_model(texts, order):
    """The same model, from plain dictionaries."""
    runs, words = Counter(), Counter()
    for text in texts:
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", text or ""), "\n"]  # these texts are in lower case
        words.update(tokens)
        padded = [" "] * (order - 1) + tokens
        runs.update(zip(*(padded[i:] for i in range(order))))
    times = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    levels = {order: runs}
    for length in range(order - 1, 0, -1):
        levels[length] = Counter(run[1:] for run in levels[length + 1])
    lost = {length: _discounts(*times(counts)) for length, counts in levels.items()}
    follows = defaultdict(list)
    for length in range(2, order + 1):
        for run, n in levels[length].items():
            follows[run[:-1]].append(n)
    spare = sum(lost[1][min(n, 3)] for n in levels[1].values()) / len(levels[2]) / (len(words) + 1)

    def chance(*run):
        n, d = levels[len(run)][run], lost[len(run)]
        if len(run) == 1:
            return max(n - d[min(n, 3)], 0) / len(levels[2]) + spare
        if run[:-1] not in follows:
            return chance(*run[1:])
        after = follows[run[:-1]]
        return max(n - d[min(n, 3)], 0) / sum(after) + sum(d[min(k, 3)] for k in after) / sum(after) * chance(*run[1:])

    return chance, words


@pytest.mark.parametrize("order", [2, 3, 4])
@pytest.mark.parametrize("bucket_tokens", [100, 360, 1 << 21])  # nearly all words are frequent, half of them, none
def test_scores_equal_a_plain_model(spark, odd_documents, monkeypatch, bucket_tokens, order):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    trained = odd_documents.where("doc_id is null or doc_id % 3 > 0")
    chance, words = plain_model([r["text"] for r in trained.collect()], order)
    model = train(trained, order)
    assert (model.tokens, model.vocabulary) == (sum(words.values()), len(words))
    assert all(any(paths) == (bucket_tokens < 1 << 21) for paths in model.spread_runs)
    names = [*words, "never-seen"]
    for u in (" ", "tide", "over"):
        assert math.isclose(sum(chance(*[u] * (order - 1), w) for w in names), 1, rel_tol=1e-9)
    want = []
    for r in odd_documents.collect():
        tokens = [*r["text"].split(), "\n"] if r["doc_id"] and r["doc_id"] >= 10 else None
        if tokens:
            padded = [" "] * (order - 1) + tokens
            want.append((r["doc_id"], sum(math.log10(chance(*run)) for run in zip(*(padded[i:] for i in range(order))))))
    found = {r["doc_id"]: r for r in score(odd_documents, model).collect()}
    assert len(want) == 40 and score(odd_documents, model).count() == odd_documents.count()
    for doc_id, value in want:
        assert math.isclose(found[doc_id]["score"], value, rel_tol=1e-9)
    assert found[3]["n_tokens"] == found[4]["n_tokens"] == 1


def test_longer_runs_tell_more(spark):
    texts = ["a b c", "d b e"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs, triples = (score(docs, train(docs, order)).selectExpr("sum(score)").first()[0] for order in (2, 3))
    assert triples > pairs + 5


def test_beats_word_frequencies_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = score(docs.where("doc_id % 5 = 1"), train(docs.where("doc_id % 5 != 1"))).selectExpr("sum(score)", "sum(base_score)").first()
    assert found[0] > found[1] * 1.0 and found[0] < 0


def test_no_training_texts(spark, odd_documents, no_documents):
    rows = score(odd_documents, train(no_documents)).collect()
    assert len(rows) == odd_documents.count() and all(np.isfinite(r["score"]) for r in rows)
    assert score(no_documents, train(odd_documents)).count() == 0
