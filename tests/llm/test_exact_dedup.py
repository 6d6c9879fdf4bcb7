from collections import defaultdict

import pytest

from tidemark.llm.exact_dedup import PRIMES, drop_exact_copies, fingerprints, mark_exact_copies


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    return {text: (max((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()}


@pytest.mark.parametrize("primes", [PRIMES, (3, 5)], ids=["production", "colliding"])
def test_groups_equal_plain_grouping(odd_documents, primes):
    rows = odd_documents.collect()
    found = mark_exact_copies(odd_documents, chunk_bytes=16, primes=primes).collect()
    assert len(found) == len(rows)
    want = expected(rows)
    for row in found:
        assert (row["keep_id"], row["group_size"]) == want[row["text"] or ""]
        assert not row["kept"] or row["doc_id"] == row["keep_id"]
    assert sum(row["kept"] for row in found) == len(want)


def test_one_row_of_each_text_stays(odd_documents, no_documents):
    kept = drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [row["text"] or "" for row in kept.collect()]
    assert sorted(texts) == sorted(expected(odd_documents.collect()))
    assert drop_exact_copies(no_documents).count() == 0


def test_fingerprint_is_the_same_in_any_cut(spark):
    data = bytes(range(256)) * 3
    rows = spark.createDataFrame([(1, 1, bytearray(data)), (2, 2, bytearray(b"\0" + data))], "uid long, doc_id long, data binary")
    number = int.from_bytes(data, "big")
    for cut in (7, 64, 1 << 20):
        found = {r["uid"]: r for r in fingerprints(rows, cut).collect()}
        assert [found[1]["h1"], found[1]["h2"]] == [number % p for p in PRIMES]
        assert found[2]["n_bytes"] == found[1]["n_bytes"] + 1
