import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, repeats and a long text, and columns named like those that operators add."""
    words = "tide marks fall over the grey sand while gulls turn and boats wait for water".split()
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    same = text(40)
    rows = [
        (1, same, "en", "a", 1), (2, same, "en", None, 2), (2, same, "en", None, 2), (None, same, None, "a", None),
        (3, None, None, None, None), (4, "", "en", "b", 0), (5, " \n\t", None, "b", 3), (None, None, None, None, None),
        (6, text(30_000), "en", "a", 9), (7, "123 !?", "en", "c", 6), (8, text(60) + " \x1c\x85 é", "en", "c", 6),
    ]
    rows += [(10 + i, text(20 + i), "en", "abc"[i % 3], i) for i in range(40)]
    docs = spark.createDataFrame(rows, COLUMNS)
    return docs.selectExpr("*", "'x' as uid", "'y' as kept", "'z' as copies", "'f' as fingerprint", "1 as doc")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
