import random

from tidemark.llm.line_dedup import drop_repeated_lines


def plain_removed(rows, run_words):
    """Line numbers to remove: those in any run of enough words that was seen before."""
    seen, out = set(), []
    for doc_id, text in rows:
        lines = [(i, x.strip(" ")) for i, x in enumerate((text or "").split("\n")) if x.split()]
        gone = set()
        for lo in range(len(lines)):
            words = 0
            for hi in range(lo + 1, len(lines) + 1):
                words += len(lines[hi - 1][1].split())
                key = tuple(x for _, x in lines[lo:hi])
                if words >= run_words and key in seen:
                    gone |= set(range(lines[lo][0], lines[hi - 1][0] + 1))
                seen.add(key)
        out.append(sorted(gone))
    return out


def made_up_rows():
    rng = random.Random(5)
    line = lambda: " ".join(rng.choice("salt wind sail rope knot deck mast keel".split()) for _ in range(rng.randint(3, 12)))
    passages = [[line() for _ in range(n)] for n in (2, 4, 6, 9, 14)]
    rows = []
    for i in range(60):
        text = [line() for _ in range(rng.randint(1, 8))]
        for passage in rng.sample(passages, rng.choice([0, 1, 2])):
            at = rng.randint(0, len(text))
            text[at:at] = [*passage, ""]
        rows.append((i, "\n".join(text)))
    rows += [(60, " ".join(["long"] * 55)), (61, "x\n" + " ".join(["long"] * 55) + "\ny"), (62, None), (63, "")]
    return rows


def test_removes_what_a_plain_search_finds(spark):
    rows = made_up_rows()
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 20).orderBy("doc_id").collect()
    for (doc_id, text), gone, row in zip(rows, plain_removed(rows, 20), found):
        assert row["removed_lines"] == gone, doc_id
        left = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if text else text
        assert row["text"] == left and bool(row["source_ids"]) == bool(gone)


def test_odd_rows(odd_documents, no_documents):
    found = drop_repeated_lines(odd_documents, 30)
    assert found.count() == odd_documents.count()
    same = [r for r in found.collect() if r["removed_lines"]]
    assert [(r["doc_id"], r["text"]) for r in same].count((2, "")) == 2 and (None, "") in [(r["doc_id"], r["text"]) for r in same]
    assert drop_repeated_lines(no_documents).count() == 0
