import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_all_stages_run_on_odd_documents(spark, odd_documents):
    """Each stage keeps the documents' columns; the last packs what is left."""
    docs, sizes = odd_documents, [odd_documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").cache()
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == before.columns
        if name in ("exact copies", "near copies"):
            assert docs.select("text").distinct().count() == sizes[-1]
    # Five rows have no letters; four rows hold one text.
    assert sizes[1:3] == [sizes[0] - 5, sizes[0] - 8]
    assert docs.where("length > 2048").count() == 0 and docs.agg({"length": "sum"}).first()[0] > 30_000
