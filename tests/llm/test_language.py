import pytest
from pyspark.sql import functions as F

from tidemark.llm.language import UNKNOWN, _counts, identify, keep_languages, learn_profiles


def test_held_out_documents_are_recognised(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    profiles = learn_profiles(docs.where("doc_id % 4 != 2"))
    assert profiles.groupby("lang").size().max() <= 300
    held = docs.where("doc_id % 4 = 2").select("lang", identify(F.col("text"), profiles).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["found"]["score"] <= 1 for r in held)


def test_profile_ranks_ngrams_by_frequency(spark):
    profiles = learn_profiles(spark.createDataFrame([("aab", "x"), ("a", "x"), (None, "x"), ("b", None)], "text string, lang string"))
    assert profiles["gram"].tolist()[:2] == [ord("a"), 32 << 21 | ord("a")]


def test_odd_rows(spark, odd_documents, no_documents):
    kept = keep_languages(odd_documents, ["en"])
    assert kept.columns == odd_documents.columns
    letters = [r for r in odd_documents.collect() if any(c.isalpha() for c in r["text"] or "")]
    assert kept.count() == len(letters)
    assert keep_languages(no_documents, ["en"]).count() == 0
    unlabelled = odd_documents.select(identify(F.col("text"), learn_profiles(no_documents)).alias("found"))
    assert {tuple(r["found"]) for r in unlabelled.collect()} == {(UNKNOWN, 0.0)}


def test_texts_stay_when_no_row_has_a_label(spark, odd_documents):
    kept = keep_languages(odd_documents.withColumn("lang", F.lit(None).cast("string")), ["en"])
    letters = [r["text"] for r in odd_documents.collect() if any(c.isalpha() for c in r["text"] or "")]
    assert sorted(r["text"] for r in kept.collect()) == sorted(letters)


def test_only_wanted_languages_stay(spark):
    texts = {"en": "the tide and the gull over the water", "de": "der Strand und die Flut an der Küste"}
    docs = spark.createDataFrame([(i, texts[lang] + f" {i}", lang) for i in range(20) for lang in texts], "doc_id long, text string, lang string")
    assert {r["lang"] for r in keep_languages(docs, ["de"]).collect()} == {"de"}
    assert keep_languages(docs, ["de", "en"]).count() == 40
    assert keep_languages(docs, ["de", "en"], least_score=1.1).count() == 0


def test_prediction_equals_a_plain_search_for_the_least_distance(spark):
    """The out-of-place distance, written out for every language and n-gram."""
    docs = [(i, t, lang) for i, (t, lang) in enumerate([("the tide the gull", "en"), ("the water and the sand", "en"), ("der Strand der Wind", "de"), ("die Flut und das Meer", "de")])]
    profiles = learn_profiles(spark.createDataFrame(docs, "doc_id long, text string, lang string"), size=40)
    places = {lang: dict(zip(rows["gram"], rows["place"])) for lang, rows in profiles.groupby("lang")}
    texts = ["the sand and the tide", "das Wasser und der Sand", "a", "gull Flut"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", identify(F.col("text"), profiles, size=40).alias("f"))
    for text, (lang, score) in found.collect():
        grams, n = _counts(text)
        top = [g for _, g in sorted(zip(-n, grams))][:40]
        distance = {name: sum(abs(place[g] - i) if g in place else 40 for i, g in enumerate(top)) for name, place in places.items()}
        best = min(sorted(distance), key=distance.get)
        assert lang == best and score == pytest.approx(1 - distance[best] / (40 * len(top)))
