"""Runnable corpus jobs: (spark, folder with documents.parquet or embeddings.parquet) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    exact_dedup, language, language_model, line_dedup, main_text, manifest, mixing, packing, ranking, sharding, simhash, token_files, vector_dedup,
)
from tidemark.sinks.scratch import scratch_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which copy stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    docs = exact_dedup.mark_exact_copies(_documents(spark, folder).withColumn("text_sha256", digest))
    return docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints are at most three bits apart."""
    docs = simhash.mark_near_copies(_documents(spark, folder).select("doc_id", "text"), words_per_shingle=3, distance=3)
    return docs.select("doc_id", "fingerprint", "component_id")


def _remainder(divisor: int) -> Column:
    """A document's fold: the checksum of its doc_id as text, modulo `divisor`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from profiles learned on three of four folds."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times all words."""
    docs = _documents(spark, folder).select("doc_id", "text", "source")
    mixed = mixing.mix(docs, mixing.weights_in_turn(docs), share=1.5, size=mixing.word_count(F.col("text")))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies", "rate", "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(_documents(spark, folder), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards of equal row counts."""
    dealt = sharding.shard(_documents(spark, folder), shards=40)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, in order, and read every document back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_tokens(_documents(spark, folder), scratch_folder(spark, "token-ids"), vocabulary)
    documents = token_files.read_tokens(files)
    return documents.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines, 50 words and longer, that an earlier place has."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder)).select("doc_id", "removed_lines", "source_ids", "text")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under a model learned on four of five folds."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_remainder(5) == 1, F.lit(False))
    model = language_model.train(docs.where(~held_out), order=3)
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosines reach 0.98."""
    found = vector_dedup.mark_similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.98)
    return found.select("vec_id", "n_links", "component_id", "kept")


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, checked against texts of which half have lost their line ends."""
    docs = _documents(spark, folder)
    leaf = lambda text: manifest.digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])
    received = F.when(_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("source", "doc_id", leaf(F.col("text")).alias("leaf"), leaf(received).alias("received"))
    proved = manifest.manifest(leaves).withColumn("folded_root", manifest.fold(F.col("received"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = ranking.build_index(_documents(spark, folder))
    return ranking.rank(index, spark.read.parquet(f"{folder}/benchmark.parquet"), top=50)
