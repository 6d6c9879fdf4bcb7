"""From raw documents to packed training sequences, one stored step after another.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage reads what its predecessor kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, language, mixing, packing, simhash
from tidemark.sinks.scratch import stored_alone

#: Texts in other languages go.
LANGUAGES = ("de", "en", "es", "fr")


def wanted_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in other languages go, and so do null and empty texts and those without letters.

    Repeated rows all stay or all go. Nulls in other columns don't matter, except that only rows
    with a language teach one.
    """
    return language.keep_languages(docs, LANGUAGES)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts stays, the one with the largest doc_id.

    Null and empty texts are one group. Of repeated rows one stays; a null doc_id is the smallest.
    """
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly identical texts stays, the one with the smallest doc_id.

    Null, empty and blank texts are one group. Of repeated rows one stays; a null doc_id comes last.
    """
    return simhash.drop_near_copies(docs, words_per_shingle=3, distance=3)


def sources_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeat or go until each source has its share of one and a half times all words.

    A null source is a source of its own. Repeated rows are all taken equally often. Null, empty and
    blank texts add no words to a share and go or stay by their source's rate.
    """
    return mixing.mixed(docs, mixing.weights_in_turn(docs), share=1.5)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 2048. Null and empty texts are an end mark alone; repeated rows are all packed."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", wanted_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", sources_mixed),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again.

    The results stay in the checkpoint folder; what a stage writes on its way goes.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_alone(spark, name.replace(" ", "-"), lambda: stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
