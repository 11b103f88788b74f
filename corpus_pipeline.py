"""Prepare the ``documents`` table for training: from raw texts to packed token sequences.

Stages run in order, each on all that the one before kept:

1. language: drop documents whose language can't be told;
2. near copies: keep one document of each group;
3. repeated passages: cut what an earlier document has too, and drop documents of which nothing is left;
4. secrets: replace credentials by a mark;
5. packing: lay the documents' tokens out in sequences of 2048.

``run`` applies them to a data folder.  Its rows are pieces of documents with their token ids; the pieces
of one ``sequence_id``, in the order of ``offset``, are a training sequence.  All stages accept extra
columns and an empty table, which gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.llm import language_id, packing, secret_scan, simhash_dedup, substring_dedup
from edpulse.llm.frames import stored


def recognised_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """``docs`` without null and empty texts, those without letters and those of no clear language.

    Repeated rows are judged alike.  If no row names its language, all texts with letters stay.
    """
    return language_id.keep_recognised(docs, language_id.fit(docs))


def single_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The document of smallest id in each group of near copies; null and empty texts are copies of each other."""
    return simhash_dedup.keep_first_copies(docs)


def first_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """``docs`` without the passages that a document of smaller id has too; null and blank texts go."""
    cut = substring_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.filter(F.col("text").rlike(r"\S"))


def without_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All of ``docs``, with a mark in place of each credential; null and empty texts have none."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pieces of all of ``docs`` with their token ids; null and empty texts are an end token alone."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("language", recognised_languages),
    ("near copies", single_copies),
    ("repeated passages", first_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The packed sequences of ``<source>/documents.parquet``; results between stages go to the shared folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source))
    return STAGES[-1][1](spark, docs, source)
