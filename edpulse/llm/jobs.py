"""Corpus jobs over the tables of a data folder: ``documents``, ``pages``, ``labels`` and ``embeddings``.

Each job is a function of ``(spark, source)``, where ``source`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.llm import (bpe_codec, collocations, language_id, minhash_dedup, packing, quality_classifier, quality_rules, secret_scan,
                         simhash_dedup, substring_dedup, topk_search, url_reputation, vector_codes)

#: Labelled texts from which the quality classifier learns at most.
QUALITY_SAMPLE = 6000


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Each document without the passages that earlier ones have: ``doc_id, text, removed_words``."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, removed_col="removed_words")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether to crawl each page, by url rules and else by its host's reputation."""
    pages = _table(spark, source, "pages")
    return url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages))


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Measures of each document's text and whether they satisfy the quality rules."""
    return quality_rules.judge_quality(_table(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """The probability that each document is good; a third of the ids is held out from learning."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    labels = (_table(spark, source, "labels").filter(F.col("quality").isNotNull() & (_fold("doc_id", 3) != 1))
              .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(QUALITY_SAMPLE))
    # The sample is bounded, so it may be sent to every task.
    weights = quality_classifier.fit(docs.join(F.broadcast(labels), "doc_id"))
    scored = quality_classifier.score(docs, weights)
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_texts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    ids = bpe_codec.encode(_table(spark, source, "documents"))
    digests = ids.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return (bpe_codec.decode(digests)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Credentials in each document: counts by kind, and all spans."""
    found = secret_scan.find_secrets(_table(spark, source, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(secret_scan.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_list(F.sort_array(F.concat("base", "linked"))).alias("spans"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    return topk_search.top_inner_products(_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)


def languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document; a fifth of the ids is held out from learning."""
    docs = _table(spark, source, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.filter(_fold("doc_id", 5) != 0))
    return (language_id.predict(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Training sequences of 2048 tokens: which piece of which document lies where."""
    return packing.pack(_table(spark, source, "documents"))


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = simhash_dedup.near_duplicates(_table(spark, source, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def vector_codebook_codes(spark: SparkSession, source: str) -> DataFrame:
    """A code of four bytes for each vector, with the error it makes."""
    return vector_codes.compress(_table(spark, source, "embeddings"))


def collocations_by_language(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_phrases(_table(spark, source, "documents"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """The smallest id among the documents that share most of their word shingles, for each document."""
    return minhash_dedup.near_duplicates(_table(spark, source, "documents"))
