"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscout.llm import (
    exact_dedup,
    language_model,
    line_dedup,
    outliers,
    packing,
    rule_ensemble,
    sharding,
    simhash,
    url_trust,
    wrappers,
)
from marketscout.llm.bpe import default_vocabulary, token_digests, token_ids
from marketscout.sources.tables import read_table

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each set of equal texts: the newest, that with the largest id."""
    return exact_dedup.exact_duplicates(documents(spark, folder), keep="largest")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each text is to a language model learnt from four fifths of the documents."""
    return language_model.language_scores(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from the labelled ones."""
    return rule_ensemble.quality_scores(documents(spark, folder), read_table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document and digests of its ids and of what they decode to."""
    vocabulary = default_vocabulary()
    tokens = token_digests(token_ids(F.col("text"), vocabulary), vocabulary)
    return documents(spark, folder).select("doc_id", tokens.alias("t")).select("doc_id", "t.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of each document, and whether rules and its source's usual range let it pass."""
    return outliers.quality_report(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document earlier ones hold, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be used, by rules or by the links of its host."""
    return url_trust.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in training sequences of 4,096 tokens."""
    return packing.pack_documents(documents(spark, folder), default_vocabulary())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with the same number of documents, equal texts together."""
    placed = sharding.balanced_shards(documents(spark, folder), 8)
    return placed.select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ by four bits at most."""
    return simhash.near_duplicates(documents(spark, folder), width=4, distance=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, and its length."""
    return wrappers.main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
