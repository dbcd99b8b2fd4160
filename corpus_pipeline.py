"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame: the documents
that remain, with their columns, and at the end the place of each document's
tokens in the training sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketscout.llm.bpe import default_vocabulary
from marketscout.llm.line_dedup import drop_repeated_lines
from marketscout.llm.outliers import keep_usual_documents
from marketscout.llm.packing import pack_documents
from marketscout.llm.rule_ensemble import keep_good_documents
from marketscout.llm.simhash import drop_near_duplicates
from marketscout.llm.text import checkpoint_folder
from marketscout.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break fixed rules or lie far outside what is usual for their source."""
    return keep_usual_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier learnt from ``labels`` finds poor."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out of documents that an earlier document holds."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs, width=4, distance=4)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents in sequences of 4,096 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each reads the Parquet files that the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        written = f"{checkpoint_folder(spark)}/stage-{uuid4().hex}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
