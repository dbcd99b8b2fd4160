"""Jobs that publish their result as a table, in place of the one from the run before.

Each takes ``(spark, folder)`` like :mod:`marketscout.plans.jobs`, writes its
table below :func:`tables_folder` and returns what it wrote.  Other programs
read the table at its fixed path, e.g. ``spark.read.parquet(f"{tables}/clean_businesses")``.
A run that fails leaves the earlier table as it was.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from marketscout.operators import history
from marketscout.plans import jobs
from marketscout.session import shared_folder
from marketscout.sources import jsonl, tables
from marketscout.sources.marts import write_category_marts
from marketscout.sources.storage import replace_table

#: Spark setting that names the folder for published tables.
TABLES_SETTING = "spark.marketscout.tables"


def tables_folder(spark: SparkSession, folder: str) -> str:
    """Where results over the input ``folder`` are published.

    That is the folder named by ``spark.marketscout.tables``.  Without the
    setting, each input folder gets its own below ``spark.checkpoint.dir``.
    """
    named = spark.conf.get(TABLES_SETTING, None)
    if named:
        return named.rstrip("/")
    source = folder.rstrip("/")
    return f"{shared_folder(spark)}/tables/{source.rpartition('/')[2]}-{zlib.crc32(source.encode()):08x}"


def _publish(result: DataFrame, folder: str, name: str) -> DataFrame:
    return replace_table(result, f"{tables_folder(result.sparkSession, folder)}/{name}")


def _publish_marts(mart: DataFrame, folder: str) -> DataFrame:
    return write_category_marts(mart, f"{tables_folder(mart.sparkSession, folder)}/marts")


def city_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """The city that most listings of each postal code name."""
    return _publish(jobs.city_consensus(spark, folder), folder, "city_consensus")


def clean_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with checked postal codes, agreed cities and split categories."""
    return _publish(jobs.clean_businesses(spark, folder), folder, "clean_businesses")


def income_features(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen demographic features of each postal code and state."""
    return _publish(jobs.income_features(spark, folder), folder, "income_features")


def enrich_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings with the features of their place."""
    return _publish(jobs.enrich_businesses(spark, folder), folder, "enriched")


def cluster_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Places in five clusters of similar income and marriage."""
    return _publish(jobs.cluster_zips(spark, folder), folder, "zip_profiles")


def listing_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state of each business after the change feed."""
    return _publish(jobs.listing_upserts(spark, folder), folder, "listing_snapshot")


def listing_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that hold no record, with the reason; the records are written by the same pass.

    The table ``listing_lines`` has two partitions, which
    :func:`marketscout.sources.jsonl.records_of` and ``quarantine_of`` read.
    """
    path = f"{tables_folder(spark, folder)}/listing_lines"
    sorted_out = jsonl.sort_out_lines(tables.listing_lines(spark, folder))
    return jsonl.quarantine_of(replace_table(sorted_out, path, jsonl.write_sorted_out))


def opportunity_mart_unclustered(spark: SparkSession, folder: str) -> DataFrame:
    """The daily marts: places scored for every category, without clusters."""
    return _publish_marts(jobs.opportunity_mart_unclustered(spark, folder), folder)


def mart_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the marts that the change feed leads to; returns how each place moved."""
    before, after = jobs.marts_around_changes(spark, folder)
    return history.mart_movements(before, _publish_marts(after, folder))
