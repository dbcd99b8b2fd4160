"""Named Parquet tables of an input folder, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketscout import schemas

LISTINGS = "listings"
LISTING_LINES = "listing_lines"
LISTING_CHANGES = "listing_changes"
INCOME_ROWS = "income_rows"
CATEGORY_GROUPS = "category_groups"

_DECLARED = {
    LISTINGS: schemas.LISTINGS,
    LISTING_LINES: schemas.LISTING_LINES,
    LISTING_CHANGES: schemas.LISTING_CHANGES,
    INCOME_ROWS: schemas.INCOME_ROWS,
    CATEGORY_GROUPS: schemas.CATEGORY_GROUPS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, projecting to the declared schema when known."""
    df = spark.read.parquet(table_path(folder, name))
    declared = _DECLARED.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTINGS)


def listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING_LINES)


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING_CHANGES)


def income_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCOME_ROWS)


def category_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATEGORY_GROUPS)
