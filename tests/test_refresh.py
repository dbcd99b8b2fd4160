"""End-to-end refresh from raw files: marts, staged tables, strictness and resuming."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from marketscout.operators.scoring import custom_group, load_groups
from marketscout.schemas import LISTING_RECORD
from marketscout.sources import storage, tables

SCORE_COLUMNS = ["category", "postal_code", "state", "similarity_score", "opportunity_score", "current_supply"]


def _raw(spark, folder, root, bad_line=False, below=None):
    listings = tables.listings(spark, folder)
    if below is not None:
        listings = listings.where(F.col("seq") < below)
    cols = [f.name for f in LISTING_RECORD.fields]
    listings.repartitionByRange(3, "seq").sortWithinPartitions("seq").select(*cols).write.json(f"{root}/business")
    if bad_line:
        with open(f"{root}/business/zz-extra.json", "w") as fh:
            fh.write('{"business_id": "x"} trailing\n')
    income = tables.income_rows(spark, folder)
    income.coalesce(1).write.option("header", "true").csv(f"{root}/income")
    return f"{root}/business", f"{root}/income"


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*SCORE_COLUMNS).collect())


def test_a_table_is_replaced_but_nothing_else(spark, scratch):
    path = f"{scratch}/numbers"
    storage.replace_table(spark.range(5), path)
    assert storage.replace_table(spark.read.parquet(path).where("id > 1"), path).count() == 3
    assert spark.read.parquet(path).count() == 3
    spark.range(2).write.parquet(f"{scratch}/foreign")
    with pytest.raises(FileExistsError):
        storage.replace_table(spark.range(9), f"{scratch}/foreign")
    assert spark.read.parquet(f"{scratch}/foreign").count() == 2
