"""Published tables: written at fixed paths, replaced by the next run, equal to the plain jobs."""

import os

import pytest

from marketscout.plans import jobs, published
from marketscout.sources import tables
from tests.conftest import data_root

TABLES = {
    "city_consensus": "city_consensus",
    "clean_businesses": "clean_businesses",
    "income_features": "income_features",
    "enrich_businesses": "enriched",
    "listing_upserts": "listing_snapshot",
    "opportunity_mart_unclustered": "marts",
}


@pytest.fixture
def folder(spark, scratch):
    spark.conf.set(published.TABLES_SETTING, scratch)
    yield os.path.join(data_root(), "sf0.001")
    spark.conf.unset(published.TABLES_SETTING)


def _rows(df, columns):
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("name", TABLES)
def test_second_run_replaces_the_table(spark, folder, scratch, name):
    expected = getattr(jobs, name)(spark, folder)
    for _ in range(2):
        returned = getattr(published, name)(spark, folder)
        assert returned.dtypes == expected.dtypes
        rows = _rows(returned, expected.columns)
        assert rows == _rows(expected, expected.columns)
        assert rows == _rows(spark.read.parquet(f"{scratch}/{TABLES[name]}"), expected.columns)


def test_clusters_are_published(spark, folder, scratch):
    places = published.cluster_zips(spark, folder)
    assert places.select("cluster_id").distinct().count() == 5
    assert spark.read.parquet(f"{scratch}/zip_profiles").count() == jobs.zip_profiles(spark, folder).count()


def test_movements_publish_the_marts_after_the_changes(spark, folder, scratch):
    published.opportunity_mart_unclustered(spark, folder)
    moves = published.mart_movements(spark, folder)
    assert _rows(moves, moves.columns) == _rows(jobs.mart_movements(spark, folder), moves.columns)
    after = moves.where("new_rank is not null").selectExpr("category", "postal_code", "state", "new_supply")
    marts = spark.read.parquet(f"{scratch}/marts").select("category", "postal_code", "state", "current_supply")
    assert _rows(after, after.columns) == _rows(marts, marts.columns)


def test_each_input_folder_has_its_own_tables(spark):
    found = {published.tables_folder(spark, f) for f in ("/a/day", "/b/day", "/b/day/")}
    assert len(found) == 2
