"""Monthly supply, backtests and expected supply against plainer computations."""

import os
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketscout.operators import changes, history, scoring
from marketscout.params import CLUSTER_FEATURES, ModelParams
from marketscout.plans import jobs
from marketscout.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_supply_trend_equals_a_snapshot_of_each_month(spark, folder):
    records, feed = tables.listings(spark, folder), tables.listing_changes(spark, folder)
    groups = scoring.load_groups(tables.category_groups(spark, folder))
    trend = jobs.supply_trend(spark, folder).toPandas()
    months = sorted(set(trend.month))
    assert len(months) > 2
    for month in (months[0], months[len(months) // 2], months[-1]):
        end = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        end = F.timestamp_seconds(F.lit(datetime(end.year, end.month, 1, tzinfo=timezone.utc).timestamp()))
        state = changes.listing_upserts(records.where(F.col("extracted_at") < end), feed.where(F.col("changed_at") < end))
        clean = history.clean_snapshot(state.where("is_open = 1"))
        counts = scoring.category_listings(clean, groups).groupBy("category", "postal_code").count().collect()
        found = trend[(trend.month == month) & (trend.open_businesses > 0)]
        assert set(zip(found.category, found.postal_code, found.open_businesses)) == set(map(tuple, counts))
    trend = trend.sort_values("month")
    sums = trend.groupby(["category", "postal_code"]).net_change.cumsum()
    assert (sums == trend.open_businesses).all()


def test_expected_supply_is_the_least_squares_fit(spark, folder):
    profiles = jobs.zip_profiles(spark, folder).toPandas().set_index(["postal_code", "state"])
    expected = jobs.expected_supply(spark, folder).toPandas()
    for _, rows in expected.groupby("category"):
        at = profiles.loc[list(zip(rows.postal_code, rows.state))]
        x = np.column_stack([np.ones(len(at)), at[list(CLUSTER_FEATURES)], np.log1p(at.total_individuals)])
        y = np.log1p(rows.current_supply.to_numpy())
        fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert np.allclose(np.log1p(rows.expected_supply), fitted, atol=1e-7)


def test_backtest_covers_every_place_as_of_the_cutoff(spark, folder):
    rows = jobs.opportunity_backtest(spark, folder).toPandas()
    sizes = rows.groupby("category").profiles.agg(["sum", "min", "max"])
    assert sizes["sum"].nunique() == 1 and (sizes["max"] - sizes["min"] <= 1).all()
    assert rows.new_businesses.sum() > 0


def test_redelivered_changes_move_no_place(spark, folder):
    moves = jobs.mart_movements(spark, folder).persist()
    assert moves.groupBy("category", "postal_code", "state").count().where("count > 1").count() == 0
    assert moves.where("old_supply != new_supply").count() > 0
    mart = jobs.opportunity_mart_unclustered(spark, folder)
    assert history.mart_movements(mart, mart).where("old_rank != new_rank or old_rank is null or new_rank is null").count() == 0


def test_unknown_cluster_feature_fails(spark, folder):
    with pytest.raises(ValueError, match="cluster features"):
        jobs.configured_zip_clusters(spark, folder, features=("income",))
    assert ModelParams().cluster_features == CLUSTER_FEATURES


def test_expected_supply_does_not_depend_on_units(spark):
    from marketscout.operators.regression import expected_supply

    rows = [("c", f"{n:05}", "NV", (7 * n) % 23, 50.0 * n, 0.01 * (n % 9), 0.5 + 0.1 * (n % 5)) for n in range(60)]
    places = spark.createDataFrame(
        rows, "category string, postal_code string, state string, current_supply long, total_individuals double, a double, b double"
    )
    found = [
        expected_supply(places.withColumn("a", places["a"] * scale), ["a", "b"]).toPandas().sort_values("postal_code")
        for scale in (1.0, 1e-6, 1e6)
    ]
    for other in found[1:]:
        assert np.allclose(found[0].expected_supply, other.expected_supply, rtol=1e-7)
