"""Catchments, look-alikes and places without listings against plainer computations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketscout.operators import lookalikes, scoring
from marketscout.plans import jobs
from marketscout.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _kilometres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances by the haversine formula."""
    (la, lo), (lb, lp) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((la - lb) / 2) ** 2 + np.cos(la) * np.cos(lb) * np.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(h))


def test_catchments_equal_a_search_of_all_pairs(spark, folder):
    latest = jobs.latest_listing_versions(spark, folder).toPandas()
    latest["code"] = latest.postal_code.str.rjust(5, "0")
    latest = latest[latest.code.str.fullmatch("[0-9]+", na=False) & ~latest.code.isin(["00000", "99999"])]
    latest = latest.dropna(subset=["latitude", "longitude"])
    profiles = jobs.zip_profiles(spark, folder).toPandas()
    centres = latest.groupby("code")[["latitude", "longitude"]].mean()
    profiles = profiles[profiles.postal_code.isin(centres.index)]
    at = centres.loc[profiles.postal_code].to_numpy()
    people = (_kilometres(at, at) <= 50) @ profiles.total_individuals.to_numpy()
    close = _kilometres(at, latest[["latitude", "longitude"]].to_numpy()) <= 50
    labels = latest.categories.fillna("").map(lambda text: {part.strip() for part in text.split(",")})
    rows = jobs.catchment_supply(spark, folder).toPandas().set_index(["category", "postal_code", "state"])
    groups = scoring.load_groups(tables.category_groups(spark, folder))
    assert len(rows) == len(groups) * len(profiles) and rows.index.is_unique
    for group in groups:
        supply = close @ labels.map(lambda found: bool(found & set(group.labels))).to_numpy().astype(int)
        got = rows.loc[group.category].loc[list(zip(profiles.postal_code, profiles.state))]
        assert (got.catchment_supply.to_numpy() == supply).all()
        assert np.allclose(got.catchment_population, people)


@pytest.mark.parametrize("block", [2_000, 7])
def test_lookalikes_equal_a_full_comparison(spark, folder, block, monkeypatch):
    monkeypatch.setattr(lookalikes, "BLOCK", block)
    z = scoring.standardized_profiles(jobs.zip_profiles(spark, folder)).toPandas().sort_values(["postal_code", "state"])
    points = z.drop(columns=["postal_code", "state"]).to_numpy()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = np.round(points @ points.T, 9)
    np.fill_diagonal(near, -2)
    keys = list(zip(z.postal_code, z.state))
    best = np.argsort(-near, axis=1, kind="stable")[:, :10]
    expected = {(*key, rank + 1): keys[i] for key, row in zip(keys, best) for rank, i in enumerate(row)}
    rows = jobs.lookalike_zips(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in rows} == expected and len(rows) == len(expected)


def test_lookalikes_of_few_equal_and_zero_places(spark):
    rows = [("2", "A", 0.0, 0.0), ("1", "B", 1.0, 0.0), ("1", "A", 2.0, 0.0), ("3", "A", -1.0, 0.0)]
    table = spark.createDataFrame(rows, "postal_code string, state string, z_a double, z_b double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in lookalikes.lookalikes(table).collect()}
    assert len(found) == 12
    assert [found["1", "B", n] for n in (1, 2, 3)] == [("1", "A", 1.0), ("2", "A", 0.0), ("3", "A", -1.0)]
    assert [found["2", "A", n] for n in (1, 2, 3)] == [("1", "A", 0.0), ("1", "B", 0.0), ("3", "A", 0.0)]
    assert lookalikes.lookalikes(table.limit(1)).count() == 0 == lookalikes.lookalikes(table.where("false")).count()


def test_copies_of_scored_places_get_their_scores(spark, folder):
    """A new place with the tax rows of an old one is as similar; without supply it scores no lower."""
    rows = tables.income_rows(spark, folder)
    new = rows.where("zipcode not in (0, 99999)").withColumn("zipcode", (F.col("zipcode") + 100000).cast("int"))
    found = jobs.untapped_zips(spark, folder, rows.limit(0).unionByName(new)).toPandas()
    mart = jobs.opportunity_mart_unclustered(spark, folder).toPandas()
    found["postal_code"] = found.postal_code.map(lambda code: f"{int(code) - 100000:05d}")
    both = mart.merge(found, on=["category", "postal_code", "state"], suffixes=("", "_new"))
    assert len(both) == len(mart) > 0
    assert np.allclose(both.similarity_score, both.similarity_score_new)
    empty = both[both.current_supply == 0]
    assert np.allclose(empty.opportunity_score, empty.opportunity_score_new) and len(empty)
    assert (both.opportunity_score_new >= both.opportunity_score - 1e-9).all()
    for r in both.itertuples():
        scores = mart.opportunity_score[mart.category == r.category]
        assert (scores > r.opportunity_score_new + 1e-9).sum() < r.mart_rank <= 1 + (scores > r.opportunity_score_new - 1e-9).sum()
