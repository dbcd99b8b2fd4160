"""Physical plans: no Python UDF in the hot path, windows partitioned, filters pushed to the scan."""

import os

import pytest

from marketscout.operators.stats import numeric_features
from marketscout.params import PROFILE_FEATURES
from marketscout.plans import jobs
from tests.conftest import data_root

JOBS = [
    "city_consensus",
    "clean_businesses",
    "income_features",
    "enrich_businesses",
    "zip_profiles",
    "opportunity_mart_unclustered",
    "opportunity_ranks",
    "listing_upserts",
    "latest_listing_versions",
    "listing_lines_tolerant",
    "listing_quality_report",
    "category_label_counts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_partitioned_windows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "windowspecdefinition(specifiedwindowframe" not in line


def test_listing_scan_is_pruned_and_filtered(spark):
    plan = _plan(jobs.clean_businesses(spark, os.path.join(data_root(), "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("IsNotNull(postal_code)" in s for s in scans)
    assert all("attributes" not in s.split("ReadSchema")[1] for s in scans)


def test_numeric_features_of_profiles(spark):
    profiles = jobs.zip_profiles(spark, os.path.join(data_root(), "sf0.001"))
    assert numeric_features(profiles, exclude=["cluster_id"]) == list(PROFILE_FEATURES)


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_demographic_join_is_broadcast(spark):
    plan = _final_plan(jobs.enrich_businesses(spark, os.path.join(data_root(), "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_vote_shuffles_follow_partial_aggregation(spark):
    plan = jobs.city_consensus(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            assert "partial_" in below, f"shuffle without map-side aggregation:\n{line}\n{below}"


def test_listings_are_not_shuffled_for_the_city_lookup(spark):
    plan = _final_plan(jobs.clean_businesses(spark, os.path.join(data_root(), "sf0.001")))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
