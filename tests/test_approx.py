"""Approximate aggregates stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from marketscout.operators import listings
from marketscout.operators.approx import approx_distinct_businesses, frequent_labels
from marketscout.plans import jobs
from marketscout.sources import tables
from tests.conftest import data_root


def test_distinct_businesses_error(spark):
    clean = jobs.clean_businesses(spark, os.path.join(data_root(), "sf0.1")).persist()
    approx = approx_distinct_businesses(clean)
    exact = clean.groupBy("postal_code").agg(F.count_distinct("business_id").alias("exact"), F.count("*").alias("n"))
    rows = approx.join(exact, "postal_code").collect()
    errors = [abs(r["businesses"] - r["exact"]) / r["exact"] for r in rows]
    assert all(r["records"] == r["n"] for r in rows)
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)
    assert sum(errors) / len(errors) <= 0.05


def test_frequent_labels_bounds(spark):
    clean = listings.clean_businesses(tables.listings(spark, os.path.join(data_root(), "sf0.1"))).persist()
    occurrences = clean.select(F.explode("categories").alias("label"))
    total = occurrences.count()
    exact = {r["label"]: r["count"] for r in occurrences.groupBy("label").count().collect()}
    # Many partitions, so the per-partition summaries really are merged.
    got = {r["label"]: r["estimated_count"] for r in frequent_labels(clean.repartition(16)).collect()}
    for label, count in exact.items():
        if count >= 0.01 * total:
            assert label in got
    for label, estimate in got.items():
        assert exact[label] >= 0.005 * total
        assert abs(estimate - exact[label]) <= 0.001 * total


def test_frequent_labels_with_tiny_capacity_still_bounded(spark):
    # Made-up labels: one frequent label among many rare ones.
    rows = [(["hot"] if i % 3 == 0 else [f"rare{i}"],) for i in range(3000)]
    clean = spark.createDataFrame(rows, "categories array<string>").repartition(4)
    got = {r["label"]: r["estimated_count"] for r in frequent_labels(clean, support=0.2, error=0.05).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 1000) <= 0.05 * 3000


def test_approx_threshold_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    approx = {r["category"]: r for r in jobs.approx_success_thresholds(spark, folder).collect()}
    profiles = jobs.profile_supply(spark, folder).where("current_supply > 0").toPandas()
    for category, group in profiles.groupby("category"):
        values = sorted(group["avg_success"])
        n = len(values)
        t = approx[category]["threshold"]
        assert approx[category]["supplied"] == n
        below = sum(v < t for v in values)
        equal = sum(v == t for v in values)
        target = 0.95 * (n - 1)
        assert equal >= 1
        assert any(abs(p - target) <= max(0.01 * n, 1.0) for p in range(below, below + equal))


def test_approx_mart_covers_every_profile(spark):
    folder = os.path.join(data_root(), "sf0.001")
    approx = jobs.approx_opportunity_mart(spark, folder).persist()
    exact = jobs.opportunity_mart_unclustered(spark, folder)
    keys = ["category", "postal_code", "state"]
    assert sorted(map(tuple, approx.select(*keys).collect())) == sorted(map(tuple, exact.select(*keys).collect()))
    assert approx.where((F.col("opportunity_score") < 0) | (F.col("opportunity_score") > 1 + 1e-12)).count() == 0
    assert approx.where(F.col("cluster_id").isNull()).count() == 0
