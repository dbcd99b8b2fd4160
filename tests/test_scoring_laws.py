"""Laws of the scoring stages on the real tables, and worked examples on built rows."""

import os

import pytest
from pyspark.sql import functions as F

from marketscout.operators import income, scoring
from marketscout.params import RATIO_FEATURES
from marketscout.plans import jobs
from marketscout.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_exact_quantile_worked_example(spark):
    df = spark.createDataFrame([("c", v, 1) for v in [1.0, 2.0, 3.0, 4.0]], "category string, avg_success double, current_supply long")
    row = scoring.success_thresholds(df, 0.95).collect()[0]
    assert row["supplied"] == 4 and row["threshold"] == pytest.approx(3.85)


def test_shares_sum_to_one(spark, folder):
    shares = income.bracket_shares(tables.income_rows(spark, folder))
    total = sum(F.col(c) for c in RATIO_FEATURES)
    bad = shares.where(F.col(RATIO_FEATURES[0]).isNotNull() & (F.abs(total - 1) > 1e-9))
    assert bad.count() == 0


def test_mart_ranges_and_one_row_per_profile(spark, folder):
    mart = jobs.opportunity_mart_unclustered(spark, folder).persist()
    profiles = jobs.zip_profiles(spark, folder).count()
    per_cat = {r["category"]: r["count"] for r in mart.groupBy("category").count().collect()}
    assert per_cat and all(n == profiles for n in per_cat.values())
    eps = 1e-12
    assert mart.where((F.col("similarity_score") < -1 - eps) | (F.col("similarity_score") > 1 + eps)).count() == 0
    assert mart.where((F.col("opportunity_score") < -eps) | (F.col("opportunity_score") > 1 + eps)).count() == 0


def test_ranks_are_a_permutation(spark, folder):
    ranks = jobs.opportunity_ranks(spark, folder)
    stats = ranks.groupBy("category").agg(F.count("*").alias("n"), F.min("rank").alias("lo"),
                                           F.max("rank").alias("hi"), F.count_distinct("rank").alias("d"))
    for r in stats.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_scores_do_not_depend_on_partitioning(spark, folder):
    a = jobs.opportunity_scores(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.opportunity_scores(spark, folder)
        diff = a.join(b.withColumnRenamed("opportunity_score", "b"), ["category", "postal_code", "state"])
        assert diff.where(F.abs(F.col("opportunity_score") - F.col("b")) > 1e-12).count() == 0
        assert diff.count() == a.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_custom_group_mart_matches_parameters(spark, folder):
    mart = jobs.custom_group_mart(spark, folder).persist()
    assert {r["category"] for r in mart.select("category").distinct().collect()} == {"pizza_sandwiches"}
    assert mart.count() == jobs.zip_profiles(spark, folder).count()


def test_unmatched_group_fails(spark, folder):
    with pytest.raises(ValueError, match="match no listing"):
        jobs.custom_group_mart(spark, folder, labels=("No Such Label",))
