"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the Parquet tables ``listings``, ``listing_lines``,
``listing_changes``, ``income_rows`` and ``category_groups``.  Each job wires
the operators of :mod:`marketscout.operators` over those tables and returns a
lazy DataFrame; nothing runs until the caller acts on it (apart from the few
jobs whose purpose is to fail on bad data, which check eagerly).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscout.operators import (
    approx,
    catchment,
    changes,
    clustering,
    enrich,
    history,
    income,
    listings,
    lookalikes,
    regression,
    scoring,
    untapped,
)
from marketscout.params import ModelParams, ScoreWeights
from marketscout.session import stored
from marketscout.sources import jsonl, tables


# ---------------------------------------------------------------- inputs

def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.listings(spark, folder)


def _income(spark: SparkSession, folder: str) -> DataFrame:
    return tables.income_rows(spark, folder)


def _groups(spark: SparkSession, folder: str) -> list[scoring.CategoryGroup]:
    return scoring.load_groups(tables.category_groups(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    records = _listings(spark, folder)
    return listings.clean_businesses(records, stored(listings.city_consensus(records), "city-consensus"))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return stored(income.income_features(_income(spark, folder)), "income-features")


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_businesses(_clean(spark, folder), _features(spark, folder))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.zip_profiles(_clean(spark, folder), _features(spark, folder))


def _supply_and_profiles(
    clean: DataFrame, features: DataFrame, groups: list[scoring.CategoryGroup]
) -> tuple[DataFrame, DataFrame]:
    """Both inputs of the scores from one pass over the listings."""
    cube = stored(scoring.supply_cube(enrich.join_demographics(clean, features), groups), "supply")
    return scoring.cube_supply(cube), enrich.zip_profiles(cube, features)


def _stages(spark: SparkSession, folder: str, params: ModelParams = ModelParams()):
    groups = _groups(spark, folder)
    supply, profiles = _supply_and_profiles(_clean(spark, folder), _features(spark, folder), groups)
    return scoring.score_stages(supply, profiles, groups, params)


def _clustered_mart(
    spark: SparkSession,
    folder: str,
    groups: list[scoring.CategoryGroup],
    params: ModelParams = ModelParams(),
    approximate: bool = False,
    require_all: bool = False,
) -> DataFrame:
    supply, profiles = _supply_and_profiles(_clean(spark, folder), _features(spark, folder), groups)
    if require_all:
        scoring.require_groups_matched(supply, groups)
    return scoring.clustered_opportunity_mart(supply, profiles, groups, params, approximate)


# ---------------------------------------------------------------- income

def marriage_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return income.marriage_ratios(_income(spark, folder))


def income_bracket_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return income.income_bracket_pivot(_income(spark, folder))


def bracket_shares(spark: SparkSession, folder: str) -> DataFrame:
    return income.bracket_shares(_income(spark, folder))


def marriage_ratio_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return income.marriage_ratio_pivot(_income(spark, folder))


def zip_population(spark: SparkSession, folder: str) -> DataFrame:
    return income.zip_population(_income(spark, folder))


def income_features(spark: SparkSession, folder: str) -> DataFrame:
    return income.income_features(_income(spark, folder))


def income_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return income.income_quality_report(_income(spark, folder))


# ---------------------------------------------------------------- listings

def padded_zips(spark: SparkSession, folder: str) -> DataFrame:
    return listings.padded_zips(_listings(spark, folder))


def sentinel_free_listings(spark: SparkSession, folder: str) -> DataFrame:
    return listings.sentinel_free_listings(_listings(spark, folder))


def numeric_zip_listings(spark: SparkSession, folder: str) -> DataFrame:
    return listings.numeric_zip_listings(_listings(spark, folder))


def normalized_states(spark: SparkSession, folder: str) -> DataFrame:
    return listings.normalized_states(_listings(spark, folder))


def normalized_cities(spark: SparkSession, folder: str) -> DataFrame:
    return listings.normalized_cities(_listings(spark, folder))


def split_categories(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_labels(_listings(spark, folder))


def city_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.city_vote_counts(_listings(spark, folder))


def city_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return listings.city_consensus(_listings(spark, folder))


def consensus_ties(spark: SparkSession, folder: str) -> DataFrame:
    return listings.consensus_ties(_listings(spark, folder))


def listings_with_consensus_city(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listings_with_consensus_city(_listings(spark, folder))


def clean_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def consensus_city_changes(spark: SparkSession, folder: str) -> DataFrame:
    return listings.consensus_city_changes(_listings(spark, folder))


def category_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.category_label_counts(_clean(spark, folder))


def latest_listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    return listings.latest_listing_versions(_listings(spark, folder))


def listing_upserts(spark: SparkSession, folder: str) -> DataFrame:
    return changes.listing_upserts(_listings(spark, folder), tables.listing_changes(spark, folder))


# ---------------------------------------------------------------- raw lines

def listing_lines_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return jsonl.parse_listing_lines(tables.listing_lines(spark, folder))


def json_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    return jsonl.json_field_extract(tables.listing_lines(spark, folder))


def listing_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return jsonl.quarantine_lines(tables.listing_lines(spark, folder))


# ---------------------------------------------------------------- join and checks

def enrich_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return _joined(spark, folder)


def null_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    # The cleaner must let null review counts through here, or none could be counted.
    clean = listings.clean_businesses(_listings(spark, folder), require_review_count=False)
    return enrich.null_key_violations(enrich.join_demographics(clean, _features(spark, folder)))


def unmatched_listings(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.unmatched_listings(_clean(spark, folder), _features(spark, folder))


def listing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.listing_quality_report(_listings(spark, folder), _features(spark, folder))


def zip_state_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.zip_state_conflicts(_features(spark, folder), _clean(spark, folder))


def zip_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _profiles(spark, folder)


# ---------------------------------------------------------------- scoring

def category_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.category_slugs(tables.category_groups(spark, folder))


def category_listings(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.category_listings(_joined(spark, folder), _groups(spark, folder))


def listing_success(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_success(_joined(spark, folder))


def zip_category_supply(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.zip_category_supply(scoring.category_listings(_joined(spark, folder), _groups(spark, folder)))


def profile_supply(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.profile_supply(_stages(spark, folder).profiles)


def success_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).thresholds


def approx_success_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    stages = _stages(spark, folder)
    return scoring.approx_success_thresholds(stages.profiles, ModelParams().anchor_quantile, ModelParams().approx_rank_error)


def anchor_zips(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.anchor_zips(_stages(spark, folder).anchors)


def anchor_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).centroids


def standardized_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.standardized_profiles(_profiles(spark, folder))


def standardized_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).z_centroids


def anchor_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).similarity.select("category", "postal_code", "state", "similarity_score")


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_log_features(_stages(spark, folder).profiles).select(
        "category", "postal_code", "state", "log_supply", "log_density", "log_population"
    )


def minmax_components(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).components.select(
        "category", "postal_code", "state", "similarity_norm", "supply_norm", "density_norm", "population_norm"
    )


def opportunity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).scored.select("category", "postal_code", "state", "opportunity_score")


def opportunity_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered_mart(spark, folder, _groups(spark, folder))


def opportunity_mart_unclustered(spark: SparkSession, folder: str) -> DataFrame:
    """The mart without the k-means step: ``cluster_id`` is null.  Scores are identical."""
    return scoring.mart_rows(_stages(spark, folder).scored)


def approx_opportunity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart with the anchor threshold from a quantile sketch instead of the exact quantile."""
    return _clustered_mart(spark, folder, _groups(spark, folder), approximate=True)


def opportunity_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.opportunity_ranks(opportunity_mart_unclustered(spark, folder))


def underserved_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Top-decile opportunities per category where no matching listing exists yet."""
    return scoring.underserved_zips(opportunity_mart_unclustered(spark, folder))


def custom_group_mart(
    spark: SparkSession,
    folder: str,
    labels: tuple[str, ...] = ("Pizza", "Sandwiches"),
    quantile: float = 0.9,
    weights: ScoreWeights = ScoreWeights(0.5, 0.3, 0.2),
) -> DataFrame:
    """The mart for a user-chosen group, quantile and weights; fails if the group matches nothing."""
    params = ModelParams(anchor_quantile=quantile, weights=weights)
    group = scoring.custom_group(labels)
    return _clustered_mart(spark, folder, [group], params, require_all=True)


# ---------------------------------------------------------------- clustering

def cluster_zips(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_zips(_profiles(spark, folder))


def zip_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.zip_cluster_centres(_profiles(spark, folder))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    clean, features = _clean(spark, folder), _features(spark, folder)
    clustered = clustering.cluster_zips(enrich.zip_profiles(clean, features))
    return clustering.cluster_summary(clustered, enrich.join_demographics(clean, features))


def configured_zip_clusters(
    spark: SparkSession,
    folder: str,
    features: tuple[str, ...] = (
        "ratio_under_25k", "ratio_over_200k", "marriage_ratio_50k_to_75k", "total_individuals"
    ),
    clusters: int = 4,
) -> DataFrame:
    """Profiles in as many clusters, by as many features, as the caller chooses."""
    return clustering.cluster_zips(
        _profiles(spark, folder), ModelParams(n_clusters=clusters, cluster_features=features)
    )


# ---------------------------------------------------------------- places compared

def lookalike_zips(spark: SparkSession, folder: str) -> DataFrame:
    """For every place the ten others most like it in income, marriage and population."""
    return lookalikes.lookalikes(scoring.standardized_profiles(_profiles(spark, folder).persist()))


def catchment_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Competition within 50 km of each place, across postal-code borders."""
    latest = latest_listing_versions(spark, folder)
    return catchment.catchment_supply(latest, _profiles(spark, folder).persist(), _groups(spark, folder))


def untapped_zips(spark: SparkSession, folder: str, income_rows: DataFrame | None = None) -> DataFrame:
    """Places with tax data but no listing, scored by the model of the marts.

    ``income_rows`` may name other places to judge than those of the folder's table.
    """
    features = _features(spark, folder) if income_rows is None else income.income_features(income_rows)
    clean, groups = _clean(spark, folder), _groups(spark, folder)
    supply, profiles = _supply_and_profiles(clean, _features(spark, folder), groups)
    profiles = profiles.persist()
    stages = scoring.score_stages(supply, profiles, groups)
    return untapped.untapped_zips(features, clean, profiles, stages, groups)


# ---------------------------------------------------------------- over time

def _mart_of(spark: SparkSession, folder: str, clean: DataFrame) -> DataFrame:
    groups = _groups(spark, folder)
    supply, profiles = _supply_and_profiles(clean, _features(spark, folder), groups)
    return scoring.mart_rows(scoring.score_stages(supply, profiles, groups).scored)


def expected_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Where supply falls short of what similar places have."""
    return regression.expected_supply(_stages(spark, folder).profiles)


def supply_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Open businesses of each category and postal code, month by month."""
    return history.supply_trend(_listings(spark, folder), tables.listing_changes(spark, folder), _groups(spark, folder))


def marts_around_changes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The marts of the listings before and after the change feed."""
    before, after = latest_listing_versions(spark, folder), listing_upserts(spark, folder)
    return tuple(_mart_of(spark, folder, history.clean_snapshot(records)) for records in (before, after))


def mart_movements(spark: SparkSession, folder: str) -> DataFrame:
    """How the change feed moves each place's supply, score and rank."""
    return history.mart_movements(*marts_around_changes(spark, folder))


def opportunity_backtest(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Scores as of ``cutoff`` against the businesses that appeared from then on."""
    records = _listings(spark, folder)
    before = records.where(F.col("extracted_at") < F.timestamp_seconds(F.lit(cutoff.timestamp())))
    mart = _mart_of(spark, folder, listings.clean_businesses(before))
    new = records.join(before.select("business_id").distinct(), "business_id", "left_anti")
    opened = history.clean_snapshot(listings.latest_listing_versions(new))
    return history.opportunity_backtest(mart, opened, _groups(spark, folder))


# ---------------------------------------------------------------- approximate

def approx_distinct_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_businesses(_clean(spark, folder))


def approx_label_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_labels(_clean(spark, folder))

