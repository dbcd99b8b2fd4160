"""Every job with an exactly stated result, against its reference SQL in DuckDB."""

import os

import pytest

from marketscout.operators import changes_sql, enrich_sql, income_sql, listings_sql, scoring_sql
from marketscout.plans import jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = {
    "marriage_ratios": income_sql.MARRIAGE_RATIOS_SQL,
    "income_bracket_pivot": income_sql.INCOME_BRACKET_PIVOT_SQL,
    "bracket_shares": income_sql.BRACKET_SHARES_SQL,
    "marriage_ratio_pivot": income_sql.MARRIAGE_RATIO_PIVOT_SQL,
    "zip_population": income_sql.ZIP_POPULATION_SQL,
    "income_features": income_sql.INCOME_FEATURES_SQL,
    "income_quality_report": income_sql.INCOME_QUALITY_REPORT_SQL,
    "padded_zips": listings_sql.PADDED_ZIPS_SQL,
    "sentinel_free_listings": listings_sql.SENTINEL_FREE_LISTINGS_SQL,
    "numeric_zip_listings": listings_sql.NUMERIC_ZIP_LISTINGS_SQL,
    "normalized_states": listings_sql.NORMALIZED_STATES_SQL,
    "normalized_cities": listings_sql.NORMALIZED_CITIES_SQL,
    "split_categories": listings_sql.SPLIT_CATEGORIES_SQL,
    "city_vote_counts": listings_sql.CITY_VOTE_COUNTS_SQL,
    "city_consensus": listings_sql.CITY_CONSENSUS_SQL,
    "consensus_ties": listings_sql.CONSENSUS_TIES_SQL,
    "listings_with_consensus_city": listings_sql.LISTINGS_WITH_CONSENSUS_CITY_SQL,
    "clean_businesses": listings_sql.CLEAN_BUSINESSES_SQL,
    "consensus_city_changes": listings_sql.CONSENSUS_CITY_CHANGES_SQL,
    "category_label_counts": listings_sql.CATEGORY_LABEL_COUNTS_SQL,
    "latest_listing_versions": listings_sql.LATEST_LISTING_VERSIONS_SQL,
    "listing_upserts": changes_sql.LISTING_UPSERTS_SQL,
    "enrich_businesses": enrich_sql.ENRICH_BUSINESSES_SQL,
    "zip_profiles": enrich_sql.ZIP_PROFILES_SQL,
    "listing_success": enrich_sql.LISTING_SUCCESS_SQL,
    "null_key_violations": enrich_sql.NULL_KEY_VIOLATIONS_SQL,
    "unmatched_listings": enrich_sql.UNMATCHED_LISTINGS_SQL,
    "listing_quality_report": enrich_sql.LISTING_QUALITY_REPORT_SQL,
    "zip_state_conflicts": enrich_sql.ZIP_STATE_CONFLICTS_SQL,
    "category_slugs": scoring_sql.CATEGORY_SLUGS_SQL,
    "category_listings": scoring_sql.CATEGORY_LISTINGS_SQL,
    "zip_category_supply": scoring_sql.ZIP_CATEGORY_SUPPLY_SQL,
    "profile_supply": scoring_sql.PROFILE_SUPPLY_SQL,
    "success_thresholds": scoring_sql.SUCCESS_THRESHOLDS_SQL,
    "anchor_zips": scoring_sql.ANCHOR_ZIPS_SQL,
    "anchor_centroids": scoring_sql.ANCHOR_CENTROIDS_SQL,
    "standardized_profiles": scoring_sql.STANDARDIZED_PROFILES_SQL,
    "standardized_centroids": scoring_sql.STANDARDIZED_CENTROIDS_SQL,
    "anchor_similarity": scoring_sql.ANCHOR_SIMILARITY_SQL,
    "log_features": scoring_sql.LOG_FEATURES_SQL,
    "minmax_components": scoring_sql.MINMAX_COMPONENTS_SQL,
    "opportunity_scores": scoring_sql.OPPORTUNITY_SCORES_SQL,
    "opportunity_ranks": scoring_sql.OPPORTUNITY_RANKS_SQL,
    "underserved_zips": scoring_sql.UNDERSERVED_ZIPS_SQL,
}

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, path, CASES[name])
