"""Joining clean listings to postal-code demographics, and the checks around it.

The demographic side has one row per postal code and state and is bounded by
the income statistics, which do not grow with the listings; adaptive
execution broadcasts it from its measured size, so the join never shuffles
the listings (and a postal code holding a large share of them cannot skew a
task).  Staged as a written table, it is broadcast statically by file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscout.functions.text import is_digits, normalize_state, pad_zip
from marketscout.operators.listings import CLEAN_COLUMNS
from marketscout.operators.stats import null_counts, require_not_null
from marketscout.params import PROFILE_FEATURES, SENTINEL_ZIPS

KEYS = ["postal_code", "state"]
PROFILE_COLUMNS = ("city", "state", "postal_code") + PROFILE_FEATURES
CHECKED_COLUMNS = ("postal_code", "state", "review_count")


def join_demographics(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Inner equi-join on (postal_code, state), exact text; clean columns then features."""
    joined = clean.join(features, KEYS, "inner")
    return joined.select(*CLEAN_COLUMNS, *PROFILE_FEATURES)


def enrich_businesses(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Listings with their postal code's demographics; fails on a null joined key."""
    return require_not_null(join_demographics(clean, features), ["postal_code", "state"], "joined listings")


def null_key_violations(joined: DataFrame, columns=CHECKED_COLUMNS) -> DataFrame:
    """Null counts of the required columns; raises after reporting when any is positive.

    The report is a single aggregate over the joined rows, cached so that
    the check and the caller read the same result.
    """
    report = null_counts(joined, columns).persist()
    bad = [(r["column_name"], r["nulls"]) for r in report.collect() if r["nulls"] > 0]
    if bad:
        detail = ", ".join(f"{c}: {n}" for c, n in bad)
        raise ValueError(f"null values in required joined columns ({detail})")
    return report


def zip_profiles(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct postal-code profiles: city, state, postal code and the thirteen features.

    City depends on the postal code and the features on (postal code, state),
    so this is one row per (postal code, state) among listings with features.
    Only the keys are made distinct; the features join the few that remain.
    """
    places = listings.select("city", *KEYS).distinct()
    return places.join(features, KEYS).select(*PROFILE_COLUMNS)


def unmatched_listings(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Clean listings with no demographic row, and whether the code or only the state is missing."""
    keys = features.select(*KEYS)
    codes = features.select("postal_code").distinct().withColumn("_code_known", F.lit(True))
    missing = clean.join(keys, KEYS, "left_anti")
    return missing.join(codes, "postal_code", "left").select(
        "business_id",
        "name",
        "postal_code",
        "state",
        F.when(F.col("_code_known"), F.lit("state_mismatch")).otherwise(F.lit("no_postal_code")).alias("reason"),
    )


def listing_quality_report(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Records per first removing rule, with their share of all records."""
    code = F.col("postal_code")
    padded = pad_zip(code)
    keyed = listings.select(
        code.isNull().alias("_null"),
        padded.alias("_padded"),
        normalize_state("state").alias("_state"),
    )
    keys = features.select(
        F.col("postal_code").alias("_padded"), F.col("state").alias("_state"), F.lit(True).alias("_matched")
    )
    matched = keyed.join(keys, ["_padded", "_state"], "left")
    reason = (
        F.when(F.col("_null"), F.lit("null_postal_code"))
        .when(F.col("_padded").isin(*SENTINEL_ZIPS), F.lit("sentinel_postal_code"))
        .when(~is_digits("_padded"), F.lit("non_numeric_postal_code"))
        .when(F.col("_matched").isNull(), F.lit("no_income_match"))
        .otherwise(F.lit("kept"))
    )
    counts = matched.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("records"))
    total = counts.select(F.sum("records")).scalar()
    return counts.select("reason", "records", (F.col("records") / total).alias("share"))


def zip_state_conflicts(features: DataFrame, clean: DataFrame) -> DataFrame:
    """Postal codes with demographic rows under two or more states, and their listing count."""
    conflicts = (
        features.groupBy("postal_code")
        .agg(F.sort_array(F.collect_set("state")).alias("states"))
        .where(F.size("states") >= 2)
    )
    counts = clean.groupBy("postal_code").agg(F.count(F.lit(1)).alias("listings"))
    return conflicts.join(counts, "postal_code", "left").select(
        "postal_code", "states", F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings")
    )
