"""Declared schemas of the inputs and of the staged tables."""

from __future__ import annotations

from pyspark.sql import types as T

from marketscout.params import PROFILE_FEATURES

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

HOURS = T.StructType(
    [
        T.StructField(day, _S)
        for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("business_id", _S),
        T.StructField("name", _S),
        T.StructField("address", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("postal_code", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("stars", _D),
        T.StructField("review_count", _L),
        T.StructField("is_open", _I),
        T.StructField("attributes", _S),
        T.StructField("categories", _S),
        T.StructField("hours", HOURS),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# Fields of one raw JSON listing record, as the business file carries them.
LISTING_RECORD = T.StructType(
    [
        T.StructField("business_id", _S),
        T.StructField("name", _S),
        T.StructField("address", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("postal_code", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("stars", _D),
        T.StructField("review_count", _L),
        T.StructField("is_open", _I),
        T.StructField("attributes", _S),
        T.StructField("categories", _S),
    ]
)

LISTING_LINES = T.StructType(
    [
        T.StructField("line_id", _L),
        T.StructField("file_name", _S),
        T.StructField("line_no", _L),
        T.StructField("line", _S),
    ]
)

LISTING_CHANGES = T.StructType(
    [
        T.StructField("change_id", _L),
        T.StructField("business_id", _S),
        T.StructField("op", _S),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("name", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("postal_code", _S),
        T.StructField("categories", _S),
        T.StructField("stars", _D),
        T.StructField("review_count", _L),
        T.StructField("is_open", _I),
    ]
)

INCOME_ROWS = T.StructType(
    [
        T.StructField("statefips", _I),
        T.StructField("state", _S),
        T.StructField("zipcode", _L),
        T.StructField("agi_stub", _I),
        T.StructField("n1", _D),
        T.StructField("mars1", _D),
        T.StructField("mars2", _D),
        T.StructField("mars4", _D),
        T.StructField("n2", _D),
        T.StructField("numdep", _D),
        T.StructField("a00100", _D),
    ]
)

# The six income columns the feature job needs, with their types.
INCOME_NEEDED = T.StructType(
    [
        T.StructField("zipcode", _L),
        T.StructField("state", _S),
        T.StructField("agi_stub", _I),
        T.StructField("n1", _D),
        T.StructField("n2", _D),
        T.StructField("mars2", _D),
    ]
)

CATEGORY_GROUPS = T.StructType(
    [
        T.StructField("group_no", _I),
        T.StructField("labels", T.ArrayType(_S)),
    ]
)

CLEAN_BUSINESS = T.StructType(
    [
        T.StructField("business_id", _S),
        T.StructField("name", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("stars", _D),
        T.StructField("review_count", _L),
        T.StructField("categories", T.ArrayType(_S)),
        T.StructField("postal_code", _S),
    ]
)

FEATURE_FIELDS = [T.StructField(f, _D) for f in PROFILE_FEATURES]

INCOME_FEATURES = T.StructType(
    [T.StructField("postal_code", _S), T.StructField("state", _S)] + FEATURE_FIELDS
)

MART_COLUMNS: tuple[str, ...] = (
    "category",
    "postal_code",
    "city",
    "state",
    "cluster_id",
    "total_individuals",
    "similarity_score",
    "opportunity_score",
    "current_supply",
    "current_density",
)
