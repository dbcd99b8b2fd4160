"""Cleaning of business listing records and the city consensus vote.

Listing records arrive with free-text cities, untidy states and postal codes,
and comma-separated category labels.  A postal code's canonical city is the
most frequent cleaned spelling among its records (the spelling seen first in
the file wins a tie); every kept listing takes that city.

The vote is two partially aggregated ``groupBy`` steps, so a postal code that
holds a large share of all records is collapsed map-side and never lands in
one task; the winner per code is an ordered ``min_by``, not a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.functions.numeric import success_score
from marketscout.functions.text import (
    is_digits,
    normalize_city,
    normalize_state,
    pad_zip,
    split_categories,
    strip_ws,
)
from marketscout.params import SENTINEL_ZIPS

CLEAN_COLUMNS = (
    "business_id",
    "name",
    "city",
    "state",
    "stars",
    "review_count",
    "categories",
    "postal_code",
)


def padded_zips(listings: DataFrame) -> DataFrame:
    """Each record's postal code padded to five characters, never truncated."""
    return listings.select("seq", F.col("postal_code").alias("raw_postal_code"), pad_zip("postal_code").alias("postal_code"))


def _padded(listings: DataFrame) -> DataFrame:
    return listings.withColumn("postal_code", pad_zip("postal_code"))


def sentinel_free_listings(listings: DataFrame) -> DataFrame:
    """Records whose padded code is not a placeholder; null codes are kept."""
    padded = _padded(listings)
    code = F.col("postal_code")
    return padded.where(code.isNull() | ~code.isin(*SENTINEL_ZIPS)).select("seq", "business_id", "postal_code")


def numeric_zip_listings(listings: DataFrame) -> DataFrame:
    """Records whose padded code is all decimal digits, any length."""
    padded = _padded(listings)
    return padded.where(is_digits("postal_code")).select("seq", "business_id", "postal_code")


def normalized_states(listings: DataFrame) -> DataFrame:
    return listings.select("seq", F.col("state").alias("raw_state"), normalize_state("state").alias("state"))


def normalized_cities(listings: DataFrame) -> DataFrame:
    return listings.select("seq", F.col("city").alias("raw_city"), normalize_city("city").alias("city"))


def listing_labels(listings: DataFrame) -> DataFrame:
    return listings.select("seq", split_categories("categories").alias("labels"))


def city_votes(listings: DataFrame, order_col: str = "seq") -> DataFrame:
    """One row per vote: (postal_code, city, seq).

    The key is the stripped code padded to five characters; the value is the
    cleaned city.  Null codes or cities, empty cleaned cities and placeholder
    keys cast no vote.  Non-numeric codes still vote.
    """
    key = pad_zip(strip_ws("postal_code"))
    value = normalize_city("city")
    return (
        listings.where(F.col("postal_code").isNotNull() & F.col("city").isNotNull())
        .select(key.alias("postal_code"), value.alias("city"), F.col(order_col).alias("seq"))
        .where((F.length("city") > 0) & ~F.col("postal_code").isin(*SENTINEL_ZIPS))
    )


def city_vote_counts(listings: DataFrame, order_col: str = "seq") -> DataFrame:
    """Votes and first vote position per (postal_code, cleaned city)."""
    return (
        city_votes(listings, order_col)
        .groupBy("postal_code", "city")
        .agg(F.count(F.lit(1)).alias("votes"), F.min("seq").alias("first_seq"))
    )


def consensus_from_counts(counts: DataFrame) -> DataFrame:
    """The winning city per code: most votes, then earliest first vote."""
    rank = F.struct((-F.col("votes")).alias("neg_votes"), F.col("first_seq"))
    return counts.groupBy("postal_code").agg(F.min_by("city", rank).alias("city_consensus"))


def city_consensus(listings: DataFrame, order_col: str = "seq") -> DataFrame:
    """One canonical city per postal code by majority vote."""
    return consensus_from_counts(city_vote_counts(listings, order_col))


def consensus_ties(listings: DataFrame, order_col: str = "seq") -> DataFrame:
    """Codes whose winner was decided by a tie on the top vote count.

    The per-code top count joins back to the vote counts; both sides are
    already hash-partitioned by postal code, so the join adds no shuffle.
    """
    counts = city_vote_counts(listings, order_col)
    rank = F.struct((-F.col("votes")).alias("neg_votes"), F.col("first_seq"))
    per_code = counts.groupBy("postal_code").agg(
        F.max("votes").alias("top_votes"),
        F.min_by("city", rank).alias("city_consensus"),
    )
    at_top = counts.join(per_code, "postal_code").where(F.col("votes") == F.col("top_votes"))
    return (
        at_top.groupBy("postal_code", "city_consensus", "top_votes")
        .agg(F.count(F.lit(1)).alias("tied_cities"))
        .where(F.col("tied_cities") >= 2)
        .select("postal_code", "city_consensus", "tied_cities", F.col("top_votes").cast("bigint").alias("top_votes"))
    )


def with_consensus_city(records: DataFrame, consensus: DataFrame) -> DataFrame:
    """Replace ``city`` by the consensus city of the (already padded) postal code.

    A left equi-join on the postal code; adaptive execution broadcasts the
    consensus table when it is small and otherwise splits the partition of a
    very frequent code across tasks.
    """
    lookup = consensus.select("postal_code", F.col("city_consensus").alias("city"))
    return records.drop("city").join(lookup, "postal_code", "left")


def listings_with_consensus_city(listings: DataFrame, consensus: DataFrame | None = None) -> DataFrame:
    """Every record with a postal code, its city overwritten by the consensus city."""
    if consensus is None:
        consensus = city_consensus(listings)
    records = _padded(listings.where(F.col("postal_code").isNotNull()))
    return with_consensus_city(records.select("seq", "postal_code", "city"), consensus).select("seq", "postal_code", "city")


def _not_null_or_fail(c: str, what: str) -> Column:
    col = F.col(c)
    return F.when(col.isNull(), F.raise_error(F.lit(f"null {c} in {what}"))).otherwise(col)


def kept_records(listings: DataFrame) -> DataFrame:
    """Records the cleaner keeps, with the padded postal code (city untouched)."""
    code = F.col("postal_code")
    return _padded(listings.where(code.isNotNull())).where(~code.isin(*SENTINEL_ZIPS) & is_digits(code))


def clean_businesses(
    listings: DataFrame,
    consensus: DataFrame | None = None,
    order_col: str = "seq",
    require_review_count: bool = True,
) -> DataFrame:
    """Typed, filtered listings with canonical cities; never deduplicated.

    Fails when a kept record has a null ``review_count``, unless told otherwise.
    """
    if consensus is None:
        consensus = city_consensus(listings, order_col)
    kept = with_consensus_city(kept_records(listings), consensus)
    return clean_businesses_from_kept(kept, require_review_count=require_review_count)


def clean_businesses_from_kept(
    kept: DataFrame, passthrough: tuple[str, ...] = (), require_review_count: bool = True
) -> DataFrame:
    """Type and normalise kept records that already carry their consensus city.

    With ``require_review_count`` a null review count fails the job; without
    it the null passes through (for continuous cleaning that must not stop).
    """
    review_count = (
        _not_null_or_fail("review_count", "a kept listing") if require_review_count else F.col("review_count")
    )
    return kept.select(
        *passthrough,
        "business_id",
        "name",
        "city",
        normalize_state("state").alias("state"),
        F.col("stars").cast("double").alias("stars"),
        review_count.cast("bigint").alias("review_count"),
        split_categories("categories").alias("categories"),
        "postal_code",
    )


def consensus_city_changes(listings: DataFrame, consensus: DataFrame | None = None) -> DataFrame:
    """Kept records whose own cleaned city differs from the consensus city replacing it."""
    if consensus is None:
        consensus = city_consensus(listings)
    kept = kept_records(listings).withColumn("norm_city", normalize_city("city")).withColumnRenamed("city", "raw_city")
    lookup = consensus.select("postal_code", F.col("city_consensus").alias("consensus_city"))
    joined = kept.join(lookup, "postal_code", "left")
    return joined.where(~F.col("norm_city").eqNullSafe(F.col("consensus_city"))).select(
        "seq", "business_id", "postal_code", F.col("raw_city").alias("city"), "norm_city", "consensus_city"
    )


def category_label_counts(clean: DataFrame) -> DataFrame:
    """Every label on the clean listings with its listing and distinct business counts."""
    labels = clean.select("business_id", F.explode(F.array_distinct("categories")).alias("label"))
    return labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("business_id").alias("businesses"),
    )


def latest_listing_versions(listings: DataFrame) -> DataFrame:
    """The latest record per business (greatest extracted_at, then seq) and its version count.

    ``max_by`` is combinable, so a business with many records is reduced
    map-side; no window sort is needed.
    """
    cols = listings.columns
    latest = listings.groupBy("business_id").agg(
        F.max_by(F.struct(*cols), F.struct("extracted_at", "seq")).alias("_r"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols], "versions")


def listing_success(joined: DataFrame) -> DataFrame:
    """Each joined listing's success: stars * ln(1 + review_count)."""
    return joined.select("business_id", "postal_code", "state", success_score("stars", "review_count").alias("success"))
