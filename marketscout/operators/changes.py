"""Merging the listing change feed into the latest listing snapshot.

Both sides reduce to one row per business with a combinable ``max_by``: the
snapshot keeps the record with the latest extraction time, the feed keeps the
change with the latest event time.  Picking a maximum is idempotent, so a
redelivered change (an identical row) can never apply twice, and the merge is
independent of arrival order.  Both reductions are hash-partitioned by
business id, so the final full outer join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ("name", "city", "state", "postal_code", "stars", "review_count", "is_open", "categories")
OUTPUT_COLUMNS = ("business_id",) + VALUE_COLUMNS + ("updated_at",)


def latest_snapshot(listings: DataFrame) -> DataFrame:
    """Per business: the record with the latest extracted_at (then larger seq)."""
    return listings.groupBy("business_id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS, "extracted_at"), F.struct("extracted_at", "seq")).alias("snap")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per business: the change with the latest changed_at (then larger change_id)."""
    return changes.groupBy("business_id").agg(
        F.max_by(F.struct("op", "changed_at", "change_id", *VALUE_COLUMNS), F.struct("changed_at", "change_id")).alias("chg")
    )


def merge_latest(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each business's latest change to its snapshot record.

    A change applies when the business has no snapshot record or the change
    happened after the extraction; a delete removes the business, an insert or
    update replaces every value (nulls included).
    """
    joined = snapshot.join(changes, "business_id", "full_outer")
    applies = F.col("chg").isNotNull() & (
        F.col("snap").isNull() | (F.col("chg.changed_at") > F.col("snap.extracted_at"))
    )
    deleted = applies & (F.col("chg.op") == "delete")
    out = joined.where(~deleted & (applies | F.col("snap").isNotNull()))
    return out.select(
        "business_id",
        *[F.when(applies, F.col(f"chg.{c}")).otherwise(F.col(f"snap.{c}")).alias(c) for c in VALUE_COLUMNS],
        F.when(applies, F.col("chg.changed_at")).otherwise(F.col("snap.extracted_at")).alias("updated_at"),
    )


def listing_upserts(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The merged snapshot: one row per business that is not deleted."""
    return merge_latest(latest_snapshot(listings), latest_changes(changes))


def late_changes(changes: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Changes that arrived more than ``max_delay_seconds`` after they happened, once per change."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("changed_at")
    late = changes.where(delay > F.lit(max_delay_seconds * 1_000_000))
    return late.select(
        "change_id",
        "business_id",
        "op",
        "changed_at",
        "arrived_at",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    ).dropDuplicates(["change_id"])


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def daily_change_keys(changes: DataFrame) -> DataFrame:
    """Distinct (day, op, change_id, business_id) of the feed, day being the UTC date of changed_at."""
    return changes.select(
        utc_day("changed_at").alias("day"),
        "op",
        "change_id",
        "business_id",
    ).distinct()


def daily_changes(change_keys: DataFrame) -> DataFrame:
    """Distinct changes and businesses per (day, op)."""
    return change_keys.groupBy("day", "op").agg(
        F.count_distinct("change_id").alias("changes"),
        F.count_distinct("business_id").alias("businesses"),
    )
