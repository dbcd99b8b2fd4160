"""Streaming listing jobs: city consensus, per-category supply and clean listings.

Each job turns every micro-batch into a partial aggregate keyed like the batch
job's result and logs it exactly once (:class:`BatchLog`); the current result
re-aggregates the committed partials, so it equals the batch job over all
records received so far, whatever the batch sizes or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketscout.functions.numeric import success_score
from marketscout.functions.text import split_categories
from marketscout.operators import listings
from marketscout.operators.scoring import CategoryGroup, matched_categories
from marketscout.sources import jsonl
from marketscout.streaming.batchlog import BatchLog, every, start_batches

VOTES_SCHEMA = "postal_code string, city string, votes bigint, first_seq bigint"
SUPPLY_SCHEMA = "category string, postal_code string, records bigint, success_sum double, success_n bigint"


# ------------------------------------------------------------ city consensus

def _merge_votes(partials: DataFrame) -> DataFrame:
    return partials.groupBy("postal_code", "city").agg(
        F.sum("votes").cast("bigint").alias("votes"), F.min("first_seq").alias("first_seq")
    )


def start_city_consensus(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, compact_every: int = 50
) -> StreamingQuery:
    """Log per-batch vote counts of listing records (needs ``seq``, ``postal_code``, ``city``).

    Every ``compact_every`` batches the logged counts are merged into one base.
    """
    log = BatchLog(f"{root}/votes")
    compact = every(compact_every, log, VOTES_SCHEMA, _merge_votes)

    def handle(df: DataFrame, batch_id: int) -> None:
        log.write(listings.city_vote_counts(df), batch_id)
        compact(df.sparkSession, batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def vote_counts_view(spark: SparkSession, root: str) -> DataFrame:
    return _merge_votes(BatchLog(f"{root}/votes").read(spark, VOTES_SCHEMA))


def city_consensus_view(spark: SparkSession, root: str) -> DataFrame:
    """The consensus city per postal code over every committed batch."""
    return listings.consensus_from_counts(vote_counts_view(spark, root))


# ------------------------------------------------------------ supply

def _supply_partial(records: DataFrame, groups: Sequence[CategoryGroup]) -> DataFrame:
    kept = listings.kept_records(records)
    matched = kept.select(
        F.explode(matched_categories(split_categories("categories"), groups)).alias("category"),
        "postal_code",
        success_score("stars", "review_count").alias("_s"),
    )
    return matched.groupBy("category", "postal_code").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_s").alias("success_sum"), F.count("_s").alias("success_n")
    )


def _merge_supply(partials: DataFrame) -> DataFrame:
    return partials.groupBy("category", "postal_code").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("success_sum").alias("success_sum"),
        F.sum("success_n").cast("bigint").alias("success_n"),
    )


def start_zip_supply(
    stream: DataFrame,
    groups: Sequence[CategoryGroup],
    root: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Log per-batch supply partials of cleaned, category-matched listing records."""
    log = BatchLog(f"{root}/supply")
    compact = every(compact_every, log, SUPPLY_SCHEMA, _merge_supply)

    def handle(df: DataFrame, batch_id: int) -> None:
        log.write(_supply_partial(df, groups), batch_id)
        compact(df.sparkSession, batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def zip_supply_view(spark: SparkSession, root: str) -> DataFrame:
    partials = BatchLog(f"{root}/supply").read(spark, SUPPLY_SCHEMA)
    return partials.groupBy("category", "postal_code").agg(
        F.sum("records").cast("bigint").alias("current_supply"),
        F.try_divide(F.sum("success_sum"), F.sum("success_n")).alias("avg_success"),
    )


# ------------------------------------------------------------ clean listings from raw lines

RECORDS_SCHEMA = (
    "line_id bigint, business_id string, name string, state string, stars double, "
    "review_count bigint, categories string, postal_code string"
)
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, reason string"


def start_clean_listings(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, compact_every: int = 50
) -> StreamingQuery:
    """Parse each batch of raw lines: quarantine bad lines, log kept records and city votes.

    ``stream`` carries ``line_id``, ``file_name``, ``line_no`` and ``line``.
    Every ``compact_every`` batches the votes are merged.  Records and bad lines
    have nothing to merge, so each is written once, however long the stream runs.
    """
    records_log = BatchLog(f"{root}/records")
    quarantine_log = BatchLog(f"{root}/quarantine")
    votes_log = BatchLog(f"{root}/votes")
    compact = every(compact_every, votes_log, VOTES_SCHEMA, _merge_votes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine_log.write(jsonl.quarantine_lines(batch), batch_id)
            parsed = jsonl.parse_listing_lines(batch).withColumn("seq", F.col("line_id"))
            votes_log.write(listings.city_vote_counts(parsed), batch_id)
            kept = listings.kept_records(parsed).select(
                "line_id", "business_id", "name", "state", "stars", "review_count", "categories", "postal_code"
            )
            records_log.write(kept, batch_id)
            compact(batch.sparkSession, batch_id)
        finally:
            batch.unpersist()

    return start_batches(stream, handle, checkpoint, available_now)


def clean_listings_view(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings of every committed line, cities from the consensus over all lines."""
    records = BatchLog(f"{root}/records").read(spark, RECORDS_SCHEMA)
    consensus = listings.consensus_from_counts(vote_counts_view(spark, root))
    with_city = listings.with_consensus_city(records.withColumn("city", F.lit(None).cast("string")), consensus)
    # Raw lines may lack a review count; the stream keeps such rows rather than stopping.
    return listings.clean_businesses_from_kept(with_city, passthrough=("line_id",), require_review_count=False)


def quarantine_view(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(f"{root}/quarantine").read(spark, QUARANTINE_SCHEMA)
