"""Streaming change-feed jobs: snapshot upserts, daily change counts, late-change side table.

Partials per micro-batch are idempotent under redelivery (latest change per
business by event time; distinct change keys), so replays, duplicates and
late arrivals cannot change the merged result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketscout.operators import changes
from marketscout.streaming.batchlog import BatchLog, every, start_batches

CHANGE_SCHEMA = (
    "business_id string, chg struct<op: string, changed_at: timestamp, change_id: bigint, name: string, "
    "city: string, state: string, postal_code: string, stars: double, review_count: bigint, is_open: int, "
    "categories: string>"
)
KEYS_SCHEMA = "day date, op string, change_id bigint, business_id string"
LATE_SCHEMA = (
    "change_id bigint, business_id string, op string, changed_at timestamp, arrived_at timestamp, "
    "delay_seconds bigint"
)


def _merge_changes(partials: DataFrame) -> DataFrame:
    return changes.latest_changes(partials.select("business_id", "chg.*"))


def _merge_keys(partials: DataFrame) -> DataFrame:
    return partials.distinct()


def _merge_late(partials: DataFrame) -> DataFrame:
    return partials.dropDuplicates(["change_id"])


def _start(stream, log, schema, partial, merge, checkpoint, available_now, compact_every) -> StreamingQuery:
    compact = every(compact_every, log, schema, merge)

    def handle(df: DataFrame, batch_id: int) -> None:
        log.write(partial(df), batch_id)
        compact(df.sparkSession, batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def start_listing_upserts(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, compact_every: int = 50
) -> StreamingQuery:
    """Log the latest change per business of each batch of the change feed."""
    log = BatchLog(f"{root}/changes")
    return _start(stream, log, CHANGE_SCHEMA, changes.latest_changes, _merge_changes, checkpoint, available_now, compact_every)


def listing_upserts_view(spark: SparkSession, root: str, listings: DataFrame) -> DataFrame:
    """The snapshot merged with the latest logged change of every business."""
    latest = _merge_changes(BatchLog(f"{root}/changes").read(spark, CHANGE_SCHEMA))
    return changes.merge_latest(changes.latest_snapshot(listings), latest)


def start_daily_changes(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, compact_every: int = 50
) -> StreamingQuery:
    """Log the distinct (day, op, change, business) keys of each batch."""
    log = BatchLog(f"{root}/change_keys")
    return _start(stream, log, KEYS_SCHEMA, changes.daily_change_keys, _merge_keys, checkpoint, available_now, compact_every)


def daily_changes_view(spark: SparkSession, root: str) -> DataFrame:
    return changes.daily_changes(BatchLog(f"{root}/change_keys").read(spark, KEYS_SCHEMA))


def start_late_changes(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    max_delay_seconds: int = 86400,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Divert changes that arrived more than ``max_delay_seconds`` late to a side table."""
    log = BatchLog(f"{root}/late")
    return _start(
        stream,
        log,
        LATE_SCHEMA,
        lambda df: changes.late_changes(df, max_delay_seconds),
        _merge_late,
        checkpoint,
        available_now,
        compact_every,
    )


def late_changes_view(spark: SparkSession, root: str) -> DataFrame:
    return _merge_late(BatchLog(f"{root}/late").read(spark, LATE_SCHEMA))
