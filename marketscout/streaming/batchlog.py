"""Exactly-once micro-batch output for ``foreachBatch`` sinks, and its merged view.

Every micro-batch writes a mergeable partial result (vote counts, supply sums,
latest changes...) to its own folder and then commits it by creating a marker
file named after the batch id.  A batch whose marker exists is skipped, so a
batch replayed after a failure is never counted twice, and a batch cut short
leaves only an uncommitted folder that readers ignore.  The current state is a
re-aggregation of the committed partials; because every partial is already
aggregated per key, the view reads far fewer rows than the stream carried.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketscout.sources import storage

COMMITTED = "_committed"
COMPACTED = "_compacted"
STREAM = "_stream"


class BatchLog:
    """Committed per-batch outputs under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _markers(self, spark: SparkSession) -> list[str]:
        return storage.list_names(spark, f"{self.root}/{COMMITTED}")

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        prefix = f"{batch_id:012d}_"
        return any(m.startswith(prefix) for m in self._markers(spark))

    def _claim(self, spark: SparkSession) -> None:
        """Ties the log to one streaming query, whose batch numbers it relies on.

        A query with a new checkpoint counts from 0 again, so its batches would
        look like committed ones and be dropped.
        """
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owners = storage.list_names(spark, f"{self.root}/{STREAM}")
        if query and not owners:
            storage.touch(spark, f"{self.root}/{STREAM}/{query}")
        elif query and query not in owners:
            raise ValueError(f"{self.root} holds the batches of another stream: use its checkpoint or a new folder")

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        self._claim(spark)
        if self.committed(spark, batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{self.root}/batch={batch_id:012d}-{attempt}")
        storage.touch(spark, f"{self.root}/{COMMITTED}/{batch_id:012d}_{attempt}")

    def _base(self, spark: SparkSession) -> tuple[int, str | None]:
        """The newest compacted base: (last batch id it covers, its folder), or (-1, None)."""
        markers = storage.list_names(spark, f"{self.root}/{COMPACTED}")
        if not markers:
            return -1, None
        upto, attempt = markers[-1].split("_", 1)
        return int(upto), f"{self.root}/compacted=upto-{upto}-{attempt}"

    def paths(self, spark: SparkSession) -> list[str]:
        """The compacted base (if any) and the committed batches after it."""
        upto, base = self._base(spark)
        latest: dict[str, str] = {}
        for m in self._markers(spark):
            batch, attempt = m.split("_", 1)
            if int(batch) > upto:
                latest[batch] = attempt
        batches = [f"{self.root}/batch={b}-{a}" for b, a in sorted(latest.items())]
        return ([base] if base else []) + batches

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        paths = self.paths(spark)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def compact(self, spark: SparkSession, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the base and every committed batch into a new base (same schema).

        Readers switch to the new base when its marker appears; older folders
        stay in place untouched, so a reader mid-scan is never disturbed.
        """
        markers = self._markers(spark)
        if not markers:
            return
        upto = max(int(m.split("_", 1)[0]) for m in markers)
        if upto <= self._base(spark)[0]:
            return
        covered = [p for p in self.paths(spark) if "compacted=" in p or int(p.rsplit("batch=", 1)[1][:12]) <= upto]
        merged = merge(spark.read.schema(schema).parquet(*covered))
        attempt = uuid.uuid4().hex[:12]
        merged.write.mode("errorifexists").parquet(f"{self.root}/compacted=upto-{upto:012d}-{attempt}")
        storage.touch(spark, f"{self.root}/{COMPACTED}/{upto:012d}_{attempt}")


def every(n: int, log: BatchLog, schema: str, merge: Callable[[DataFrame], DataFrame]):
    """A per-batch hook that compacts ``log`` after every ``n`` batches (never when n is 0)."""

    def hook(spark: SparkSession, batch_id: int) -> None:
        if n and (batch_id + 1) % n == 0:
            log.compact(spark, schema, merge)

    return hook


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch_df, batch_id)`` per micro-batch.

    ``available_now`` processes everything that has arrived and stops (the
    scheduled-refresh mode); otherwise it runs until stopped.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
