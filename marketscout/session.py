"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time from real sizes (turning a small build side into
# a broadcast and splitting skewed join partitions), and timestamps are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime broadcast limit, checked against measured shuffle sizes: the postal
    # code lookups (consensus, demographics) stay well below it at any scale.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "marketscout",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Only a session that names no such folder, as in local trials, gets a temporary one."""
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="marketscout-")
        spark.sparkContext.setCheckpointDir(folder)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder: storage that the driver and all executors can reach."""
    _ensure_checkpoint_dir(spark)
    return checkpoint_dir(spark).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, so later steps have a short plan."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark then knows its size when it plans a join: a small table is sent to
    the other side's tasks, and that side isn't shuffled.
    """
    spark = df.sparkSession
    _ensure_checkpoint_dir(spark)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, under the checkpoint folder.

    Raises when the session names no checkpoint folder: intermediate tables must
    live on storage every executor can reach, never on one machine's disk.
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
