"""Tables that are replaced as a whole, at a path that never changes.

A new result is written to ``_new/<name>`` beside the table ``<name>``, where
readers of the table or its parent folder don't look.  A marker file is added
when it is complete.  Publishing moves the earlier table to ``_replaced/<name>``
and the new one to its place, so a plain read of the path finds one complete
result, and a stopped or failed write changes nothing.

Nothing is deleted here: what lies under ``_replaced`` can be put back, and is
the owner's to remove.  Folders without the marker are never moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

NEW, REPLACED, COMPLETE = "_new", "_replaced", "_complete-"

Writer = Callable[[DataFrame, str], None]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, from_ = _fs(spark, source)
    _, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(from_, to):
        raise OSError(f"could not move {source} to {target}")


def _beside(path: str, folder: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{folder}/{name}"


def _is_complete(spark: SparkSession, folder: str, inputs: str = "") -> bool:
    return any(name.startswith(COMPLETE + inputs) for name in list_names(spark, folder))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def write_new(df: DataFrame, path: str, inputs: str = "", write: Writer = write_parquet) -> str:
    """Writes the next result of the table at ``path``; returns where it waits to be published.

    ``inputs`` names what the result was made from, for :func:`find_complete`.
    """
    folder = f"{_beside(path, NEW)}/{uuid.uuid4().hex}"
    write(df, folder)
    touch(df.sparkSession, f"{folder}/{COMPLETE}{inputs}")
    return folder


def find_complete(spark: SparkSession, path: str, inputs: str) -> str | None:
    """Where a complete result made from ``inputs`` lies, published or not."""
    waiting = _beside(path, NEW)
    folders = [path, *(f"{waiting}/{name}" for name in list_names(spark, waiting))]
    return next((f for f in folders if _is_complete(spark, f, inputs)), None)


def publish(spark: SparkSession, folder: str, path: str) -> None:
    """Puts a complete result in the table's place; does nothing if it is there."""
    if folder == path:
        return
    if exists(spark, path):
        if not _is_complete(spark, path):
            raise FileExistsError(f"{path} holds something else than a table written here")
        _move(spark, path, f"{_beside(path, REPLACED)}/{uuid.uuid4().hex}")
    _move(spark, folder, path)


def replace_table(df: DataFrame, path: str, write: Writer = write_parquet) -> DataFrame:
    """Replaces the table at ``path`` by ``df``, which may read the earlier one; returns the new table."""
    spark = df.sparkSession
    publish(spark, write_new(df, path, write=write), path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
