"""Exact duplicates: one group for each different text, found by a 128-bit hash and proved by its bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import ascii_lower, checkpointed


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group documents whose texts are equal apart from the case of A-Z.

    Returns a row for each input row: ``doc_id``, ``keep_id`` (the ``smallest``
    or ``largest`` id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text.

    Texts are aggregated by hash *and* bytes, so two texts that share a hash
    stay apart.  Copies collapse within each task before the shuffle, and the
    ids then find their group by the hash alone; only for hashes that several
    texts share is the text itself compared again.  Null and empty texts are
    one group.  Rows that repeat an id and its text share the verdict of that
    id; a group whose ids are all null keeps its rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    stays = F.min if keep == "smallest" else F.max
    body = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(F.col(id_column).alias("doc_id"), body.alias("body"))
    rows = rows.withColumn("hash", content_hash(F.col("body")))
    texts = rows.groupBy("hash", "body").agg(
        stays("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    facts = [F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"]
    groups = checkpointed(texts.select("hash", *facts))
    collided = checkpointed(groups.groupBy("hash").count().where("count > 1").select("hash"))

    found = rows.select("doc_id", "hash").join(groups, "hash")
    if not collided.isEmpty():
        apart = texts.join(collided, "hash", "left_semi").select("hash", "body", *facts)
        found = found.join(collided, "hash", "left_anti").unionByName(
            rows.join(apart, ["hash", "body"]).drop("body")
        )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
