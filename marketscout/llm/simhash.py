"""Near duplicates by SimHash: fingerprints whose bits differ in a few places, linked to groups."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscout.llm.components import connected_components
from marketscout.llm.text import FOLD, checkpointed, own_columns, unused_name, utf8

#: Fingerprints in a bucket beyond which they aren't compared with each other: about as
#: many as a fingerprint has points within two bits, which take its place then.
DENSE_BUCKET = 2048


def fingerprint(text: bytes, width: int) -> int:
    """The majority of each bit over the hashes of all shingles of ``width`` words, as a signed 64-bit number."""
    words = text.translate(FOLD).split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return fingerprints(utf8(text))


def _flipped(value: Column, bits: int, most: int) -> Column:
    """All numbers that differ from ``value`` in at most ``most`` of its lowest ``bits`` bits."""
    masks = [
        sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.lit(np.array(signed, dtype="int64")), lambda mask: value.bitwiseXOR(mask))


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between fingerprints within ``distance`` bits: one fewer than members for each linked group."""
    rest, links = prints, []
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            if near.any():
                reached, rest = rest[near].tolist(), rest[~near]
                waiting += reached
                links += [(at, to) for to in reached]
    return links


def similar_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints of column ``f`` within ``distance`` bits.

    ``f`` holds each fingerprint once.  Two fingerprints at most four bits apart
    differ in two bits at most in one 32-bit half, so the balls of radius one
    around those halves meet.  Each half's ball is a bucket key; what shares a
    bucket is compared over all 64 bits, and gives as many links as connect it.

    Buckets of more than :data:`DENSE_BUCKET` fingerprints would take too many
    comparisons.  Their members are linked through the points halfway instead: two
    fingerprints within ``distance`` share a point within half of it of both,
    and any two that share one are that close.  Each joins the smallest
    fingerprint at that point, so the links grow with the members, not pairs.
    That smallest one comes from a window, not a join: Spark's size estimates
    leave out how many points a fingerprint has, so it would take all of them for
    a small table and send them through the driver.
    """
    if distance not in (0, 2, 4):
        raise ValueError("distance must be 0, 2 or 4")
    halves = F.array(*(
        F.struct(F.lit(side).alias("side"), part.alias("part"))
        for side, part in (
            (0, F.shiftrightunsigned("f", 32)),
            (1, F.col("f").bitwiseAND(F.lit(0xFFFFFFFF))),
        )
    ))
    keys = (
        prints.select("f", F.explode(halves).alias("half"))
        .select("f", "half.side", F.explode(_flipped(F.col("half.part"), 32, 1)).alias("part"))
        .select("f", (F.col("part") * 2 + F.col("side")).alias("bucket"))
    )
    sizes = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = checkpointed(keys.join(sizes, "bucket"))
    sparse = shared.where(F.col("n") <= DENSE_BUCKET)

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def linked(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda prints: spanning_links(np.asarray(prints), distance))

    members = sparse.groupBy("bucket").agg(F.collect_list("f").alias("prints"))
    pairs = members.select(F.explode(linked("prints")).alias("link")).select("link.*")
    dense = shared.where(F.col("n") > DENSE_BUCKET).select("f").distinct()
    points = dense.select("f", F.explode(_flipped(F.col("f"), 64, distance // 2)).alias("point"))
    least = F.min("f").over(Window.partitionBy("point"))
    through = points.select(least.alias("a"), F.col("f").alias("b")).where("a < b")
    return pairs.unionByName(through).distinct()


def _components(
    docs: DataFrame, row: Column, id_column: str, text_column: str, width: int, distance: int
) -> DataFrame:
    """``doc_id``, ``row``, ``f``, ``component_id`` and ``first_row``, that of the group's smallest id."""
    rows = checkpointed(docs.select(
        F.col(id_column).alias("doc_id"), row.alias("row"), simhash(F.col(text_column), width).alias("f")
    ))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    prints = checkpointed(rows.groupBy("f").agg(F.min(order).alias("first")))
    roots = connected_components(similar_fingerprints(prints.select("f"), distance))
    groups = prints.join(roots.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "first", F.coalesce("root", "f").alias("root")
    )
    least = groups.groupBy("root").agg(F.min("first").alias("least"))
    named = groups.join(least, "root").select(
        "f", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("first_row")
    )
    return rows.join(named, "f")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Group documents whose SimHash fingerprints link up.

    Returns a row for each input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links reach.  Equal
    fingerprints are one node, so copies cost nothing beyond their own row.
    Texts without words have fingerprint zero and are linked like any other;
    rows with a null id take part and get the component of their fingerprint.
    """
    return _components(docs, F.monotonically_increasing_id(), id_column, text_column, width, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group: that with the smallest ``doc_id``, the first of rows that share it.

    A row without an id stays only if its whole group has none.
    """
    row = unused_name(docs, "row")
    # Kept, so that each row has the same number when it is looked up again.
    keyed = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = _components(keyed, F.col(row), "doc_id", "text", width, distance)
    copies = groups.where("row != first_row").select(F.col("row").alias(row))
    return keyed.join(copies, row, "left_anti").select(*own_columns(docs))
