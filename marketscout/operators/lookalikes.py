"""The places most like each place, by cosine similarity of their standardised features."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["postal_code", "state"]
MATCH = ["match_postal_code", "match_state"]
#: Places in a block.  A task compares two blocks at a time, which bounds its memory.
BLOCK = 2_000
#: Similarities are compared and returned in billionths.
UNIT = 1e9


def _directions(vectors: pd.Series) -> np.ndarray:
    """The vectors at length one; those of next to no length become zero, like nothing else."""
    rows = np.stack(vectors.to_list())
    length = np.sqrt((rows**2).sum(axis=1, keepdims=True))
    return np.where(length < 1e-12, 0.0, rows / np.maximum(length, 1e-12))


def _best(block: pd.DataFrame, others: pd.DataFrame, matches: int) -> pd.DataFrame:
    """The best ``matches`` of ``others`` for each place of ``block``; equal ones in order of their keys."""
    others = others.sort_values(KEYS, ignore_index=True)
    same = not block.empty and not others.empty and block["i"].iat[0] == block["j"].iat[0]
    if same:
        block = others
    count = min(matches, len(others) - same)
    if block.empty or count < 1:
        return pd.DataFrame(columns=[*KEYS, *MATCH, "similarity_score"])
    near = np.rint(_directions(block["z"]) @ _directions(others["z"]).T * UNIT).astype("int64")
    # One number for similarity and place in the order, so no two are equal.
    order = near * len(others) - np.arange(len(others))
    if same:
        np.fill_diagonal(order, np.iinfo("int64").min)
    top = np.argpartition(order, -count, axis=1)[:, -count:]
    found = block[KEYS].loc[block.index.repeat(count)].reset_index(drop=True)
    found[MATCH] = others[KEYS].to_numpy()[top.ravel()]
    found["similarity_score"] = np.clip(np.take_along_axis(near, top, axis=1).ravel() / UNIT, -1.0, 1.0)
    return found


def lookalikes(standardized: DataFrame, matches: int = 10) -> DataFrame:
    """For every place the ``matches`` others most similar to it, ``rank`` 1 first.

    ``standardized`` has a row for each ``postal_code`` and ``state`` with its
    ``z_`` features.  All places are compared, block by block; only each
    block's best matches leave a task.  Ties go to the smaller postal code,
    then state.
    """
    vector = F.array(*(c for c in standardized.columns if c.startswith("z_"))).alias("z")
    rows = standardized.select(*KEYS, vector).persist()
    blocks = max(1, ceil(rows.count() / BLOCK))
    own = F.pmod(F.xxhash64(*KEYS), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Spark takes columns of one table on both sides for the same ones unless they are named anew.
    place = [F.col(c).alias(c) for c in (*KEYS, "z")]
    left = rows.select(*place, own.alias("i"), every.alias("j"))
    right = rows.select(*place, every.alias("i"), own.alias("j"))

    def compare(block: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _best(block, others, matches)

    schema = ", ".join(f"{c} string" for c in (*KEYS, *MATCH)) + ", similarity_score double"
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(compare, schema)
    order = Window.partitionBy(*KEYS).orderBy(F.desc("similarity_score"), *MATCH)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= matches)
    return ranked.select(*KEYS, "rank", *MATCH, "similarity_score")
