"""Approximate aggregates with stated error bounds and bounded memory.

* Distinct businesses per postal code: HyperLogLog sketches that count small
  sets exactly, merged across partitions like any partial aggregate.
* Frequent labels: a frequent-items sketch of bounded size, merged across
  partitions, whose counts are never too low.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_businesses(clean: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact record count and estimated distinct business ids per postal code."""
    return clean.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("business_id", lg_k)).alias("businesses"),
    )


def frequent_labels(clean: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Labels whose share of all label occurrences is at least ``support``, with estimated counts.

    Every label at or above ``support`` is returned, none below
    ``support - error`` is, and estimates exceed the count by ``error * N`` at most.
    """
    # The sketch's error is 3.5 over its table size, of which it fills three quarters.
    tracked, most = math.ceil(0.75 * 3.5 / error), math.ceil(1 / (support - error))
    labels = clean.select(F.explode("categories").alias("label")).where("label is not null")
    counted = labels.agg(F.expr(f"approx_top_k(label, {most}, {max(tracked, most)})").alias("top"), F.count("label").alias("n"))
    return counted.select("n", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("n")).select(
        F.col("item").alias("label"), F.col("count").alias("estimated_count")
    )
