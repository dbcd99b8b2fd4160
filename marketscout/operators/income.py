"""Income-bracket rows to postal-code demographic features.

The tax statistics carry one row per postal code, state and income bracket.
All per-group quantities (bracket means of returns, bracket means of the
joint-return ratio, population, and the counts that decide which groups exist)
come out of a single ``groupBy``: one shuffle of a table that is already small
after map-side partial aggregation, instead of one pivot per quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.functions.numeric import marriage_ratio, safe_share
from marketscout.functions.text import zip_from_number
from marketscout.params import BRACKET_SUFFIXES, MARRIAGE_FEATURES, POPULATION, RATIO_FEATURES, SENTINEL_ZIPS

KEYS = ("postal_code", "state")
BRACKETS = tuple(range(1, len(BRACKET_SUFFIXES) + 1))
N1_COLUMNS = tuple(f"n1_{s}" for s in BRACKET_SUFFIXES)
# Numeric zipcodes that are placeholders: 0 is a state total, 99999 unallocated.
SENTINEL_ZIPCODES = (0, 99999)


def marriage_ratios(income: DataFrame) -> DataFrame:
    """Each income row with its joint-return ratio 2 * mars2 / n2 (null when undefined)."""
    return income.select(
        "zipcode",
        "state",
        "agi_stub",
        "mars2",
        "n2",
        marriage_ratio("mars2", "n2").alias("marriage_ratio"),
    )


def _checked_bracket(c: Column) -> Column:
    """The bracket, failing the job on a value outside 1..6 (null passes)."""
    return F.when(
        c.isNotNull() & ~c.between(BRACKETS[0], BRACKETS[-1]),
        F.raise_error(F.concat(F.lit("income bracket outside 1..6: "), c.cast("string"))),
    ).otherwise(c)


def keyed_income(income: DataFrame) -> DataFrame:
    """Income rows keyed by padded postal code, placeholders and null states removed."""
    return (
        income.withColumn("postal_code", zip_from_number("zipcode"))
        .where(F.col("state").isNotNull() & ~F.col("postal_code").isin(*SENTINEL_ZIPS))
        .withColumn("agi_stub", _checked_bracket(F.col("agi_stub")))
    )


def bracket_aggregates(income: DataFrame) -> DataFrame:
    """One row per (postal_code, state) with every per-group quantity.

    Columns: keys, ``n1_<b>`` (mean returns of bracket b, null when absent),
    ``mr_<b>`` (mean defined joint-return ratio of bracket b, null when none),
    ``total_individuals``, ``bracket_rows`` and ``ratio_rows`` (how many rows
    have a bracket, and a bracket and a defined ratio).
    """
    keyed = keyed_income(income).withColumn(
        "_r", F.when(F.col("agi_stub").isNotNull(), marriage_ratio("mars2", "n2"))
    )
    stub = F.col("agi_stub")
    aggs = []
    for b, suffix in zip(BRACKETS, BRACKET_SUFFIXES):
        aggs.append(F.avg(F.when(stub == b, F.col("n1"))).alias(f"n1_{suffix}"))
    for b, suffix in zip(BRACKETS, BRACKET_SUFFIXES):
        aggs.append(F.avg(F.when(stub == b, F.col("_r"))).alias(f"mr_{suffix}"))
    aggs += [
        F.coalesce(F.sum("n2"), F.lit(0.0)).alias(POPULATION),
        F.count(stub).alias("bracket_rows"),
        F.count("_r").alias("ratio_rows"),
    ]
    return keyed.groupBy(*KEYS).agg(*aggs)


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def _share_columns() -> list[Column]:
    total = None
    for name in N1_COLUMNS:
        total = _filled(name) if total is None else total + _filled(name)
    return [safe_share(_filled(n1), total).alias(ratio) for n1, ratio in zip(N1_COLUMNS, RATIO_FEATURES)]


def income_bracket_pivot(income: DataFrame) -> DataFrame:
    """Mean returns per bracket for every group that has a bracketed row; gaps are 0."""
    agg = bracket_aggregates(income).where(F.col("bracket_rows") > 0)
    return agg.select(*KEYS, *[_filled(c).alias(c) for c in N1_COLUMNS])


def bracket_shares(income: DataFrame) -> DataFrame:
    """Share of returns per bracket; all six null when the group has no returns."""
    agg = bracket_aggregates(income).where(F.col("bracket_rows") > 0)
    return agg.select(*KEYS, *_share_columns())


def marriage_ratio_pivot(income: DataFrame) -> DataFrame:
    """Mean joint-return ratio per bracket for groups with at least one defined ratio."""
    agg = bracket_aggregates(income).where(F.col("ratio_rows") > 0)
    return agg.select(
        *KEYS,
        *[_filled(f"mr_{s}").alias(m) for s, m in zip(BRACKET_SUFFIXES, MARRIAGE_FEATURES)],
    )


def zip_population(income: DataFrame) -> DataFrame:
    """Total individuals per group, every row of the group counted."""
    keyed = keyed_income(income)
    return keyed.groupBy(*KEYS).agg(F.coalesce(F.sum("n2"), F.lit(0.0)).alias(POPULATION))


def income_features(income: DataFrame) -> DataFrame:
    """The thirteen demographic features per postal code and state.

    A group appears when it has at least one defined joint-return ratio (which
    implies a bracketed row), matching an inner merge of the share pivot, the
    ratio pivot and the population sum.
    """
    agg = bracket_aggregates(income).where(F.col("ratio_rows") > 0)
    return agg.select(
        *KEYS,
        *_share_columns(),
        *[_filled(f"mr_{s}").alias(m) for s, m in zip(BRACKET_SUFFIXES, MARRIAGE_FEATURES)],
        F.col(POPULATION),
    )


def income_quality_report(income: DataFrame) -> DataFrame:
    """Per state (null state included): placeholders, gaps, repeats and zero cells.

    Three partially aggregated levels: (state, zipcode, bracket) ->
    (state, zipcode) -> state, every measure additive across levels.
    """
    sentinel = F.col("zipcode").isin(*SENTINEL_ZIPCODES)
    stub = F.col("agi_stub")
    level1 = income.groupBy("state", "zipcode", "agi_stub").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(stub.isNull()).alias("null_bracket_rows"),
        F.count_if((F.col("n1") == 0) & (F.col("n2") == 0) & (F.col("mars2") == 0)).alias("zero_rows"),
        F.count_if(F.col("n2") == 0).alias("undefined_ratio_rows"),
    )
    level2 = level1.groupBy("state", "zipcode").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_bracket_rows").alias("null_bracket_rows"),
        F.sum("zero_rows").alias("zero_rows"),
        F.sum("undefined_ratio_rows").alias("undefined_ratio_rows"),
        F.count_if(stub.between(BRACKETS[0], BRACKETS[-1])).alias("present_brackets"),
        F.count_if(stub.isNotNull() & (F.col("rows") >= 2)).alias("repeated_brackets"),
    )
    return level2.groupBy("state").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(sentinel, F.col("rows")).otherwise(0)).cast("bigint").alias("sentinel_rows"),
        F.sum("null_bracket_rows").cast("bigint").alias("null_bracket_rows"),
        F.sum("zero_rows").cast("bigint").alias("zero_rows"),
        F.sum("undefined_ratio_rows").cast("bigint").alias("undefined_ratio_rows"),
        F.count_if(~sentinel).alias("codes"),
        F.sum(F.when(~sentinel, len(BRACKETS) - F.col("present_brackets")).otherwise(0))
        .cast("bigint")
        .alias("missing_brackets"),
        F.sum("repeated_brackets").cast("bigint").alias("repeated_brackets"),
    )
