"""Numeric expressions of the opportunity model.

Divisions go through ``try_divide`` so a zero denominator yields null rather
than an ANSI error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marriage_ratio(mars2: Column | str, n2: Column | str) -> Column:
    """Share of individuals on joint returns: 2 * mars2 / n2, null when n2 is 0 or null."""
    return F.try_divide(F.lit(2.0) * _col(mars2).cast("double"), _col(n2).cast("double"))


def safe_share(part: Column | str, total: Column | str) -> Column:
    """part / total, null when total is 0."""
    return F.try_divide(_col(part), _col(total))


def success_score(stars: Column | str, review_count: Column | str) -> Column:
    """stars * ln(1 + review_count); null when stars is null."""
    return _col(stars) * F.log1p(_col(review_count).cast("double"))


def supply_density(supply: Column | str, population: Column | str) -> Column:
    """Listings per individual, 0 unless the population is positive."""
    pop = _col(population)
    return F.when(pop > 0, _col(supply).cast("double") / pop).otherwise(F.lit(0.0))
