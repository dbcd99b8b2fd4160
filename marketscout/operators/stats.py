"""Whole-table and per-group statistics applied back to rows.

Global statistics (over all profiles) are fitted like a Spark ML model: one
aggregate pass, whose single row of numbers becomes literals of the
transforming projection, which keeps downstream plans small.  Per-group
statistics are a ``groupBy`` joined back on the group key; the statistics
table holds one row for each of a few groups and is broadcast, as a shuffle by
the key would put all rows of a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: mean, population deviation, min and max of every feature."""
    aggs = []
    for f in features:
        aggs += [
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_pop(f).alias(f"{f}__std"),
            F.min(f).alias(f"{f}__min"),
            F.max(f).alias(f"{f}__max"),
        ]
    return df.agg(*aggs)


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted z-score statistics: feature -> (mean, population deviation, min, max)."""

    stats: dict[str, tuple[float | None, float | None, float | None, float | None]]

    def zscore(self, feature: str) -> Column:
        mean, std, lo, hi = self.stats[feature]
        x = F.col(feature)
        if mean is None:
            return F.lit(None).cast("double")
        if lo == hi:
            # A constant feature gives exactly 0: its mean can drift from the value by rounding.
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, prefix: str = "z_", keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``<prefix><feature>`` columns (keeping ``keep``, or every column)."""
        cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
        return df.select(*cols, *[self.zscore(f).alias(f"{prefix}{f}") for f in self.stats])


def fit_scaler(df: DataFrame, features: Sequence[str]) -> FeatureScaler:
    """Fit z-score statistics in one aggregate pass; 4 numbers per feature reach the driver."""
    row = feature_statistics(df, features).first()
    return FeatureScaler(
        {f: (row[f"{f}__mean"], row[f"{f}__std"], row[f"{f}__min"], row[f"{f}__max"]) for f in features}
    )


def standardizer(fitted_on: DataFrame, features: Sequence[str]):
    """Fit on ``fitted_on`` and return the scaler's ``transform``."""
    return fit_scaler(fitted_on, features).transform


def require_not_null(df: DataFrame, columns: Sequence[str], what: str) -> DataFrame:
    """Fail the job when any of ``columns`` is null (checked lazily, row by row)."""
    replaced = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null {c} in {what}"))).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(replaced)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: (column_name, nulls)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "nulls")


def minmax_by_group(df: DataFrame, group: str, columns: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """Rescale ``columns`` to [0, 1] within each ``group``; a constant column gives 0."""
    bounds = df.groupBy(group).agg(
        *[F.min(c).alias(f"{c}__lo") for c in columns],
        *[F.max(c).alias(f"{c}__hi") for c in columns],
    )
    joined = df.join(F.broadcast(bounds), group)
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        scaled[f"{c}{suffix}"] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return joined.withColumns(scaled).drop(*[f"{c}__lo" for c in columns], *[f"{c}__hi" for c in columns])


def dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Unrolled dot product (stays inside whole-stage code generation)."""
    total = None
    for x, y in zip(a, b):
        total = x * y if total is None else total + x * y
    return total


def cosine(a: Sequence[Column], b: Sequence[Column], epsilon: float = 1e-12) -> Column:
    """Cosine of two vectors given as column lists; 0 when either norm is below ``epsilon``."""
    na = F.sqrt(dot(a, a))
    nb = F.sqrt(dot(b, b))
    return F.when((na < epsilon) | (nb < epsilon), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` other than ``exclude``, in column order."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
