"""The supply that a place's demographics would normally support, by least squares for each category."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscout.operators.stats import dot, require_not_null
from marketscout.params import CLUSTER_FEATURES


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solved(squares: pd.Series, products: pd.Series) -> pd.Series:
    """Least-squares weights from the sums of products; shares that add up to 1 make many solutions equal.

    The sums are scaled first, so the unit of a predictor doesn't matter.
    """

    def solve(square, product) -> np.ndarray:
        matrix = np.asarray(square).reshape(len(product), -1)
        size = np.sqrt(matrix.diagonal())
        size = np.where(size > 0, size, 1.0)
        return np.linalg.pinv(matrix / np.outer(size, size), rcond=1e-12, hermitian=True) @ (product / size) / size

    return pd.Series([solve(s, p) for s, p in zip(squares, products, strict=True)])


def expected_supply(category_profiles: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Current and expected supply of each profile and category, and the gap between them.

    ln(1 + supply) is fitted on ``features`` and ln(1 + population).  Only sums
    of products leave the rows, some 200 numbers for each category.
    """
    rows = require_not_null(category_profiles, features, "profiles")
    x = [F.lit(1.0), *map(F.col, features), F.log1p("total_individuals")]
    y = F.log1p(F.col("current_supply").cast("double"))
    fits = rows.groupBy("category").agg(
        F.array(*(F.sum(a * b) for a in x for b in x)).alias("squares"), F.array(*(F.sum(a * y) for a in x)).alias("products")
    )
    fits = fits.select("category", _solved("squares", "products").alias("weights"))
    fitted = F.expm1(dot(x, [F.col("weights")[i] for i in range(len(x))]))
    return rows.join(fits, "category").select(
        "category", "postal_code", "state", "current_supply", fitted.alias("expected_supply"),
        (fitted - F.col("current_supply")).alias("supply_gap"),
    )
