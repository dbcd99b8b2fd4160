"""Quality rules: fixed limits, then robust multivariate outliers for each language and source.

The centre and covariance of a group come from the part of its documents that
lies closest together (the minimum-covariance-determinant idea), so junk can't
pull them towards itself.  Documents far from the centre are rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscout.llm.text import checkpointed, own_columns, text_statistics, unused_name

GROUP = ["lang", "source"]

#: Deviations below which a difference in each transformed statistic is never odd:
#: log of the number of words, log of the mean word length, and the shares of
#: symbols, repeated lines and repeated words.
FLOORS = (1.0, 0.12, 0.05, 0.1, 0.1)
SIZE = len(FLOORS)
#: Groups whose estimates, some 200 bytes each, may go to every task; more are joined by a shuffle.
SENT_GROUPS = 50_000
#: Part of each group that the centre and covariance come from.
CORE = 0.75
#: Squared distance beyond which a document is rejected, in units of a standard normal vector.
LIMIT = 40.0


def base_failed(s: Column) -> Column:
    """The fixed rules: fewer than 10 words, or over a fifth of the words in repeated five-word windows."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def transformed(s: Column) -> Column:
    """The statistics as a vector whose clean values are roughly normal."""
    words = F.greatest(s["n_words"], F.lit(1))
    lines = F.greatest(s["n_lines"], F.lit(1))
    return F.array(
        F.log1p(s["n_words"].cast("double")),
        F.log1p(s["word_chars"] / words),
        F.log1p(s["n_symbols"] / words),
        s["n_dup_lines"] / lines,
        s["n_repeat_words"] / words,
    )


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` is the upper triangle of the inverse covariance, row by row."""
    gap = [x[i] - centre[i] for i in range(SIZE)]
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    terms = (inverse[n] * gap[i] * gap[j] * (1 if i == j else 2) for n, (i, j) in enumerate(pairs))
    return sum(terms, F.lit(0.0))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _inverse(centre: pd.Series, products: pd.Series) -> pd.Series:
    """Inverse covariance from mean and mean products, the floors added to its diagonal."""
    upper = np.triu_indices(SIZE)

    def invert(mean, product) -> np.ndarray:
        matrix = np.zeros((SIZE, SIZE))
        matrix[upper] = product
        matrix = matrix + np.triu(matrix, 1).T - np.outer(mean, mean)
        return np.linalg.inv(matrix + np.diag(np.square(FLOORS)))[upper]

    return pd.Series([invert(m, p) for m, p in zip(centre, products, strict=True)])


def _grouped(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each vector with its group's estimates; a null language or source is a group like any other."""
    names = [unused_name(vectors, f"{g}_of") for g in GROUP]
    renamed = estimates.withColumnsRenamed(dict(zip(GROUP, names, strict=True)))
    same = [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(GROUP, names, strict=True)]
    return vectors.join(renamed, same[0] & same[1], "left").drop(*names)


def robust_estimates(vectors: DataFrame, steps: int = 3) -> DataFrame:
    """``centre`` and ``inverse`` for each language and source of ``vectors`` (with the vector ``x``).

    Starts from the medians and repeats concentration steps over all rows: keep
    the :data:`CORE` closest to the centre, take their mean and covariance.
    Every step is a partial aggregate, so a source with a third of all
    documents costs no task more than its share.
    """
    medians = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(SIZE)]
    flat = [1 / FLOORS[i] ** 2 if i == j else 0.0 for i in range(SIZE) for j in range(i, SIZE)]
    estimates = vectors.groupBy(*GROUP).agg(F.array(*medians).alias("centre"))
    estimates = checkpointed(estimates.withColumn("inverse", F.array(*map(F.lit, flat))))
    means = [F.avg(F.col("x")[i]) for i in range(SIZE)]
    products = [F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(SIZE) for j in range(i, SIZE)]
    for _ in range(steps):
        away = _grouped(vectors, estimates).select(
            *GROUP, "x", _distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("d")
        )
        reach = away.groupBy(*GROUP).agg(F.percentile_approx("d", CORE, 1000).alias("reach"))
        core = _grouped(away, checkpointed(reach)).where("d <= reach")
        sums = core.groupBy(*GROUP).agg(F.array(*means).alias("centre"), F.array(*products).alias("products"))
        estimates = checkpointed(
            sums.select(*GROUP, "centre", _inverse("centre", "products").alias("inverse"))
        )
    return estimates


def _judged(rows: DataFrame, statistics: str, estimates: DataFrame, kept: str) -> DataFrame:
    """Adds the column ``kept``: neither a fixed rule nor the distance speaks against the document."""
    centre, inverse = unused_name(rows, "centre"), unused_name(rows, "inverse")
    known = _grouped(rows, estimates.withColumnsRenamed({"centre": centre, "inverse": inverse}))
    near = _distance(transformed(F.col(statistics)), F.col(centre), F.col(inverse)) <= LIMIT
    verdict = ~base_failed(F.col(statistics)) & F.coalesce(near, F.lit(True))
    return known.withColumn(kept, verdict).drop(centre, inverse)


def _vectors(measured: DataFrame, statistics: str) -> DataFrame:
    s = F.col(statistics)
    return measured.where(~base_failed(s)).select(*GROUP, transformed(s).alias("x"))


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word statistics and verdict for each document.

    Needs the columns ``lang`` and ``source``.  Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``, a row for each input row.  Null and empty
    texts have no words and fail the fixed rules.
    """
    measured = checkpointed(
        docs.select(F.col(id_column).alias("doc_id"), *GROUP, text_statistics(F.col(text_column)).alias("s"))
    )
    estimates = robust_estimates(checkpointed(_vectors(measured, "s")))
    columns = [f"s.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = _judged(measured, "s", estimates, "kept")
    return judged.select("doc_id", *columns, base_failed(F.col("s")).alias("base_failed"), "kept")


def keep_usual_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, with the columns they came with.

    Reads the texts twice, to fit and to judge, rather than send them through a
    shuffle, unless there are more than :data:`SENT_GROUPS` groups.
    """
    statistics, kept = unused_name(docs, "statistics"), unused_name(docs, "kept")
    measured = docs.withColumn(statistics, text_statistics(F.col(text_column)))
    estimates = robust_estimates(checkpointed(_vectors(measured, statistics)))
    if estimates.count() <= SENT_GROUPS:
        estimates = F.broadcast(estimates)
    return _judged(measured, statistics, estimates, kept).where(F.col(kept)).select(*own_columns(docs))
