"""Places without any listing, scored by a model of the places that have some."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscout.operators.scoring import CategoryGroup, ScoringStages, opportunity_score, similarity
from marketscout.operators.stats import standardizer
from marketscout.params import CLUSTER_FEATURES, PROFILE_FEATURES, ModelParams

SCALED = {"similarity_score": "similarity_norm", "log_density": "density_norm", "log_population": "population_norm"}


def _rescaled(value: str) -> Column:
    low, high = F.col(f"{value}_low"), F.col(f"{value}_high")
    return F.when(low == high, F.lit(0.0)).otherwise((F.col(value) - low) / (high - low))


def untapped_zips(
    features: DataFrame,
    clean: DataFrame,
    profiles: DataFrame,
    stages: ScoringStages,
    groups: Sequence[CategoryGroup],
    params: ModelParams = ModelParams(),
) -> DataFrame:
    """Score and rank the places of ``features`` whose postal code no clean listing has.

    Means, ideal profiles and ranges are those of the scored ``profiles``, so
    a score can lie outside 0 to 1, and no candidate changes another's.
    ``mart_rank`` is the rank that the place would take in its category's mart.
    """
    complete = features.dropna(subset=list(CLUSTER_FEATURES))
    candidates = complete.join(clean.select("postal_code").distinct(), "postal_code", "left_anti")
    scored = stages.scored.persist()
    ranges = scored.groupBy("category").agg(*(
        of(value).alias(f"{value}_{name}") for value in SCALED for name, of in (("low", F.min), ("high", F.max))
    ))
    placed = standardizer(profiles, PROFILE_FEATURES)(candidates)
    categories = F.explode(F.array(*(F.lit(g.category) for g in groups)))
    fanned = placed.withColumn("category", categories).join(ranges, "category")
    compared = similarity(fanned, stages.z_centroids, PROFILE_FEATURES, params.norm_epsilon)
    compared = compared.withColumns({"log_density": F.lit(0.0), "log_population": F.log1p("total_individuals")})
    judged = compared.withColumns({name: _rescaled(value) for value, name in SCALED.items()})

    columns = ["category", "postal_code", "state", "total_individuals", "similarity_score"]
    rows = judged.select(*columns, opportunity_score(params.weights).alias("opportunity_score"), F.lit(0).alias("in_mart"))
    rows = rows.unionByName(scored.select(*columns, "opportunity_score", F.lit(1).alias("in_mart")))
    down_to = Window.partitionBy("category").orderBy(F.desc("opportunity_score"))
    level = Window.partitionBy("category", "opportunity_score")
    better = F.sum("in_mart").over(down_to) - F.sum("in_mart").over(level)
    ranked = rows.withColumn("mart_rank", (better + 1).cast("int")).where("in_mart = 0")
    return ranked.select(*columns[:4], "similarity_score", "opportunity_score", "mart_rank")
