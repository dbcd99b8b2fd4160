"""Opportunity scoring of postal-code profiles for every category group at once.

For a category group G and the profile set Z (one row per postal code and
state that has at least one joined listing):

* supply(z): joined listings in z's postal code carrying a label of G;
  success(z): their mean ``stars * ln(1 + review_count)``;
  density(z): supply / population, 0 unless the population is positive.
* t: the exact q-quantile (linear interpolation) of success over supplied
  profiles; anchors are supplied profiles with success >= t, and the ideal
  profile is the anchors' mean of the thirteen raw features.
* similarity(z): cosine between z and the ideal profile after z-scoring both
  with statistics fitted on all of Z.
* score(z) = w_sim * mm(similarity) + w_den * (1 - mm(ln(1 + density)))
  + w_pop * mm(ln(1 + population)), with mm a min-max rescale within G.

The group loop is a ``category`` column: the group table is a handful of
configuration rows (its size is checked), so category membership and the
profile fan-out are narrow projections, and every statistic is one
``groupBy('category')`` over data bounded by the number of profiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.functions.numeric import success_score, supply_density
from marketscout.functions.text import category_slug
from marketscout.operators.stats import cosine, minmax_by_group, require_not_null, standardizer
from marketscout.params import PROFILE_FEATURES, ModelParams, ScoreWeights

MART_COLUMNS = (
    "category",
    "postal_code",
    "city",
    "state",
    "cluster_id",
    "total_individuals",
    "similarity_score",
    "opportunity_score",
    "current_supply",
    "current_density",
)


@dataclass(frozen=True)
class CategoryGroup:
    category: str
    labels: tuple[str, ...]


def category_table(groups: DataFrame) -> DataFrame:
    """(group_no, labels, category) with the folder-safe category slug."""
    return groups.select("group_no", "labels", category_slug("labels").alias("category"))


def category_slugs(groups: DataFrame) -> DataFrame:
    return groups.select("group_no", category_slug("labels").alias("slug"))


def load_groups(groups: DataFrame) -> list[CategoryGroup]:
    """The configured groups in ``group_no`` order; configuration, so read whole."""
    rows = category_table(groups).orderBy("group_no").collect()
    return [CategoryGroup(r["category"], tuple(r["labels"])) for r in rows]


def custom_group(labels: Sequence[str]) -> CategoryGroup:
    """A user-chosen group; its category is the slug of its labels."""
    joined = "_".join(labels).lower()
    return CategoryGroup(joined.replace(" & ", "_").replace(" ", "_"), tuple(labels))


def matched_categories(categories: Column, groups: Sequence[CategoryGroup]) -> Column:
    """Array of the categories whose labels overlap ``categories`` (whole, case-sensitive)."""
    hits = [
        F.when(F.arrays_overlap(categories, F.array(*[F.lit(x) for x in g.labels])), F.lit(g.category))
        for g in groups
    ]
    return F.filter(F.array(*hits), lambda c: c.isNotNull())


def category_listings(joined: DataFrame, groups: Sequence[CategoryGroup]) -> DataFrame:
    """One row per (joined listing row, matching group); a listing counts once per group."""
    return joined.select(
        F.explode(matched_categories(F.col("categories"), groups)).alias("category"),
        "business_id",
        "postal_code",
        "state",
        "stars",
        "review_count",
    )


def zip_category_supply(cat_listings: DataFrame) -> DataFrame:
    """Listings and mean success per (category, postal_code), state ignored."""
    return cat_listings.groupBy("category", "postal_code").agg(
        F.count(F.lit(1)).alias("current_supply"),
        F.avg(success_score("stars", "review_count")).alias("avg_success"),
    )


def supply_cube(joined: DataFrame, groups: Sequence[CategoryGroup]) -> DataFrame:
    """Listings, rated listings and their summed success per category, postal code and state.

    Listings outside all groups count under a null category, so every place of
    ``joined`` is there.  One pass with partial aggregation leaves a table
    bounded by groups and places, from which supply and profiles follow.
    """
    return (
        joined.select(
            F.explode_outer(matched_categories(F.col("categories"), groups)).alias("category"),
            "city", "postal_code", "state", success_score("stars", "review_count").alias("success"),
        )
        .groupBy("category", "city", "postal_code", "state")
        .agg(F.count(F.lit(1)).alias("listings"), F.count("success").alias("rated"), F.sum("success").alias("success"))
    )


def cube_supply(cube: DataFrame) -> DataFrame:
    """The rows of :func:`zip_category_supply`, from a :func:`supply_cube`."""
    return cube.where("category IS NOT NULL").groupBy("category", "postal_code").agg(
        F.sum("listings").alias("current_supply"),
        F.try_divide(F.sum("success"), F.sum("rated")).alias("avg_success"),
    )


def category_profiles(
    profiles: DataFrame, supply: DataFrame, groups: Sequence[CategoryGroup]
) -> DataFrame:
    """Every profile for every group that has supply, with supply, success and density.

    Supply joins by postal code alone, so a code with profiles in two states
    gives both the same values.  Keeps all profile columns.
    """
    fanned = profiles.withColumn("category", F.explode(F.array(*[F.lit(g.category) for g in groups])))
    present = supply.select("category").distinct()
    joined = fanned.join(F.broadcast(present), "category", "left_semi").join(supply, ["category", "postal_code"], "left")
    return joined.withColumns(
        {
            "current_supply": F.coalesce(F.col("current_supply"), F.lit(0)).cast("bigint"),
            "avg_success": F.coalesce(F.col("avg_success"), F.lit(0.0)),
        }
    ).withColumn("current_density", supply_density("current_supply", "total_individuals"))


def profile_supply(category_profiles_df: DataFrame) -> DataFrame:
    return category_profiles_df.select(
        "category", "postal_code", "state", "total_individuals", "current_supply", "avg_success", "current_density"
    )


def success_thresholds(category_profiles_df: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Exact, linearly interpolated quantile of success over supplied profiles per category.

    The values per category are bounded by the number of profiles (postal
    codes with demographic rows), so the exact ``percentile`` buffer is small.
    """
    supplied = category_profiles_df.where(F.col("current_supply") > 0)
    return supplied.groupBy("category").agg(
        F.count(F.lit(1)).alias("supplied"),
        F.percentile("avg_success", F.lit(quantile)).alias("threshold"),
    )


def approx_success_thresholds(
    category_profiles_df: DataFrame, quantile: float = 0.95, rank_error: float = 0.001
) -> DataFrame:
    """The quantile within a relative rank error, from a mergeable sketch instead of a buffer."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    supplied = category_profiles_df.where(F.col("current_supply") > 0)
    return supplied.groupBy("category").agg(
        F.count(F.lit(1)).alias("supplied"),
        F.percentile_approx("avg_success", F.lit(quantile), F.lit(accuracy)).alias("threshold"),
    )


def anchor_profiles(category_profiles_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Supplied profiles whose success reaches their category's threshold (inclusive)."""
    return category_profiles_df.join(F.broadcast(thresholds.select("category", "threshold")), "category").where(
        (F.col("current_supply") > 0) & (F.col("avg_success") >= F.col("threshold"))
    )


def anchor_zips(anchors: DataFrame) -> DataFrame:
    return anchors.select("category", "postal_code", "state", "avg_success")


def anchor_centroids(anchors: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """The anchors' unweighted mean of each raw feature, one row per category."""
    return anchors.groupBy("category").agg(
        F.count(F.lit(1)).alias("anchors"), *[F.avg(f).alias(f) for f in features]
    )


def _z(features: Sequence[str]) -> list[str]:
    return [f"z_{f}" for f in features]


def standardized_profiles(profiles: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """z-scores of the features over all profiles (population deviation); fails on a null feature."""
    checked = require_not_null(profiles, list(features), "profile features")
    apply = standardizer(checked, features)
    return apply(checked, keep=["postal_code", "state"])


def standardized_centroids(
    centroids: DataFrame, profiles: DataFrame, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Each category's ideal profile z-scored with the statistics of all profiles."""
    apply = standardizer(profiles, features)
    return apply(centroids, keep=["category"])


def similarity(
    z_profiles: DataFrame,
    z_centroids: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
    epsilon: float = 1e-12,
) -> DataFrame:
    """Cosine of each (category, profile) z-vector pair.

    ``z_profiles`` carries ``category`` (one row per category and profile);
    the centroid table has one row per category and is sent to every task, so
    that a category's profiles stay spread over the tasks.
    """
    zc = z_centroids.select("category", *[F.col(z).alias(f"c_{z}") for z in _z(features)])
    joined = z_profiles.join(F.broadcast(zc), "category")
    sim = cosine([F.col(z) for z in _z(features)], [F.col(f"c_{z}") for z in _z(features)], epsilon)
    return joined.withColumn("similarity_score", sim).drop(*[f"c_{z}" for z in _z(features)])


def with_log_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "log_supply": F.log1p(F.col("current_supply").cast("double")),
            "log_density": F.log1p("current_density"),
            "log_population": F.log1p("total_individuals"),
        }
    )


def with_minmax(df: DataFrame) -> DataFrame:
    out = minmax_by_group(df, "category", ["similarity_score", "log_supply", "log_density", "log_population"])
    return out.withColumnsRenamed(
        {
            "similarity_score_norm": "similarity_norm",
            "log_supply_norm": "supply_norm",
            "log_density_norm": "density_norm",
            "log_population_norm": "population_norm",
        }
    )


def opportunity_score(weights: ScoreWeights = ScoreWeights()) -> Column:
    return (
        F.lit(weights.similarity) * F.col("similarity_norm")
        + F.lit(weights.inverse_density) * (F.lit(1.0) - F.col("density_norm"))
        + F.lit(weights.population) * F.col("population_norm")
    )


@dataclass
class ScoringStages:
    """The intermediate tables of one scoring run, for inspection and reuse."""

    supply: DataFrame
    profiles: DataFrame
    thresholds: DataFrame
    anchors: DataFrame
    centroids: DataFrame
    z_centroids: DataFrame
    similarity: DataFrame
    components: DataFrame
    scored: DataFrame


def score_stages(
    supply: DataFrame,
    profiles: DataFrame,
    groups: Sequence[CategoryGroup],
    params: ModelParams = ModelParams(),
    approximate_threshold: bool = False,
) -> ScoringStages:
    """Build every stage of the scoring plan (lazily).

    ``profiles`` are the distinct postal-code profiles, with or without a
    ``cluster_id``; ``supply`` has a row per category and postal code.
    """
    if "cluster_id" not in profiles.columns:
        profiles = profiles.withColumn("cluster_id", F.lit(None).cast("int"))
    profiles = profiles.persist()
    cat_profiles = category_profiles(profiles, supply, groups).persist()
    if approximate_threshold:
        thresholds = approx_success_thresholds(cat_profiles, params.anchor_quantile, params.approx_rank_error)
    else:
        thresholds = success_thresholds(cat_profiles, params.anchor_quantile)
    anchors = anchor_profiles(cat_profiles, thresholds)
    centroids = anchor_centroids(anchors)
    apply = standardizer(profiles, PROFILE_FEATURES)
    z_centroids = apply(centroids, keep=["category"])
    z_profiles = apply(cat_profiles)
    sim = similarity(z_profiles, z_centroids, PROFILE_FEATURES, params.norm_epsilon)
    components = with_minmax(with_log_features(sim))
    scored = components.withColumn("opportunity_score", opportunity_score(params.weights))
    return ScoringStages(
        supply=supply,
        profiles=cat_profiles,
        thresholds=thresholds,
        anchors=anchors,
        centroids=centroids,
        z_centroids=z_centroids,
        similarity=sim,
        components=components,
        scored=scored,
    )


def mart_rows(scored: DataFrame) -> DataFrame:
    return scored.select(*MART_COLUMNS)


def clustered_opportunity_mart(
    supply: DataFrame,
    profiles: DataFrame,
    groups: Sequence[CategoryGroup],
    params: ModelParams = ModelParams(),
    approximate_threshold: bool = False,
) -> DataFrame:
    """The mart with k-means cluster labels, clustering and scoring run concurrently.

    Labels do not enter any score, so the k-means fits (bounded by the number
    of profiles, but many small jobs) run in a driver thread while the scoring
    plan executes; the labels join the scored rows at the end.
    """
    from concurrent.futures import ThreadPoolExecutor

    from marketscout.operators.clustering import cluster_labels

    profiles = profiles.persist()
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(lambda: cluster_labels(profiles, params).persist())
        scored = score_stages(supply, profiles, groups, params, approximate_threshold).scored.persist()
        scored.count()
        labels = pending.result()
    return scored.drop("cluster_id").join(labels, ["postal_code", "state"]).select(*MART_COLUMNS)


def opportunity_ranks(mart: DataFrame) -> DataFrame:
    """1-based rank within each category: best score first, then postal code, then state.

    A window partitioned by category; each partition holds one category's
    profiles, which are bounded by the number of postal codes.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("category").orderBy(F.desc("opportunity_score"), "postal_code", "state")
    return mart.select(
        "category", "postal_code", "state", "opportunity_score", F.row_number().over(w).alias("rank")
    )


def underserved_zips(mart: DataFrame, top_share: float = 0.10) -> DataFrame:
    """Profiles with no current supply that rank in the top ``top_share`` of their category.

    The rank is the mart order (score descending, then postal code and state);
    the cut is ceil(top_share * profiles in the category).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("category").orderBy(F.desc("opportunity_score"), "postal_code", "state")
    ranked = mart.withColumn("rank", F.row_number().over(w))
    sizes = mart.groupBy("category").agg(F.count(F.lit(1)).alias("_profiles"))
    cut = F.ceil(F.lit(top_share) * F.col("_profiles"))
    return (
        ranked.join(sizes, "category")
        .where((F.col("current_supply") == 0) & (F.col("rank") <= cut))
        .select(
            "category",
            "postal_code",
            "city",
            "state",
            F.col("rank").cast("int").alias("rank"),
            "opportunity_score",
            "similarity_score",
            "total_individuals",
        )
    )


def require_groups_matched(supply: DataFrame, groups: Sequence[CategoryGroup]) -> None:
    """Fail when a configured group matches no listing (checked before any mart is written)."""
    present = {r["category"] for r in supply.select("category").distinct().collect()}
    missing = [g.category for g in groups if g.category not in present]
    if missing:
        raise ValueError(f"category groups match no listing: {', '.join(missing)}")
