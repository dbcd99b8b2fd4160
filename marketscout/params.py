"""Parameters of the opportunity model, with their default values."""

from __future__ import annotations

from dataclasses import dataclass, field

# Income bracket (agi_stub 1..6) -> column suffix, in bracket order.
BRACKET_SUFFIXES: tuple[str, ...] = (
    "under_25k",
    "25k_to_50k",
    "50k_to_75k",
    "75k_to_100k",
    "100k_to_200k",
    "over_200k",
)

RATIO_FEATURES: tuple[str, ...] = tuple(f"ratio_{s}" for s in BRACKET_SUFFIXES)
MARRIAGE_FEATURES: tuple[str, ...] = tuple(f"marriage_ratio_{s}" for s in BRACKET_SUFFIXES)
POPULATION = "total_individuals"

# The twelve features k-means clusters on.
CLUSTER_FEATURES: tuple[str, ...] = RATIO_FEATURES + MARRIAGE_FEATURES
# The thirteen features similarity is measured on: the twelve plus raw population.
PROFILE_FEATURES: tuple[str, ...] = CLUSTER_FEATURES + (POPULATION,)

# Placeholder postal codes that never identify a place.
SENTINEL_ZIPS: tuple[str, ...] = ("00000", "99999")

# The five default category groups.
DEFAULT_GROUPS: tuple[tuple[str, ...], ...] = (
    ("Restaurants", "Food"),
    ("Shopping",),
    ("Health & Medical",),
    ("Beauty & Spas",),
    ("Bars", "Nightlife"),
)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the three opportunity components; they should sum to 1."""

    similarity: float = 0.60
    inverse_density: float = 0.25
    population: float = 0.15


@dataclass(frozen=True)
class ModelParams:
    """Everything that tunes a scoring and clustering run."""

    anchor_quantile: float = 0.95
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    n_clusters: int = 5
    cluster_features: tuple[str, ...] = CLUSTER_FEATURES
    seed: int = 42
    n_init: int = 10
    # Zero vectors: a norm below this counts as zero in cosine similarity.
    norm_epsilon: float = 1e-12
    # Relative rank error of the approximate anchor threshold.
    approx_rank_error: float = 0.001
