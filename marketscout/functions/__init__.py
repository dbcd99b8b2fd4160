"""Column-level building blocks: pure Spark SQL expressions, no Python UDFs."""

from marketscout.functions.numeric import (
    marriage_ratio,
    safe_share,
    success_score,
    supply_density,
)
from marketscout.functions.text import (
    category_slug,
    normalize_city,
    normalize_state,
    pad_zip,
    split_categories,
    strip_ws,
)

__all__ = [
    "category_slug",
    "marriage_ratio",
    "normalize_city",
    "normalize_state",
    "pad_zip",
    "safe_share",
    "split_categories",
    "strip_ws",
    "success_score",
    "supply_density",
]
