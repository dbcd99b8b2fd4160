"""Reference SQL (DuckDB dialect) for the opportunity scoring jobs.

The chain mirrors the scoring definition: supply per category and postal
code, the exact anchor quantile, the anchors' mean profile, z-scores fitted
on all profiles, cosine similarity, per-category min-max and the weighted
score.  Cluster labels are arbitrary, so no constant here exposes them.
"""

from marketscout.operators.enrich_sql import JOINED_CTE
from marketscout.params import PROFILE_FEATURES

_FEATS = PROFILE_FEATURES
_STATS = ",\n    ".join(
    f"avg({f}) AS {f}__mean, stddev_pop({f}) AS {f}__std, min({f}) AS {f}__min, max({f}) AS {f}__max"
    for f in _FEATS
)


def _z(f: str, src: str) -> str:
    return f"CASE WHEN s.{f}__min = s.{f}__max THEN 0.0 ELSE ({src}.{f} - s.{f}__mean) / s.{f}__std END"


_ZP = ",\n    ".join(f"{_z(f, 'c')} AS z_{f}" for f in _FEATS)
_ZC = ",\n    ".join(f"{_z(f, 'a')} AS z_{f}" for f in _FEATS)
_DOT = " + ".join(f"p.z_{f} * q.z_{f}" for f in _FEATS)
_NP = " + ".join(f"p.z_{f} * p.z_{f}" for f in _FEATS)
_NQ = " + ".join(f"q.z_{f} * q.z_{f}" for f in _FEATS)
_AVG = ", ".join(f"avg({f}) AS {f}" for f in _FEATS)


def _norm(v: str, out: str) -> str:
    lo = f"min({v}) OVER (PARTITION BY category)"
    hi = f"max({v}) OVER (PARTITION BY category)"
    return f"CASE WHEN {lo} = {hi} THEN 0.0 ELSE ({v} - {lo}) / ({hi} - {lo}) END AS {out}"


SCORING_CTE = f"""
{JOINED_CTE},
groups AS (
  SELECT group_no, labels,
         replace(replace(lower(array_to_string(labels, '_')), ' & ', '_'), ' ', '_') AS category
  FROM category_groups
),
cat_listings AS (
  SELECT g.category, j.business_id, j.postal_code, j.state, j.stars, j.review_count
  FROM joined j JOIN groups g ON list_has_any(j.categories, g.labels)
),
supply AS (
  SELECT category, postal_code, count(*) AS current_supply,
         avg(stars * ln(1 + review_count)) AS avg_success
  FROM cat_listings GROUP BY category, postal_code
),
cat_profiles AS (
  SELECT g.category, p.*, CAST(coalesce(s.current_supply, 0) AS BIGINT) AS current_supply,
         coalesce(s.avg_success, 0.0) AS avg_success,
         CASE WHEN p.total_individuals > 0 THEN coalesce(s.current_supply, 0) / p.total_individuals
              ELSE 0.0 END AS current_density
  FROM profiles p
  CROSS JOIN (SELECT DISTINCT category FROM supply) g
  LEFT JOIN supply s ON s.category = g.category AND s.postal_code = p.postal_code
),
thresholds AS (
  SELECT category, count(*) AS supplied, quantile_cont(avg_success, 0.95) AS threshold
  FROM cat_profiles WHERE current_supply > 0 GROUP BY category
),
anchors AS (
  SELECT c.* FROM cat_profiles c JOIN thresholds t USING (category)
  WHERE c.current_supply > 0 AND c.avg_success >= t.threshold
),
centroids AS (SELECT category, count(*) AS anchors, {_AVG} FROM anchors GROUP BY category),
pstats AS (SELECT
    {_STATS}
  FROM profiles),
zp AS (SELECT c.*,
    {_ZP}
  FROM cat_profiles c, pstats s),
zc AS (SELECT a.category,
    {_ZC}
  FROM centroids a, pstats s),
sim AS (
  SELECT p.*, CASE WHEN sqrt({_NP}) < 1e-12 OR sqrt({_NQ}) < 1e-12 THEN 0.0
                   ELSE ({_DOT}) / (sqrt({_NP}) * sqrt({_NQ})) END AS similarity_score
  FROM zp p JOIN zc q USING (category)
),
logs AS (
  SELECT *, ln(1 + current_supply) AS log_supply, ln(1 + current_density) AS log_density,
         ln(1 + total_individuals) AS log_population
  FROM sim
),
mm AS (
  SELECT *,
    {_norm('similarity_score', 'similarity_norm')},
    {_norm('log_supply', 'supply_norm')},
    {_norm('log_density', 'density_norm')},
    {_norm('log_population', 'population_norm')}
  FROM logs
),
scores AS (
  SELECT *, 0.60 * similarity_norm + 0.25 * (1 - density_norm) + 0.15 * population_norm AS opportunity_score
  FROM mm
)
"""

CATEGORY_SLUGS_SQL = """
SELECT group_no, replace(replace(lower(array_to_string(labels, '_')), ' & ', '_'), ' ', '_') AS slug
FROM category_groups
"""

CATEGORY_LISTINGS_SQL = f"""
WITH {SCORING_CTE}
SELECT * FROM cat_listings
"""

ZIP_CATEGORY_SUPPLY_SQL = f"""
WITH {SCORING_CTE}
SELECT * FROM supply
"""

PROFILE_SUPPLY_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, total_individuals, current_supply, avg_success, current_density
FROM cat_profiles
"""

SUCCESS_THRESHOLDS_SQL = f"""
WITH {SCORING_CTE}
SELECT * FROM thresholds
"""

ANCHOR_ZIPS_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, avg_success FROM anchors
"""

ANCHOR_CENTROIDS_SQL = f"""
WITH {SCORING_CTE}
SELECT * FROM centroids
"""

STANDARDIZED_PROFILES_SQL = f"""
WITH {JOINED_CTE},
pstats AS (SELECT
    {_STATS}
  FROM profiles)
SELECT c.postal_code, c.state,
    {_ZP}
FROM profiles c, pstats s
"""

STANDARDIZED_CENTROIDS_SQL = f"""
WITH {SCORING_CTE}
SELECT * FROM zc
"""

ANCHOR_SIMILARITY_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, similarity_score FROM sim
"""

LOG_FEATURES_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, log_supply, log_density, log_population FROM logs
"""

MINMAX_COMPONENTS_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, similarity_norm, supply_norm, density_norm, population_norm FROM mm
"""

OPPORTUNITY_SCORES_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, opportunity_score FROM scores
"""

OPPORTUNITY_RANKS_SQL = f"""
WITH {SCORING_CTE}
SELECT category, postal_code, state, opportunity_score,
       CAST(row_number() OVER (PARTITION BY category
                               ORDER BY opportunity_score DESC, postal_code, state) AS INTEGER) AS rank
FROM scores
"""

UNDERSERVED_ZIPS_SQL = f"""
WITH {SCORING_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY opportunity_score DESC, postal_code, state) AS rnk,
         count(*) OVER (PARTITION BY category) AS profiles_in_category
  FROM scores
)
SELECT category, postal_code, city, state, CAST(rnk AS INTEGER) AS rank, opportunity_score, similarity_score,
       total_individuals
FROM ranked
WHERE current_supply = 0 AND rnk <= ceil(0.10 * profiles_in_category)
"""
