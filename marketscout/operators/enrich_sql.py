"""Reference SQL (DuckDB dialect) for the join of listings to demographics and its checks."""

from marketscout.operators.income_sql import FEATURES_CTE
from marketscout.operators.listings_sql import CLEAN_CTE, norm_state, pad
from marketscout.params import PROFILE_FEATURES

_F = ", ".join(f"f.{c}" for c in PROFILE_FEATURES)
_P = ", ".join(PROFILE_FEATURES)

JOINED_CTE = f"""
{CLEAN_CTE},
{FEATURES_CTE.strip()},
joined AS (
  SELECT c.business_id, c.name, c.city, c.state, c.stars, c.review_count, c.categories, c.postal_code, {_F}
  FROM clean c JOIN features f ON c.postal_code = f.postal_code AND c.state = f.state
),
profiles AS (SELECT DISTINCT city, state, postal_code, {_P} FROM joined)
"""

ENRICH_BUSINESSES_SQL = f"""
WITH {JOINED_CTE}
SELECT * FROM joined
"""

ZIP_PROFILES_SQL = f"""
WITH {JOINED_CTE}
SELECT * FROM profiles
"""

LISTING_SUCCESS_SQL = f"""
WITH {JOINED_CTE}
SELECT business_id, postal_code, state, stars * ln(1 + review_count) AS success FROM joined
"""

NULL_KEY_VIOLATIONS_SQL = f"""
WITH {JOINED_CTE}
SELECT 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS nulls FROM joined
UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM joined
UNION ALL SELECT 'review_count', count(*) FILTER (WHERE review_count IS NULL) FROM joined
"""

UNMATCHED_LISTINGS_SQL = f"""
WITH {CLEAN_CTE},
{FEATURES_CTE.strip()}
SELECT c.business_id, c.name, c.postal_code, c.state,
       CASE WHEN c.postal_code IN (SELECT postal_code FROM features) THEN 'state_mismatch'
            ELSE 'no_postal_code' END AS reason
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.postal_code = c.postal_code AND f.state = c.state)
"""

LISTING_QUALITY_REPORT_SQL = f"""
WITH {FEATURES_CTE.strip()},
reasons AS (
  SELECT CASE
    WHEN l.postal_code IS NULL THEN 'null_postal_code'
    WHEN {pad('l.postal_code')} IN ('00000', '99999') THEN 'sentinel_postal_code'
    WHEN NOT regexp_full_match({pad('l.postal_code')}, '[0-9]+') THEN 'non_numeric_postal_code'
    WHEN NOT EXISTS (SELECT 1 FROM features f WHERE f.postal_code = {pad('l.postal_code')}
                     AND f.state = {norm_state('l.state')}) THEN 'no_income_match'
    ELSE 'kept' END AS reason
  FROM listings l
)
SELECT reason, count(*) AS records, count(*) / (SELECT count(*) FROM listings) AS share
FROM reasons GROUP BY reason
"""

ZIP_STATE_CONFLICTS_SQL = f"""
WITH {CLEAN_CTE},
{FEATURES_CTE.strip()},
conflicts AS (
  SELECT postal_code, list_sort(list(DISTINCT state)) AS states FROM features
  GROUP BY postal_code HAVING count(DISTINCT state) >= 2
)
SELECT k.postal_code, k.states,
       CAST((SELECT count(*) FROM clean c WHERE c.postal_code = k.postal_code) AS BIGINT) AS listings
FROM conflicts k
"""
