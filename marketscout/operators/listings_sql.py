"""Reference SQL (DuckDB dialect) for the listing cleaning jobs.

Each constant is a standalone query over the tables registered as views under
their names (``listings``, ``income_rows``, ...), stating what the matching
job returns.  The test suite runs both and compares.
"""

# Surrounding white space removed.
STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
# Left-padded to five characters, never truncated.
PAD = "CASE WHEN length({0}) >= 5 THEN {0} ELSE lpad({0}, 5, '0') END"


def strip(x: str) -> str:
    return STRIP.format(x)


def pad(x: str) -> str:
    return PAD.format(x)


def norm_city(x: str) -> str:
    return f"regexp_replace({strip(f'upper({x})')}, '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')"


def norm_state(x: str) -> str:
    return strip(f"upper({x})")


def split_labels(x: str) -> str:
    return f"list_transform(string_split(coalesce({x}, ''), ','), lambda t: {strip('t')})"


VOTES_CTE = f"""
votes AS (
  SELECT {pad(strip('postal_code'))} AS postal_code, {norm_city('city')} AS city, seq
  FROM listings WHERE postal_code IS NOT NULL AND city IS NOT NULL
),
vote_counts AS (
  SELECT postal_code, city, count(*) AS votes, min(seq) AS first_seq
  FROM votes WHERE length(city) > 0 AND postal_code NOT IN ('00000', '99999')
  GROUP BY postal_code, city
),
ranked_votes AS (
  SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY votes DESC, first_seq) AS rn,
         max(votes) OVER (PARTITION BY postal_code) AS top_votes
  FROM vote_counts
),
consensus AS (SELECT postal_code, city AS city_consensus FROM ranked_votes WHERE rn = 1)
"""

KEPT_CTE = f"""
kept AS (
  SELECT *, {pad('postal_code')} AS padded FROM listings
  WHERE postal_code IS NOT NULL
    AND {pad('postal_code')} NOT IN ('00000', '99999')
    AND regexp_full_match({pad('postal_code')}, '[0-9]+')
)
"""

CLEAN_CTE = f"""
{VOTES_CTE},
{KEPT_CTE},
clean AS (
  SELECT k.business_id, k.name, c.city_consensus AS city, {norm_state('k.state')} AS state,
         CAST(k.stars AS DOUBLE) AS stars, CAST(k.review_count AS BIGINT) AS review_count,
         {split_labels('k.categories')} AS categories, k.padded AS postal_code, k.seq
  FROM kept k LEFT JOIN consensus c ON c.postal_code = k.padded
)
"""

PADDED_ZIPS_SQL = f"""
SELECT seq, postal_code AS raw_postal_code, {pad('postal_code')} AS postal_code FROM listings
"""

SENTINEL_FREE_LISTINGS_SQL = f"""
SELECT seq, business_id, {pad('postal_code')} AS postal_code FROM listings
WHERE postal_code IS NULL OR {pad('postal_code')} NOT IN ('00000', '99999')
"""

NUMERIC_ZIP_LISTINGS_SQL = f"""
SELECT seq, business_id, {pad('postal_code')} AS postal_code FROM listings
WHERE regexp_full_match({pad('postal_code')}, '[0-9]+')
"""

NORMALIZED_STATES_SQL = f"""
SELECT seq, state AS raw_state, {norm_state('state')} AS state FROM listings
"""

NORMALIZED_CITIES_SQL = f"""
SELECT seq, city AS raw_city, {norm_city('city')} AS city FROM listings
"""

SPLIT_CATEGORIES_SQL = f"""
SELECT seq, {split_labels('categories')} AS labels FROM listings
"""

CITY_VOTE_COUNTS_SQL = f"""
WITH {VOTES_CTE}
SELECT postal_code, city, votes, first_seq FROM vote_counts
"""

CITY_CONSENSUS_SQL = f"""
WITH {VOTES_CTE}
SELECT postal_code, city_consensus FROM consensus
"""

CONSENSUS_TIES_SQL = f"""
WITH {VOTES_CTE},
ties AS (
  SELECT postal_code, count(*) AS tied_cities, max(top_votes) AS top_votes
  FROM ranked_votes WHERE votes = top_votes GROUP BY postal_code HAVING count(*) >= 2
)
SELECT t.postal_code, c.city_consensus, CAST(t.tied_cities AS BIGINT) AS tied_cities,
       CAST(t.top_votes AS BIGINT) AS top_votes
FROM ties t JOIN consensus c USING (postal_code)
"""

LISTINGS_WITH_CONSENSUS_CITY_SQL = f"""
WITH {VOTES_CTE}
SELECT l.seq, {pad('l.postal_code')} AS postal_code, c.city_consensus AS city
FROM listings l LEFT JOIN consensus c ON c.postal_code = {pad('l.postal_code')}
WHERE l.postal_code IS NOT NULL
"""

CLEAN_BUSINESSES_SQL = f"""
WITH {CLEAN_CTE}
SELECT business_id, name, city, state, stars, review_count, categories, postal_code FROM clean
"""

CONSENSUS_CITY_CHANGES_SQL = f"""
WITH {VOTES_CTE},
{KEPT_CTE}
SELECT k.seq, k.business_id, k.padded AS postal_code, k.city, {norm_city('k.city')} AS norm_city,
       c.city_consensus AS consensus_city
FROM kept k LEFT JOIN consensus c ON c.postal_code = k.padded
WHERE {norm_city('k.city')} IS DISTINCT FROM c.city_consensus
"""

CATEGORY_LABEL_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
labelled AS (SELECT business_id, unnest(list_distinct(categories)) AS label FROM clean)
SELECT label, count(*) AS listings, count(DISTINCT business_id) AS businesses
FROM labelled GROUP BY label
"""

LATEST_LISTING_VERSIONS_SQL = """
SELECT seq, business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       review_count, is_open, attributes, categories, hours, extracted_at, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY extracted_at DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY business_id) AS versions
  FROM listings
) WHERE rn = 1
"""
