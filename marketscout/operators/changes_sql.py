"""Reference SQL (DuckDB dialect) for merging the listing change feed."""

LISTING_UPSERTS_SQL = """
WITH snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY extracted_at DESC, seq DESC) AS rn
    FROM listings) WHERE rn = 1
),
chg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM listing_changes)) WHERE rn = 1
),
merged AS (
  SELECT coalesce(s.business_id, c.business_id) AS business_id, s.business_id AS s_id, c.business_id AS c_id,
         c.business_id IS NOT NULL AND (s.business_id IS NULL OR c.changed_at > s.extracted_at) AS applies,
         c.op, s.name AS s_name, c.name AS c_name, s.city AS s_city, c.city AS c_city,
         s.state AS s_state, c.state AS c_state, s.postal_code AS s_pc, c.postal_code AS c_pc,
         s.stars AS s_stars, c.stars AS c_stars, s.review_count AS s_rc, c.review_count AS c_rc,
         s.is_open AS s_open, c.is_open AS c_open, s.categories AS s_cat, c.categories AS c_cat,
         s.extracted_at, c.changed_at
  FROM snap s FULL OUTER JOIN chg c ON s.business_id = c.business_id
)
SELECT business_id,
       CASE WHEN applies THEN c_name ELSE s_name END AS name,
       CASE WHEN applies THEN c_city ELSE s_city END AS city,
       CASE WHEN applies THEN c_state ELSE s_state END AS state,
       CASE WHEN applies THEN c_pc ELSE s_pc END AS postal_code,
       CASE WHEN applies THEN c_stars ELSE s_stars END AS stars,
       CASE WHEN applies THEN c_rc ELSE s_rc END AS review_count,
       CASE WHEN applies THEN c_open ELSE s_open END AS is_open,
       CASE WHEN applies THEN c_cat ELSE s_cat END AS categories,
       CASE WHEN applies THEN changed_at ELSE extracted_at END AS updated_at
FROM merged
WHERE NOT (applies AND op = 'delete') AND (applies OR s_id IS NOT NULL)
"""

LATE_CHANGES_SQL = """
SELECT DISTINCT change_id, business_id, op, changed_at, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM listing_changes
WHERE epoch_us(arrived_at) - epoch_us(changed_at) > 86400000000
"""

DAILY_CHANGES_SQL = """
SELECT CAST(to_timestamp(floor(epoch_us(changed_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       op, count(DISTINCT change_id) AS changes, count(DISTINCT business_id) AS businesses
FROM listing_changes GROUP BY ALL
"""
