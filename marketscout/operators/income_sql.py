"""Reference SQL (DuckDB dialect) for the income feature jobs."""

from marketscout.params import BRACKET_SUFFIXES

_B = list(enumerate(BRACKET_SUFFIXES, start=1))

KEYED_INCOME_CTE = """
keyed AS (
  SELECT CASE WHEN length(CAST(zipcode AS VARCHAR)) >= 5 THEN CAST(zipcode AS VARCHAR)
              ELSE lpad(CAST(zipcode AS VARCHAR), 5, '0') END AS postal_code,
         state, agi_stub, n1, n2, mars2
  FROM income_rows
),
kept_income AS (
  SELECT *, CASE WHEN agi_stub IS NOT NULL AND n2 <> 0 THEN 2 * mars2 / n2 END AS r
  FROM keyed WHERE state IS NOT NULL AND postal_code NOT IN ('00000', '99999')
)
"""

_N1_AVGS = ",\n         ".join(f"avg(CASE WHEN agi_stub = {b} THEN n1 END) AS m{b}" for b, _ in _B)
_R_AVGS = ",\n         ".join(f"avg(CASE WHEN agi_stub = {b} THEN r END) AS r{b}" for b, _ in _B)
_TOTAL = " + ".join(f"coalesce(m{b}, 0)" for b, _ in _B)

INCOME_AGG_CTE = f"""
{KEYED_INCOME_CTE},
income_agg AS (
  SELECT postal_code, state,
         {_N1_AVGS},
         {_R_AVGS},
         coalesce(sum(n2), 0) AS total_individuals,
         count(agi_stub) AS bracket_rows, count(r) AS ratio_rows
  FROM kept_income GROUP BY postal_code, state
)
"""

_SHARES = ",\n       ".join(f"coalesce(m{b}, 0) / nullif({_TOTAL}, 0) AS ratio_{s}" for b, s in _B)
_MARRIAGE = ",\n       ".join(f"coalesce(r{b}, 0) AS marriage_ratio_{s}" for b, s in _B)
_N1 = ",\n       ".join(f"coalesce(m{b}, 0) AS n1_{s}" for b, s in _B)

FEATURES_CTE = f"""
{INCOME_AGG_CTE},
features AS (
  SELECT postal_code, state,
       {_SHARES},
       {_MARRIAGE},
       total_individuals
  FROM income_agg WHERE ratio_rows > 0
)
"""

MARRIAGE_RATIOS_SQL = """
SELECT zipcode, state, agi_stub, mars2, n2, 2 * mars2 / nullif(n2, 0) AS marriage_ratio FROM income_rows
"""

INCOME_BRACKET_PIVOT_SQL = f"""
WITH {INCOME_AGG_CTE}
SELECT postal_code, state,
       {_N1}
FROM income_agg WHERE bracket_rows > 0
"""

BRACKET_SHARES_SQL = f"""
WITH {INCOME_AGG_CTE}
SELECT postal_code, state,
       {_SHARES}
FROM income_agg WHERE bracket_rows > 0
"""

MARRIAGE_RATIO_PIVOT_SQL = f"""
WITH {INCOME_AGG_CTE}
SELECT postal_code, state,
       {_MARRIAGE}
FROM income_agg WHERE ratio_rows > 0
"""

ZIP_POPULATION_SQL = f"""
WITH {KEYED_INCOME_CTE}
SELECT postal_code, state, coalesce(sum(n2), 0) AS total_individuals
FROM kept_income GROUP BY postal_code, state
"""

INCOME_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
"""

INCOME_QUALITY_REPORT_SQL = """
WITH per_bracket AS (
  SELECT state, zipcode, agi_stub, count(*) AS n FROM income_rows GROUP BY ALL
),
per_code AS (
  SELECT state, zipcode,
         count(DISTINCT CASE WHEN agi_stub BETWEEN 1 AND 6 THEN agi_stub END) AS present,
         count(CASE WHEN agi_stub IS NOT NULL AND n >= 2 THEN 1 END) AS repeated
  FROM per_bracket GROUP BY ALL
),
code_stats AS (
  SELECT state,
         count(CASE WHEN zipcode NOT IN (0, 99999) THEN 1 END) AS codes,
         sum(CASE WHEN zipcode NOT IN (0, 99999) THEN 6 - present ELSE 0 END) AS missing_brackets,
         sum(repeated) AS repeated_brackets
  FROM per_code GROUP BY ALL
),
row_stats AS (
  SELECT state, count(*) AS rows,
         count(CASE WHEN zipcode IN (0, 99999) THEN 1 END) AS sentinel_rows,
         count(CASE WHEN agi_stub IS NULL THEN 1 END) AS null_bracket_rows,
         count(CASE WHEN n1 = 0 AND n2 = 0 AND mars2 = 0 THEN 1 END) AS zero_rows,
         count(CASE WHEN n2 = 0 THEN 1 END) AS undefined_ratio_rows
  FROM income_rows GROUP BY ALL
)
SELECT r.state, r.rows, r.sentinel_rows, r.null_bracket_rows, r.zero_rows, r.undefined_ratio_rows,
       CAST(c.codes AS BIGINT) AS codes, CAST(c.missing_brackets AS BIGINT) AS missing_brackets,
       CAST(c.repeated_brackets AS BIGINT) AS repeated_brackets
FROM row_stats r JOIN code_stats c ON r.state IS NOT DISTINCT FROM c.state
"""
