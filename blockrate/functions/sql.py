"""Shared DuckDB SQL fragments that state the offer rules declaratively.

The query modules combine these into reference SQL constants that tests run
on DuckDB over the same Parquet tables and compare with the Spark result.
"""

from __future__ import annotations

from blockrate.functions.constants import AVAILABILITY_FILE_REGEX

# Correctly named filing rows with state and padded block id (repeats kept).
OFFER_ROWS_CTE = f"""WITH offer_rows AS (
  SELECT regexp_extract(source_file, '{AVAILABILITY_FILE_REGEX}', 1) AS state_fips,
         CASE WHEN length(block_geoid) >= 15 THEN block_geoid
              ELSE lpad(block_geoid, 15, '0') END AS block_geoid,
         frn, provider_id, brand_name, location_id, technology,
         max_advertised_download_speed AS download,
         max_advertised_upload_speed AS upload,
         low_latency, business_residential_code AS class, state_usps, h3_res8_id,
         source_file
  FROM availability
  WHERE regexp_matches(source_file, '{AVAILABILITY_FILE_REGEX}')
)"""

# Distinct offers: repeated lines and csv/zip copies once.
OFFERS_CTE = OFFER_ROWS_CTE + """,
offers AS (
  SELECT DISTINCT state_fips, block_geoid, frn, provider_id, brand_name, location_id,
         technology, download, upload, low_latency, class, state_usps, h3_res8_id
  FROM offer_rows
)"""

# Rated offers with their score and tie-break ranks.
RATED_CTE = OFFERS_CTE + """,
rated AS (
  SELECT *,
         CASE WHEN low_latency <> 0 AND download >= 100 AND upload >= 20 THEN 2
              WHEN low_latency <> 0 AND download >= 25 AND upload >= 3 THEN 1
              ELSE 0 END AS score,
         CASE technology WHEN 10 THEN 0 WHEN 40 THEN 1 WHEN 50 THEN 2
                         WHEN 71 THEN 3 WHEN 72 THEN 4 END AS tech_rank,
         CASE class WHEN 'R' THEN 0 WHEN 'B' THEN 1 WHEN 'X' THEN 2 END AS class_rank
  FROM offers
  WHERE technology IN (10, 40, 50, 71, 72)
)"""

# Best rated offer per location within its block.
BEST_CTE = RATED_CTE + """,
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY state_fips, block_geoid, location_id
        ORDER BY score DESC, download + upload DESC, tech_rank, brand_name,
                 class_rank, download DESC) AS rn
    FROM rated) WHERE rn = 1
)"""

# Block values over census blocks: served / underserved / unserved.
CENSUS_BLOCK_VALUES_CTE = BEST_CTE + """,
block_stats AS (
  SELECT state_fips, block_geoid,
         count(*) AS rated_bsls,
         count(*) FILTER (WHERE score = 0) AS score0,
         count(*) FILTER (WHERE score = 2) AS total_served,
         count(*) FILTER (WHERE score = 1) AS total_underserved,
         count(*) FILTER (WHERE class IN ('R', 'X')) AS residential_bsls
  FROM best GROUP BY state_fips, block_geoid
),
block_values AS (
  SELECT c.STATEFP20 AS state_fips, c.GEOID20 AS block_geoid,
         c.COUNTYFP20 AS county_fips, c.TRACTCE20 AS tract_code,
         c.HOUSING20 AS housing20,
         coalesce(s.rated_bsls, 0) AS rated_bsls,
         coalesce(s.score0, 0) AS score0,
         coalesce(s.residential_bsls, 0) AS residential_bsls,
         coalesce(s.total_served, 0) AS total_served,
         coalesce(s.total_underserved, 0) AS total_underserved,
         greatest(c.HOUSING20 - coalesce(s.total_served, 0)
                  - coalesce(s.total_underserved, 0), 0) AS total_unserved
  FROM census_blocks c
  LEFT JOIN block_stats s ON s.state_fips = c.STATEFP20 AND s.block_geoid = c.GEOID20
)"""
