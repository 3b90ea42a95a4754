"""State-level footprints of technologies, brands and speed tiers.

All of these count distinct ``(block_geoid, location_id)`` pairs, which makes
them insensitive to repeated lines, so no separate de-duplication pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.service import (
    DEFAULT_POLICY,
    ServicePolicy,
    service_score,
    tech_qualifies,
)
from blockrate.functions.sql import BEST_CTE, OFFER_ROWS_CTE, RATED_CTE
from blockrate.operators.ranking import best_offers, rated_offers
from blockrate.sources.availability import by_block, distinct_offers, load_offers


def _locations():
    return F.countDistinct("block_geoid", "location_id").cast("bigint")


def brand_technology_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks, locations and fastest download per state, technology and brand."""
    key = ["state_fips", "technology", "brand_name"]
    blocks = by_block(load_offers(spark, base_dir)).groupBy(*key, "block_geoid").agg(
        _locations().alias("locations"), F.max("download").alias("max_download"))
    return blocks.groupBy(*key).agg(
        F.count("block_geoid").alias("blocks"),
        F.sum("locations").alias("locations"),
        F.max("max_download").alias("max_download"),
    )


def technology_reach(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    served_level = (
        F.col("low_latency_flag")
        & (F.col("download") >= policy.served_download)
        & (F.col("upload") >= policy.served_upload)
    )
    loc = F.concat_ws("\u0000", "block_geoid", "location_id")
    return offer_rows.groupBy("state_fips", "technology").agg(
        _locations().alias("locations"),
        F.countDistinct(F.when(served_level, loc)).cast("bigint").alias("served_level_locations"),
    )


def technology_reach_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations offered each technology per state, at all and at served level."""
    return technology_reach(load_offers(spark, base_dir))


def winning_technology_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations per state by the technology and score of their best offer."""
    best = best_offers(load_offers(spark, base_dir))
    return best.groupBy("state_fips", "technology", F.col("score").cast("int").alias("score")).agg(
        F.count("*").cast("bigint").alias("locations"))


def served_provider_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated locations per state by number of providers offering served level."""
    rated = rated_offers(load_offers(spark, base_dir))
    per_location = rated.groupBy("state_fips", "block_geoid", "location_id").agg(
        F.countDistinct(F.when(F.col("score") == 2, F.col("provider_id"))).alias("n"))
    return per_location.groupBy(
        "state_fips", F.least(F.col("n"), F.lit(3)).cast("int").alias("providers")
    ).agg(F.count("*").cast("bigint").alias("locations"))


def speed_tier_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct locations per state, technology and advertised speed tier."""
    o = load_offers(spark, base_dir)
    return o.groupBy(
        "state_fips", "technology", "download", "upload",
        F.col("low_latency_flag").alias("low_latency"),
    ).agg(_locations().alias("locations"))


def block_max_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fastest rated low-latency download and upload per block with offers."""
    o = load_offers(spark, base_dir)
    ok = F.coalesce(tech_qualifies("technology") & F.col("low_latency_flag"), F.lit(False))
    # One fixed-width key per offer: the greatest key has the top download and,
    # among offers at that download, the smallest technology code (< 128).
    key = F.col("download") * 128 + (127 - F.col("technology"))
    return o.groupBy("state_fips", "block_geoid").agg(
        F.max(F.when(ok, F.col("download"))).alias("max_download"),
        F.max(F.when(ok, F.col("upload"))).alias("max_upload"),
        F.max(F.when(ok, key)).alias("_top"),
    ).select(
        "state_fips", "block_geoid", "max_download", "max_upload",
        (127 - F.pmod(F.col("_top"), F.lit(128))).cast("bigint").alias("fastest_technology"),
    )


def approx_speed_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile download over distinct offers,
    per state and technology (Greenwald-Khanna sketch, accuracy 1/1000)."""
    offers = distinct_offers(load_offers(spark, base_dir))
    q = F.percentile_approx("download", [0.5, 0.9], 1000)
    return offers.groupBy("state_fips", "technology").agg(q.alias("_q")).select(
        "state_fips", "technology",
        F.col("_q")[0].cast("bigint").alias("p50_download"),
        F.col("_q")[1].cast("bigint").alias("p90_download"),
    )


def locations_in_several_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations that filings place in two or more blocks of one state."""
    pairs = load_offers(spark, base_dir).select("state_fips", "location_id", "block_geoid").distinct()
    return (
        pairs.groupBy("state_fips", "location_id")
        .agg(F.count("*").cast("bigint").alias("blocks"),
             F.sort_array(F.collect_list("block_geoid")).alias("block_list"))
        .where(F.col("blocks") >= 2)
    )


def unrated_only_served_locations(spark: SparkSession, base_dir: str,
                                  policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per state, locations without served-level rated service that an unrated
    technology (satellite, unlicensed wireless, other) offers at served level.

    ``rated_status`` says what rated service the location has: ``none``,
    ``underserved`` or ``unserved`` (best rated score 1 or 0).  Two hash
    aggregations (per location, then per state); no ranking is needed.
    """
    o = load_offers(spark, base_dir)
    rated = F.coalesce(tech_qualifies("technology", policy), F.lit(False))
    score = service_score("download", "upload", "low_latency_flag", policy)
    per_location = o.groupBy("state_fips", "block_geoid", "location_id").agg(
        F.max(F.when(rated, score)).alias("best_rated"),
        F.max(F.when(~rated & (score == 2), F.lit(1))).alias("unrated_served"),
    )
    status = (F.when(F.col("best_rated").isNull(), F.lit("none"))
              .when(F.col("best_rated") == 1, F.lit("underserved"))
              .otherwise(F.lit("unserved")))
    return (per_location
            .where((F.col("unrated_served") == 1) & F.coalesce(F.col("best_rated") < 2, F.lit(True)))
            .groupBy("state_fips", status.alias("rated_status"))
            .agg(F.count("*").cast("bigint").alias("locations")))


BRAND_TECHNOLOGY_FOOTPRINT_SQL = OFFER_ROWS_CTE + """
SELECT state_fips, technology, brand_name, count(DISTINCT block_geoid) AS blocks,
       count(DISTINCT (block_geoid, location_id)) AS locations, max(download) AS max_download
FROM offer_rows GROUP BY ALL"""

TECHNOLOGY_REACH_BY_STATE_SQL = OFFER_ROWS_CTE + """
SELECT state_fips, technology, count(DISTINCT (block_geoid, location_id)) AS locations,
       count(DISTINCT (block_geoid, location_id)) FILTER (
         WHERE download >= 100 AND upload >= 20 AND low_latency <> 0) AS served_level_locations
FROM offer_rows GROUP BY ALL"""

WINNING_TECHNOLOGY_MIX_SQL = BEST_CTE + """
SELECT state_fips, technology, CAST(score AS INTEGER) AS score, count(*) AS locations
FROM best GROUP BY ALL"""

SERVED_PROVIDER_COMPETITION_SQL = RATED_CTE + """
SELECT state_fips, CAST(least(n, 3) AS INTEGER) AS providers, count(*) AS locations
FROM (SELECT state_fips, block_geoid, location_id,
             count(DISTINCT provider_id) FILTER (WHERE score = 2) AS n
      FROM rated GROUP BY ALL)
GROUP BY ALL"""

SPEED_TIER_HISTOGRAM_SQL = OFFER_ROWS_CTE + """
SELECT state_fips, technology, download, upload, low_latency <> 0 AS low_latency,
       count(DISTINCT (block_geoid, location_id)) AS locations
FROM offer_rows GROUP BY ALL"""

BLOCK_MAX_SPEEDS_SQL = OFFER_ROWS_CTE + """,
m AS (
  SELECT state_fips, block_geoid,
         max(download) FILTER (WHERE technology IN (10, 40, 50, 71, 72) AND low_latency <> 0) AS max_download,
         max(upload) FILTER (WHERE technology IN (10, 40, 50, 71, 72) AND low_latency <> 0) AS max_upload
  FROM offer_rows GROUP BY ALL
)
SELECT m.state_fips, m.block_geoid, max_download, max_upload,
       (SELECT min(technology) FROM offer_rows o
        WHERE o.state_fips = m.state_fips AND o.block_geoid = m.block_geoid
          AND technology IN (10, 40, 50, 71, 72) AND low_latency <> 0
          AND download = m.max_download) AS fastest_technology
FROM m"""

LOCATIONS_IN_SEVERAL_BLOCKS_SQL = OFFER_ROWS_CTE + """
SELECT state_fips, location_id, count(DISTINCT block_geoid) AS blocks,
       list_sort(list(DISTINCT block_geoid)) AS block_list
FROM offer_rows GROUP BY ALL HAVING count(DISTINCT block_geoid) >= 2"""

UNRATED_ONLY_SERVED_LOCATIONS_SQL = OFFER_ROWS_CTE + """,
per_location AS (
  SELECT state_fips, block_geoid, location_id,
         max(CASE WHEN technology IN (10, 40, 50, 71, 72) THEN
               CASE WHEN low_latency <> 0 AND download >= 100 AND upload >= 20 THEN 2
                    WHEN low_latency <> 0 AND download >= 25 AND upload >= 3 THEN 1 ELSE 0 END
             END) AS best_rated,
         bool_or(technology NOT IN (10, 40, 50, 71, 72) AND low_latency <> 0
                 AND download >= 100 AND upload >= 20) AS unrated_served
  FROM offer_rows GROUP BY ALL
)
SELECT state_fips,
       CASE WHEN best_rated IS NULL THEN 'none' WHEN best_rated = 1 THEN 'underserved'
            ELSE 'unserved' END AS rated_status,
       count(*) AS locations
FROM per_location
WHERE unrated_served AND coalesce(best_rated < 2, true)
GROUP BY ALL"""
