"""Census-attached coverage: every census block with its service counts.

The block statistics are aggregated by ``(state_fips, block_geoid)`` first and
then left-joined from the census side, so every census block appears, blocks
without offers take defaults, and offers in blocks the census of their state
lacks fall away.  Outlines are not read here; they join in only where a layer
is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockrate.functions.service import DEFAULT_POLICY, ServicePolicy
from blockrate.functions.sql import CENSUS_BLOCK_VALUES_CTE, OFFER_ROWS_CTE, OFFERS_CTE
from blockrate.operators.statistics import BLOCK_KEY, block_totals
from blockrate.sources.availability import by_block, load_offers
from blockrate.sources.census import read_census_blocks

_COUNTS = ("rated_bsls", "score0", "residential_bsls", "total_served", "total_underserved")


def census_keys(census: DataFrame) -> DataFrame:
    """Census block key columns and housing units."""
    return census.select(
        F.col("STATEFP20").alias("state_fips"),
        F.col("GEOID20").alias("block_geoid"),
        F.col("COUNTYFP20").alias("county_fips"),
        F.col("TRACTCE20").alias("tract_code"),
        F.col("HOUSING20").alias("housing20"),
    )


def unserved_from_housing(housing, served, underserved):
    """Housing units not served or underserved, never below zero."""
    return F.greatest(housing - served - underserved, F.lit(0)).cast("bigint")


def block_values(
    offer_rows: DataFrame, census: DataFrame, policy: ServicePolicy = DEFAULT_POLICY
) -> DataFrame:
    """One row per census block with default-mode counts.

    ``has_offers`` is true when any offer of any technology names the block.
    ``total_unserved`` is housing units minus served and underserved, clamped
    at zero.
    """
    stats = block_totals(offer_rows, policy)
    joined = census_keys(census).join(stats, list(BLOCK_KEY), "left")
    out = joined.withColumn("has_offers", F.col("offer_locations").isNotNull())
    for c in _COUNTS + ("offer_locations",):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.withColumn(
        "total_unserved",
        unserved_from_housing(F.col("housing20"), F.col("total_served"),
                              F.col("total_underserved")),
    )


def load_block_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return block_values(load_offers(spark, base_dir), read_census_blocks(spark, base_dir))


def block_service_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served, underserved and unserved counts for every census block."""
    v = load_block_values(spark, base_dir)
    return v.select(
        *BLOCK_KEY, "housing20", "rated_bsls", "score0", "residential_bsls",
        "total_served", "total_underserved", "total_unserved",
    )


def housing_unserved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unserved housing units per census block and whether clamping applied."""
    v = load_block_values(spark, base_dir)
    return v.select(
        *BLOCK_KEY, "housing20", "total_served", "total_underserved", "total_unserved",
        ((F.col("housing20") - F.col("total_served") - F.col("total_underserved")) < 0)
        .alias("clamped"),
    )


def clamped_unserved_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census blocks with more served + underserved locations than housing units."""
    v = load_block_values(spark, base_dir)
    rated = F.col("total_served") + F.col("total_underserved")
    return v.where(rated > F.col("housing20")).select(
        *BLOCK_KEY, "housing20", "total_served", "total_underserved",
        (rated - F.col("housing20")).alias("excess"),
    )


def empty_block_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default coverage values of census blocks that no offer names."""
    offer_blocks = load_offers(spark, base_dir).select(*BLOCK_KEY).distinct()
    empty = census_keys(read_census_blocks(spark, base_dir)).join(
        offer_blocks, list(BLOCK_KEY), "left_anti"
    )
    return empty.select(
        *BLOCK_KEY,
        F.lit(0).alias("technologies"),
        F.lit(0).cast("bigint").alias("total_served"),
        F.lit(0).cast("bigint").alias("total_underserved"),
        F.lit(True).alias("id_lists_empty"),
        F.col("housing20").alias("total_bsls"),
        F.greatest(F.col("housing20"), F.lit(0)).cast("bigint").alias("total_unserved"),
    )


def offer_summary(offer_rows: DataFrame) -> DataFrame:
    """Per block with offers: distinct locations, technology codes and brands.

    The few codes and brands of a block are kept as sets, so that only locations
    need a distinct count and no offer is copied for it.
    """
    return offer_rows.groupBy(*BLOCK_KEY).agg(
        F.countDistinct("location_id").cast("bigint").alias("offer_locations"),
        F.size(F.collect_set("technology")).alias("technologies"),
        F.size(F.collect_set("brand_name")).cast("bigint").alias("brands"),
    )


def census_coverage_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every census block with the summary of the offers filed in it."""
    summary = offer_summary(load_offers(spark, base_dir))
    joined = census_keys(read_census_blocks(spark, base_dir)).join(
        summary, list(BLOCK_KEY), "left")
    return joined.select(
        *BLOCK_KEY, "housing20",
        F.coalesce("offer_locations", F.lit(0)).cast("bigint").alias("offer_locations"),
        F.coalesce("technologies", F.lit(0)).cast("int").alias("technologies"),
        F.coalesce("brands", F.lit(0)).cast("bigint").alias("brands"),
    )


def offers_outside_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filed blocks the census of their state lacks, as dropped by the census join."""
    return blocks_outside_census(load_offers(spark, base_dir), read_census_blocks(spark, base_dir))


def blocks_outside_census(rows: DataFrame, census_blocks: DataFrame) -> DataFrame:
    """Blocks of the offers ``rows`` that the census of their state lacks."""
    census = census_keys(census_blocks).select(*BLOCK_KEY)
    blocks = by_block(rows).groupBy(*BLOCK_KEY, "location_id").count().groupBy(*BLOCK_KEY).agg(
        F.sum("count").cast("bigint").alias("offer_rows"),
        F.count("location_id").cast("bigint").alias("locations"),
    )
    return blocks.join(census, list(BLOCK_KEY), "left_anti").withColumn("other_state", ~F.col("block_geoid").startswith(F.col("state_fips")))


def top_unserved(values: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks per state with the most unserved housing units.

    ``row_number() <= k`` is planned as a window group limit: each task keeps
    its own top ``k`` per state before the exchange, so a large state never
    moves whole through one task.
    """
    w = Window.partitionBy("state_fips").orderBy(
        F.col("total_unserved").desc(), F.col("block_geoid").asc())
    return (
        values.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state_fips", F.col("rank").cast("int"), "block_geoid",
                "total_unserved", "housing20")
    )


def top_unserved_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the ten census blocks with the most unserved housing units."""
    return top_unserved(load_block_values(spark, base_dir), 10)


def _sums():
    return [
        F.count("*").cast("bigint").alias("blocks"),
        F.sum("housing20").cast("bigint").alias("housing_units"),
        F.sum("total_served").cast("bigint").alias("total_served"),
        F.sum("total_underserved").cast("bigint").alias("total_underserved"),
        F.sum("total_unserved").cast("bigint").alias("total_unserved"),
    ]


def state_service_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state totals of the block coverage layer."""
    v = load_block_values(spark, base_dir)
    return v.groupBy("state_fips").agg(
        *_sums(), F.count_if(~F.col("has_offers")).cast("bigint").alias("blocks_without_offers"))


def county_service_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block coverage summed to counties."""
    v = load_block_values(spark, base_dir).withColumn(
        "county_fips", F.substring("block_geoid", 3, 3))
    return v.groupBy("state_fips", "county_fips").agg(*_sums())


def service_rollup_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block coverage rolled up to tract, county, state and nation in one pass.

    ``rollup`` expands each block row once per level and aggregates all levels
    in a single shuffle.
    """
    v = load_block_values(spark, base_dir)
    g = v.rollup("state_fips", "county_fips", "tract_code").agg(
        *_sums(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "tract").when(F.col("_gid") == 1, "county")
             .when(F.col("_gid") == 3, "state").otherwise("nation"))
    return g.select(
        level.alias("level"), "state_fips", "county_fips", "tract_code",
        "blocks", "housing_units", "total_served", "total_underserved", "total_unserved",
    )


def tract_unserved_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, census tracts ranked by unserved housing units, with the
    unserved share of their housing units, for funding at tract level.

    Tracts are aggregated first; the ranking window then sees one row per
    tract, a group bounded by the state's census geography.
    """
    v = load_block_values(spark, base_dir)
    tracts = v.groupBy("state_fips", "county_fips", "tract_code").agg(*_sums())
    w = Window.partitionBy("state_fips").orderBy(
        F.col("total_unserved").desc(), F.col("county_fips"), F.col("tract_code"))
    return tracts.select(
        "state_fips", "county_fips", "tract_code", "blocks", "housing_units", "total_served",
        "total_underserved", "total_unserved",
        F.when(F.col("housing_units") > 0, F.col("total_unserved") / F.col("housing_units"))
        .alias("unserved_share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


BLOCK_SERVICE_STATISTICS_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT state_fips, block_geoid, housing20, rated_bsls, score0, residential_bsls,
       total_served, total_underserved, total_unserved
FROM block_values"""

HOUSING_UNSERVED_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT state_fips, block_geoid, housing20, total_served, total_underserved, total_unserved,
       housing20 - total_served - total_underserved < 0 AS clamped
FROM block_values"""

CLAMPED_UNSERVED_BLOCKS_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT state_fips, block_geoid, housing20, total_served, total_underserved,
       total_served + total_underserved - housing20 AS excess
FROM block_values WHERE total_served + total_underserved > housing20"""

EMPTY_BLOCK_DEFAULTS_SQL = OFFER_ROWS_CTE + """
SELECT STATEFP20 AS state_fips, GEOID20 AS block_geoid, 0 AS technologies,
       CAST(0 AS BIGINT) AS total_served, CAST(0 AS BIGINT) AS total_underserved,
       true AS id_lists_empty, HOUSING20 AS total_bsls,
       greatest(HOUSING20, 0) AS total_unserved
FROM census_blocks c
WHERE NOT EXISTS (SELECT 1 FROM offer_rows o
                  WHERE o.state_fips = c.STATEFP20 AND o.block_geoid = c.GEOID20)"""

CENSUS_COVERAGE_JOIN_SQL = OFFERS_CTE + """,
s AS (
  SELECT state_fips, block_geoid, count(DISTINCT location_id) AS offer_locations,
         count(DISTINCT technology) AS technologies, count(DISTINCT brand_name) AS brands
  FROM offers GROUP BY ALL
)
SELECT c.STATEFP20 AS state_fips, c.GEOID20 AS block_geoid, c.HOUSING20 AS housing20,
       coalesce(offer_locations, 0) AS offer_locations,
       CAST(coalesce(technologies, 0) AS INTEGER) AS technologies,
       coalesce(brands, 0) AS brands
FROM census_blocks c
LEFT JOIN s ON s.state_fips = c.STATEFP20 AND s.block_geoid = c.GEOID20"""

OFFERS_OUTSIDE_CENSUS_SQL = OFFER_ROWS_CTE + """
SELECT state_fips, block_geoid, count(*) AS offer_rows,
       count(DISTINCT location_id) AS locations,
       NOT starts_with(block_geoid, state_fips) AS other_state
FROM offer_rows o
WHERE NOT EXISTS (SELECT 1 FROM census_blocks c
                  WHERE c.STATEFP20 = o.state_fips AND c.GEOID20 = o.block_geoid)
GROUP BY state_fips, block_geoid"""

TOP_UNSERVED_BLOCKS_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT state_fips, CAST(rank AS INTEGER) AS rank, block_geoid, total_unserved, housing20
FROM (SELECT *, row_number() OVER (PARTITION BY state_fips
                                   ORDER BY total_unserved DESC, block_geoid) AS rank
      FROM block_values)
WHERE rank <= 10"""

STATE_SERVICE_SUMMARY_SQL = CENSUS_BLOCK_VALUES_CTE + """,
offer_blocks AS (SELECT DISTINCT state_fips, block_geoid FROM offer_rows)
SELECT v.state_fips, count(*) AS blocks, sum(housing20) AS housing_units,
       sum(total_served) AS total_served, sum(total_underserved) AS total_underserved,
       sum(total_unserved) AS total_unserved,
       count(*) FILTER (WHERE o.block_geoid IS NULL) AS blocks_without_offers
FROM block_values v
LEFT JOIN offer_blocks o ON o.state_fips = v.state_fips AND o.block_geoid = v.block_geoid
GROUP BY v.state_fips"""

COUNTY_SERVICE_ROLLUP_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT state_fips, substr(block_geoid, 3, 3) AS county_fips, count(*) AS blocks,
       sum(housing20) AS housing_units, sum(total_served) AS total_served,
       sum(total_underserved) AS total_underserved, sum(total_unserved) AS total_unserved
FROM block_values GROUP BY ALL"""

SERVICE_ROLLUP_HIERARCHY_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT CASE grouping(state_fips, county_fips, tract_code)
         WHEN 0 THEN 'tract' WHEN 1 THEN 'county' WHEN 3 THEN 'state'
         ELSE 'nation' END AS level,
       state_fips, county_fips, tract_code, count(*) AS blocks,
       sum(housing20) AS housing_units, sum(total_served) AS total_served,
       sum(total_underserved) AS total_underserved, sum(total_unserved) AS total_unserved
FROM block_values
GROUP BY ROLLUP (state_fips, county_fips, tract_code)"""

TRACT_UNSERVED_RANKING_SQL = CENSUS_BLOCK_VALUES_CTE + """,
tracts AS (
  SELECT state_fips, county_fips, tract_code, count(*) AS blocks,
         sum(housing20) AS housing_units, sum(total_served) AS total_served,
         sum(total_underserved) AS total_underserved, sum(total_unserved) AS total_unserved
  FROM block_values GROUP BY ALL
)
SELECT *, CASE WHEN housing_units > 0 THEN total_unserved / housing_units END AS unserved_share,
       CAST(row_number() OVER (PARTITION BY state_fips
                               ORDER BY total_unserved DESC, county_fips, tract_code) AS INTEGER) AS rank
FROM tracts"""
