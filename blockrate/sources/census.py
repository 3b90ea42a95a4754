"""Census blocks: 2020 tabulation blocks with attributes and outlines.

The staged table carries the block attributes, the outline as nested
``[lon, lat]`` rings and the path of the census file it came from.  The state
of a block is the directory ``USA_Census/<fips>_<abbr>_<Name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.constants import CENSUS_DIR_REGEX
from blockrate.sources.tables import read_table


def read_census_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged census block table."""
    return read_table(spark, base_dir, "census_blocks")


def with_census_state(blocks: DataFrame) -> DataFrame:
    """Add ``census_state_fips``, ``census_state_abbr`` and ``census_state_name``
    from the census directory of each block's source file."""
    path = F.col("source_file")
    return (
        blocks.withColumn("census_state_fips", F.regexp_extract(path, CENSUS_DIR_REGEX, 1))
        .withColumn("census_state_abbr", F.regexp_extract(path, CENSUS_DIR_REGEX, 2))
        .withColumn("census_state_name", F.regexp_extract(path, CENSUS_DIR_REGEX, 3))
    )


def block_projection(blocks: DataFrame) -> DataFrame:
    """Shape blocks for the coverage layer.

    ``block_geoid`` and ``feature_id`` copy ``GEOID20``, ``state_fips`` is
    ``STATEFP20``, ``NAME20`` is dropped and every other attribute, geometry
    included, passes through unchanged.
    """
    others = [c for c in blocks.columns if c not in ("GEOID20", "STATEFP20", "NAME20")]
    return blocks.select(
        F.col("GEOID20").alias("block_geoid"),
        F.col("GEOID20").alias("feature_id"),
        F.col("STATEFP20").alias("state_fips"),
        *others,
    )


def census_block_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census blocks shaped as coverage-layer rows (outline kept, not listed)."""
    p = block_projection(read_census_blocks(spark, base_dir))
    return p.drop("geometry")


def outline_counts(geometry: Column) -> list[Column]:
    """``polygons``, ``rings`` and ``points`` of an outline, 0 where there is none.

    Rings are outer ones and holes; points are all positions, each ring's closing repeat
    included.  Counting uses higher-order functions, so outlines never leave the JVM.
    """
    polys = geometry["polygons"]
    points = F.aggregate(F.flatten(polys), F.lit(0).cast("bigint"),
                         lambda n, ring: n + F.size(ring))
    return [F.coalesce(F.size(polys), F.lit(0)).cast("int").alias("polygons"),
            F.coalesce(F.size(F.flatten(polys)), F.lit(0)).cast("int").alias("rings"),
            F.coalesce(points, F.lit(0).cast("bigint")).alias("points")]


def outline_bounds(geometry: Column) -> list[Column]:
    """Least and greatest longitude and latitude of an outline, as four columns."""
    points = F.flatten(F.flatten(geometry["polygons"]))
    lons, lats = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
    return [F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
            F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat")]


def outline_shape(blocks: DataFrame) -> DataFrame:
    """Per block: state from the census directory and the outline's shape."""
    return with_census_state(blocks).select(
        F.col("census_state_fips").alias("state_fips"),
        F.col("GEOID20").alias("block_geoid"),
        F.col("HOUSING20").alias("housing20"),
        F.col("POP20").alias("pop20"),
        F.col("geometry.type").alias("geometry_type"),
        *outline_counts(F.col("geometry")),
    )


def census_block_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census blocks with their state and outline shape."""
    return outline_shape(read_census_blocks(spark, base_dir))


CENSUS_BLOCK_PROJECTION_SQL = """
SELECT GEOID20 AS block_geoid, GEOID20 AS feature_id, STATEFP20 AS state_fips,
       COUNTYFP20, TRACTCE20, BLOCKCE20, MTFCC20, UR20, ALAND20, AWATER20,
       INTPTLAT20, INTPTLON20, HOUSING20, POP20, source_file
FROM census_blocks"""

CENSUS_BLOCK_SCAN_SQL = """
SELECT regexp_extract(source_file, 'USA_Census/([0-9]{2})_', 1) AS state_fips,
       GEOID20 AS block_geoid, HOUSING20 AS housing20, POP20 AS pop20,
       geometry.type AS geometry_type,
       CAST(len(geometry.polygons) AS INTEGER) AS polygons,
       CAST(coalesce(list_sum([len(p) for p in geometry.polygons]), 0) AS INTEGER) AS rings,
       CAST(coalesce(list_sum([coalesce(list_sum([len(r) for r in p]), 0)
                               for p in geometry.polygons]), 0) AS BIGINT) AS points
FROM census_blocks"""
