"""The coverage layer as web map tiles, so that a map reads only the blocks in view.

Tiles are those of the usual web map grid.  A block lies in every tile that the box around
its outline touches.  The tile table is sorted by tile, so a reader of one tile skips all
other files and row groups.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.sql import CENSUS_BLOCK_VALUES_CTE
from blockrate.functions.wkb import outline_wkb
from blockrate.operators.coverage import block_values
from blockrate.operators.statistics import BLOCK_KEY
from blockrate.session import work_dir
from blockrate.sources.availability import load_offers
from blockrate.sources.census import outline_bounds, read_census_blocks
from blockrate.sources.tables import kept

ZOOMS = range(6, 13)
TILE = ["zoom", "x", "y"]
VALUES = ["housing20", "total_served", "total_underserved", "total_unserved"]


def tile_column(longitude: Column, zoom: Column) -> Column:
    return F.floor((longitude + 180) / 360 * F.pow(F.lit(2.0), zoom))


def tile_row(latitude: Column, zoom: Column) -> Column:
    """Rows count from the north."""
    north = F.asinh(F.tan(F.radians(latitude))) / math.pi
    return F.floor((1 - north) / 2 * F.pow(F.lit(2.0), zoom))


def on_tiles(blocks: DataFrame, zooms: Iterable[int] = ZOOMS) -> DataFrame:
    """``blocks`` once for each tile that their box touches; those without a box are on none."""
    zoom = F.col("zoom")
    placed = blocks.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    placed = placed.withColumn("x", F.explode(F.sequence(
        tile_column(F.col("min_lon"), zoom), tile_column(F.col("max_lon"), zoom))))
    placed = placed.withColumn("y", F.explode(F.sequence(
        tile_row(F.col("max_lat"), zoom), tile_row(F.col("min_lat"), zoom))))
    return placed.drop("min_lon", "min_lat", "max_lon", "max_lat")


def tiled_blocks(offer_rows: DataFrame, census: DataFrame) -> DataFrame:
    """Census blocks with their values, outline and the box around it."""
    shapes = census.select(
        F.col("STATEFP20").alias("state_fips"), F.col("GEOID20").alias("block_geoid"),
        *outline_bounds(F.col("geometry")), outline_wkb(F.col("geometry")).alias("outline"))
    return block_values(offer_rows, census).select(*BLOCK_KEY, *VALUES).join(shapes, list(BLOCK_KEY))


def write_tiles(blocks: DataFrame, path: str, zooms: Iterable[int] = ZOOMS) -> DataFrame:
    """Write the tile table to the new folder ``path`` and return it.

    Tiles with very many blocks are spread over several files.
    """
    tiles = on_tiles(blocks, zooms)
    order = [*TILE, "block_geoid"]
    tiles.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("zoom").parquet(path)
    return tiles.sparkSession.read.schema(tiles.schema).parquet(path)


def read_tile(spark: SparkSession, path: str, zoom: int, x: int, y: int) -> DataFrame:
    """The blocks of one tile."""
    return spark.read.parquet(path).where(
        (F.col("zoom") == zoom) & (F.col("x") == x) & (F.col("y") == y))


def tile_summary(tiles: DataFrame) -> DataFrame:
    """Blocks, housing units and service counts of each tile."""
    housing, *counts = VALUES
    return tiles.groupBy(*TILE).agg(
        F.count("*").alias("blocks"), F.sum(housing).alias("housing_units"),
        *(F.sum(c).alias(c) for c in counts))


def coverage_map_tiles(spark: SparkSession, base_dir: str, path: str | None = None,
                       zooms: Iterable[int] = ZOOMS) -> DataFrame:
    """Cut the current coverage into tiles and sum it up by tile."""
    folder = posixpath.join(work_dir(spark), "tiles", uuid.uuid4().hex)
    # Range partitioning reads its input twice, so the blocks are computed and written first.
    blocks = kept(tiled_blocks(load_offers(spark, base_dir), read_census_blocks(spark, base_dir)), folder)
    return tile_summary(write_tiles(blocks, path or posixpath.join(folder, "table"), zooms))


COVERAGE_MAP_TILES_SQL = CENSUS_BLOCK_VALUES_CTE + """,
outlines AS (
  SELECT STATEFP20 AS state_fips, GEOID20 AS block_geoid,
         flatten(flatten(geometry.polygons)) AS points
  FROM census_blocks
),
boxes AS (
  SELECT state_fips, block_geoid, zoom,
         (list_min([p[1] for p in points]) + 180) / 360 * 2 ** zoom AS west,
         (list_max([p[1] for p in points]) + 180) / 360 * 2 ** zoom AS east,
         (1 - asinh(tan(radians(list_max([p[2] for p in points])))) / pi()) / 2 * 2 ** zoom AS north,
         (1 - asinh(tan(radians(list_min([p[2] for p in points])))) / pi()) / 2 * 2 ** zoom AS south
  FROM outlines, range(6, 13) AS zooms(zoom)
),
columns AS (
  SELECT *, unnest(range(floor(west)::BIGINT, floor(east)::BIGINT + 1)) AS x FROM boxes
),
tiles AS (
  SELECT *, unnest(range(floor(north)::BIGINT, floor(south)::BIGINT + 1)) AS y FROM columns
)
SELECT zoom::INTEGER AS zoom, x, y, count(*) AS blocks, sum(housing20)::BIGINT AS housing_units,
       sum(total_served)::BIGINT AS total_served,
       sum(total_underserved)::BIGINT AS total_underserved,
       sum(total_unserved)::BIGINT AS total_unserved
FROM tiles JOIN block_values USING (state_fips, block_geoid)
GROUP BY ALL"""
