"""What a census block's surroundings offer: better networks nearby, and connected areas."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.service import DEFAULT_POLICY, ServicePolicy, tech_rank
from blockrate.functions.sql import RATED_CTE
from blockrate.operators.coverage import block_values, census_keys
from blockrate.operators.ranking import rated_offers
from blockrate.operators.statistics import BLOCK_KEY
from blockrate.session import work_dir
from blockrate.sources.availability import load_offers
from blockrate.sources.census import outline_bounds, read_census_blocks
from blockrate.sources.tables import kept

# Technologies that an upgrade replaces, and those that it brings.
OLD_TECHNOLOGIES = (10, 71)
FAST_TECHNOLOGIES = (40, 50)

# Blocks are neighbours if the gap between their boxes is at most this many degrees.
GAP_DEGREES = 0.001
GAP_DIGITS = 7
# Side of the smallest grid cells, in degrees; each further level doubles it.
CELL_DEGREES = 0.004


def best_block_offers(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """The best rated offer of each block, and whether it has a fast network.

    Order: highest score, download + upload, technology order, higher download.
    """
    rank = tech_rank("technology", policy)
    best = F.max(F.struct("score", (F.col("download") + F.col("upload")).alias("speed"),
                          (-rank).alias("rank"), "download", "upload", "technology")).alias("best")
    fast = F.max((F.col("score") == 2) & F.col("technology").isin(*FAST_TECHNOLOGIES)).alias("fast")
    return rated_offers(offer_rows, policy).groupBy(*BLOCK_KEY).agg(best, fast)


def technology_upgrade_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks held back by old technology while a fast network serves their tract."""
    tract = F.substring("block_geoid", 1, 11).alias("tract_geoid")
    blocks = census_keys(read_census_blocks(spark, base_dir)).join(
        best_block_offers(load_offers(spark, base_dir)), list(BLOCK_KEY)).select(
        *BLOCK_KEY, tract, "housing20", "best", "fast")
    fast = blocks.where("fast").groupBy("state_fips", "tract_geoid").agg(F.count("*").alias("fast_blocks"))
    neighbours = F.col("fast_blocks") - F.col("fast").cast("bigint")
    held_back = F.col("best.technology").isin(*OLD_TECHNOLOGIES) & (F.col("best.score") < 2)
    return blocks.where(held_back).join(fast, ["state_fips", "tract_geoid"]).where(neighbours > 0).select(
        *BLOCK_KEY, "tract_geoid", "housing20", "best.technology", "best.score", "best.download",
        "best.upload", neighbours.alias("served_neighbours"))


def _cells(size: Column, margin: float = 0.0) -> list[Column]:
    """Columns and rows of the grid cells that a box touches."""
    def span(low, high):
        return F.sequence(F.floor((F.col(low) - margin) / size), F.floor((F.col(high) + margin) / size))
    return [span("min_lon", "max_lon"), span("min_lat", "max_lat")]


def _on_grid(boxes: DataFrame, size: Column, margin: float = 0.0) -> DataFrame:
    columns, rows = _cells(size, margin)
    return boxes.withColumn("x", F.explode(columns)).withColumn("y", F.explode(rows))


def neighbouring_boxes(boxes: DataFrame) -> DataFrame:
    """Pairs (a, b) of boxes of one ``group`` whose gap is small enough, each pair once.

    ``boxes`` has group, id, min_lon, min_lat, max_lon and max_lat.  Each box lies on a grid
    whose cells are about as large as the box, so it touches few of them.  Smaller boxes look
    for it on that grid, so the size of the largest block does not matter.
    """
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(extent, F.lit(CELL_DEGREES)) / CELL_DEGREES)))
    boxes = boxes.withColumn("level", level.cast("int"))
    size = F.lit(CELL_DEGREES) * F.pow(F.lit(2.0), F.col("level"))
    large = _on_grid(boxes, size)
    # Some 17 levels reach around the globe; only those in use are searched.
    levels = F.broadcast(boxes.select("group", F.col("level").alias("searched")).distinct())
    small = boxes.join(levels, "group").where("searched >= level").withColumn("own", F.col("level")).withColumn(
        "level", F.col("searched")).drop("searched")
    small = _on_grid(small, size, 2 * GAP_DEGREES)
    key = ["group", "level", "x", "y"]
    box = ("id", "min_lon", "min_lat", "max_lon", "max_lat")
    pairs = large.select(*key, F.struct(*box).alias("a")).join(
        small.select(*key, "own", F.struct(*box).alias("b")), key)

    def near(axis):
        gap = F.greatest(F.col(f"a.min_{axis}") - F.col(f"b.max_{axis}"),
                         F.col(f"b.min_{axis}") - F.col(f"a.max_{axis}"), F.lit(0.0))
        return F.round(gap, GAP_DIGITS) <= GAP_DEGREES

    other = (F.col("own") < F.col("level")) | (F.col("a.id") < F.col("b.id"))
    return pairs.where(other & near("lon") & near("lat")).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def connected_areas(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, area)``: each node with the smallest id that chains of ``links`` (a, b) reach.

    All nodes of an area carry its least known id.  In each round an area joins the one with
    the smallest id next to it, and chains of joined areas are shortened by half, so that the
    number of rounds grows with the logarithm of an area's length.
    """
    folder = posixpath.join(work_dir(nodes.sparkSession), "areas", uuid.uuid4().hex)
    both = kept(links.union(links.select("b", "a")), folder)
    areas = kept(nodes.select("id", F.col("id").alias("area")), folder)
    while True:
        near = both.join(areas.toDF("b", "next"), "b").groupBy("a").agg(F.min("next").alias("next"))
        met = areas.join(near.withColumnRenamed("a", "id"), "id").groupBy("area").agg(
            F.min("next").alias("next")).where("next < area")
        met = kept(met, folder)
        if met.isEmpty():
            return areas
        further = met.toDF("next", "last")
        joined = met.join(further, "next", "left").select("area", F.coalesce("last", "next").alias("next"))
        areas = kept(areas.join(joined, "area", "left").select(
            "id", F.coalesce("next", "area").alias("area")), folder)


def project_areas(members: DataFrame) -> DataFrame:
    """``members`` (state_fips, block_geoid, total_unserved and box) with their areas."""
    boxes = members.select(F.col("state_fips").alias("group"), F.concat_ws(":", *BLOCK_KEY).alias("id"),
                           "min_lon", "min_lat", "max_lon", "max_lat")
    areas = connected_areas(boxes, neighbouring_boxes(boxes.dropna())).select("id", "area")
    placed = members.withColumn("id", F.concat_ws(":", *BLOCK_KEY)).join(areas, "id")
    sums = placed.groupBy("area").agg(F.count("*").alias("area_blocks"),
                                      F.sum("total_unserved").alias("area_unserved"))
    return placed.join(sums, "area").select(
        *BLOCK_KEY, "total_unserved", F.substring_index("area", ":", -1).alias("area_id"),
        "area_blocks", "area_unserved")


def unserved_project_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census blocks with unserved housing, joined with their neighbours into areas."""
    census = read_census_blocks(spark, base_dir)
    values = block_values(load_offers(spark, base_dir), census).where("total_unserved > 0").select(
        *BLOCK_KEY, "total_unserved")
    boxes = census.select(F.col("STATEFP20").alias("state_fips"), F.col("GEOID20").alias("block_geoid"),
                          *outline_bounds(F.col("geometry")))
    folder = posixpath.join(work_dir(spark), "areas", uuid.uuid4().hex)
    return project_areas(kept(values.join(boxes, list(BLOCK_KEY)), folder))


TECHNOLOGY_UPGRADE_BLOCKS_SQL = RATED_CTE + """,
in_census AS (
  SELECT r.*, c.HOUSING20 AS housing20, left(block_geoid, 11) AS tract_geoid
  FROM rated r JOIN census_blocks c ON c.STATEFP20 = r.state_fips AND c.GEOID20 = r.block_geoid
),
fast AS (
  SELECT DISTINCT state_fips, tract_geoid, block_geoid FROM in_census
  WHERE score = 2 AND technology IN (40, 50)
),
best AS (
  SELECT DISTINCT ON (state_fips, block_geoid) * FROM in_census
  ORDER BY state_fips, block_geoid, score DESC, download + upload DESC, tech_rank, download DESC
)
SELECT b.state_fips, b.block_geoid, b.tract_geoid, housing20, technology, score, download, upload,
       count(*) AS served_neighbours
FROM best b JOIN fast f ON f.state_fips = b.state_fips AND f.tract_geoid = b.tract_geoid
                       AND f.block_geoid <> b.block_geoid
WHERE technology IN (10, 71) AND score < 2
GROUP BY ALL"""
