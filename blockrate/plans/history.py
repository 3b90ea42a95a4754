"""History of every location's service level over successive releases.

The history holds runs: a location of a block, its level, and the first and last release
that gave it this level without a break.  Loading a release writes one folder with the runs
that it ends and those that it leaves open, and then lists the folder in a small file.
Folders never change, so a load that stops midway leaves the history as it was, and loading
the newest release again starts from the state before it.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.service import DEFAULT_POLICY, ServicePolicy
from blockrate.operators.coverage import census_keys
from blockrate.operators.ranking import rated_offers
from blockrate.operators.releases import block_tiers
from blockrate.operators.statistics import BLOCK_KEY
from blockrate.session import work_dir
from blockrate.sources.availability import load_offers
from blockrate.sources.census import read_census_blocks
from blockrate.sources.published import read_published
from blockrate.sources.tables import read_table
from blockrate.storage import qualified, read_text, write_text

LOCATION = ["block_geoid", "location_id"]
RUN_SCHEMA = "block_geoid string, location_id string, from_release int, to_release int, level int"
LOADS_FILE = "loads.json"


def published_levels(lines: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Level of each location that a published layer lists under a rated technology."""
    tiers = block_tiers(lines, policy).select("block_geoid", F.inline("tiers"))
    return tiers.select("block_geoid", "level", F.explode("ids").alias("location_id")).groupBy(
        *LOCATION).agg(F.max("level").cast("int").alias("level"))


def filed_levels(offer_rows: DataFrame, census: DataFrame,
                 policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Level of each location with a rated offer in a block of its state's census."""
    levels = rated_offers(offer_rows, policy).groupBy(*BLOCK_KEY, "location_id").agg(
        F.max("score").cast("int").alias("level"))
    return levels.join(census_keys(census).select(*BLOCK_KEY), list(BLOCK_KEY), "left_semi").select(
        *LOCATION, "level")


def _loads(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(release, folder) of each load, oldest first."""
    return [tuple(x) for x in json.loads(read_text(posixpath.join(qualified(spark, path), LOADS_FILE)) or "[]")]


def _runs(spark: SparkSession, path: str, loads: list[tuple[int, str]]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], RUN_SCHEMA + ", open boolean")
    return spark.read.schema(RUN_SCHEMA + ", open boolean").option("basePath", path).parquet(
        *(posixpath.join(path, folder) for _, folder in loads)).drop("release", "load")


def load_release(spark: SparkSession, path: str, release: int, levels: DataFrame) -> DataFrame:
    """Load a release into the history at ``path`` and return the history.

    ``levels`` has block_geoid, location_id and level, each location of a block once.  Only
    runs that reach the release before are read.  The newest release may be loaded again and
    is then replaced; an earlier one is an error.
    """
    loads = _loads(spark, path)
    if loads and release < loads[-1][0]:
        raise ValueError(f"release {release} is older than release {loads[-1][0]} of the history")
    before = [x for x in loads if x[0] < release]
    latest = _runs(spark, path, before[-1:]).where("open").drop("open")
    both = latest.join(levels.select(*LOCATION, F.col("level").alias("now")), LOCATION, "full")
    same = F.col("level").eqNullSafe(F.col("now"))
    ended = F.struct("from_release", "to_release", "level", F.lit(False).alias("open"))
    reaching = F.struct(
        F.when(same, F.col("from_release")).otherwise(release).alias("from_release"),
        F.lit(release).alias("to_release"), F.col("now").alias("level"), F.lit(True).alias("open"))
    runs = both.select(*LOCATION, F.inline(F.array_compact(F.array(
        F.when(F.col("level").isNotNull() & ~same, ended), F.when(F.col("now").isNotNull(), reaching)))))
    folder = f"release={release}/load={uuid.uuid4().hex}"
    runs.write.partitionBy("open").parquet(posixpath.join(path, folder))
    write_text(posixpath.join(qualified(spark, path), LOADS_FILE), json.dumps([*before, (release, folder)]))
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All runs: those that ended, and those that reach the newest release."""
    loads = _loads(spark, path)
    ended = _runs(spark, path, loads).where("not open")
    return ended.union(_runs(spark, path, loads[-1:]).where("open")).drop("open")


def levels_at(history: DataFrame, release: int) -> DataFrame:
    """The level of every location as the given release had it."""
    return history.where(F.lit(release).between(F.col("from_release"), F.col("to_release"))).select(
        *LOCATION, "level")


def location_service_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Since when each location has its service level: two published layers, then the filings."""
    path = path or posixpath.join(work_dir(spark), "history", uuid.uuid4().hex)
    releases = (published_levels(read_published(spark, base_dir)),
                published_levels(read_table(spark, base_dir, "later_features")),
                filed_levels(load_offers(spark, base_dir), read_census_blocks(spark, base_dir)))
    for release, levels in enumerate(releases, 1):
        load_release(spark, path, release, levels)
    return read_history(spark, path)
