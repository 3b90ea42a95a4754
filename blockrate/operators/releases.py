"""Compares two published releases of the coverage layer, location by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.constants import RATED_TECH_CODES, TECHNOLOGIES
from blockrate.functions.service import DEFAULT_POLICY, ServicePolicy
from blockrate.operators.coverage import unserved_from_housing
from blockrate.sources.published import (
    meets,
    parse_features,
    read_published,
    technology_tiers,
    tier_ids,
)
from blockrate.sources.tables import read_table

RATED_NAMES = [name for code, name, _ in TECHNOLOGIES if code in RATED_TECH_CODES]
COUNTS = ("served", "underserved", "unserved")


def _rated_tiers(policy: ServicePolicy) -> Column:
    """``(technology, level, ids)`` of all tiers of a line's rated technologies."""
    served = meets(policy.served_download, policy.served_upload)
    underserved = meets(policy.underserved_download, policy.underserved_upload)

    def rated(name):
        return F.transform(technology_tiers(name), lambda t: F.struct(
            F.lit(name).alias("technology"),
            F.when(served(t), 2).when(underserved(t), 1).otherwise(0).alias("level"),
            tier_ids(t).alias("ids")))
    return F.concat(*(rated(name) for name in RATED_NAMES))


def block_tiers(lines: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """``(block_geoid, housing, tiers)`` of each block, taken from its first line."""
    properties = parse_features(lines).where("parsed").select(
        F.col("f.properties.block_geoid").alias("block_geoid"), "line_number", "layer_file",
        F.coalesce(F.col("f.properties.HOUSING20").try_cast("bigint"), F.lit(0)).alias("housing"),
        _rated_tiers(policy).alias("tiers")).where("block_geoid is not null")
    first = F.min(F.struct("line_number", "layer_file", "housing", "tiers"))
    return properties.groupBy("block_geoid").agg(first.alias("line")).select(
        "block_geoid", "line.housing", "line.tiers")


def location_changes(blocks: DataFrame) -> DataFrame:
    """Levels of each location in both releases, and the technologies behind a change.

    ``blocks`` has the releases' blocks with a column ``old``.  A location that a release
    lacks has level 0 there.  The technologies are those that give the higher of the two
    levels, so they don't depend on which release is the old one.
    """
    offers = blocks.select("block_geoid", "old", F.inline("tiers")).select(
        "block_geoid", "old", "technology", "level", F.explode("ids").alias("location_id"))
    both = offers.groupBy("block_geoid", "location_id").agg(
        *(F.coalesce(F.max(F.when(F.col("old") == old, F.col("level"))), F.lit(0)).alias(name)
          for name, old in (("old_level", True), ("new_level", False))),
        F.collect_set(F.struct("old", "level", "technology")).alias("offers"))
    was_higher, higher = F.col("old_level") > F.col("new_level"), F.greatest("old_level", "new_level")
    causes = F.transform(
        F.filter("offers", lambda o: (o["old"] == was_higher) & (o["level"] == higher)),
        lambda o: o["technology"])
    return both.select("block_geoid", "old_level", "new_level", F.when(
        F.col("old_level") != F.col("new_level"), causes).alias("causes"))


def layer_diff(old: DataFrame, new: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Blocks whose counts differ between two releases (lines of published features)."""
    blocks = block_tiers(old, policy).withColumn("old", F.lit(True)).unionByName(
        block_tiers(new, policy).withColumn("old", F.lit(False)))
    changes = location_changes(blocks).groupBy("block_geoid").agg(
        *(F.count_if(F.col(f"{release}_level") == level).alias(f"{release}_{name}")
          for release in ("old", "new") for name, level in (("served", 2), ("underserved", 1))),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("causes")))).alias("technologies"))
    housing = blocks.groupBy("block_geoid").agg(
        *(F.coalesce(F.max(F.when(F.col("old") == old, F.col("housing"))), F.lit(0)).alias(name)
          for name, old in (("old_housing", True), ("new_housing", False))))
    counted = housing.join(changes, "block_geoid", "left")
    for release in ("old", "new"):
        served, underserved = (F.coalesce(f"{release}_{c}", F.lit(0)) for c in COUNTS[:2])
        counted = counted.withColumns({
            f"{release}_served": served, f"{release}_underserved": underserved,
            f"{release}_unserved": unserved_from_housing(F.col(f"{release}_housing"), served, underserved)})
    differs = " or ".join(f"old_{c} <> new_{c}" for c in COUNTS)
    return counted.where(differs).select(
        F.substring("block_geoid", 1, 2).alias("state_fips"), "block_geoid",
        *(f"{release}_{c}" for c in COUNTS for release in ("old", "new")),
        F.coalesce("technologies", F.array().cast("array<string>")).alias("technologies"))


def coverage_layer_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed from the previous published release to the later one."""
    return layer_diff(read_published(spark, base_dir), read_table(spark, base_dir, "later_features"))
