"""Best offer per location: the top-1 offer of each location by service.

Ranking keys are the location (and, in per-class mode, the customer class).
Offers are dealt to tasks by block and ranked there, so no scan task sorts its
offers first, no provider or state ever lands in one task, and the block
statistics that follow need no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockrate.functions.service import (
    DEFAULT_POLICY,
    ServicePolicy,
    class_rank,
    service_score,
    tech_qualifies,
    tech_rank,
)
from blockrate.functions.sql import BEST_CTE, RATED_CTE
from blockrate.sources.availability import by_block, load_offers

LOCATION_KEY = ("state_fips", "block_geoid", "location_id")


def rated_offers(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Offers of rated technologies with their ``score``."""
    return offer_rows.where(tech_qualifies("technology", policy)).withColumn(
        "score", service_score("download", "upload", "low_latency_flag", policy)
    )


def _ordering(policy: ServicePolicy, with_class: bool) -> list:
    order = [
        F.col("score").desc(),
        (F.col("download") + F.col("upload")).desc(),
        tech_rank("technology", policy).asc(),
        F.col("brand_name").asc(),
    ]
    if with_class:
        order.append(class_rank("class").asc())
    order.append(F.col("download").desc())
    return order


def ranked_offers(
    offer_rows: DataFrame,
    policy: ServicePolicy = DEFAULT_POLICY,
    per_class: bool = False,
    keep_unrated: bool = False,
) -> DataFrame:
    """Offers dealt by block, each with its ``rank`` at its location (and class when ``per_class``).

    See :func:`best_offers` for the order and the unrated offers.
    """
    keys = list(LOCATION_KEY) + (["class"] if per_class else [])
    if keep_unrated:
        rated = F.coalesce(tech_qualifies("technology", policy), F.lit(False))
        base = offer_rows.withColumn("rated", rated).withColumn(
            "score",
            F.when(F.col("rated"),
                   service_score("download", "upload", "low_latency_flag", policy)),
        )
        order = [F.col("rated").desc()] + _ordering(policy, not per_class)
    else:
        base = rated_offers(offer_rows, policy).withColumn("rated", F.lit(True))
        order = _ordering(policy, not per_class)
    # A 64-bit hash of the key leads the partition spec: the key columns still
    # define the groups exactly, but sorts compare on a well-spread numeric
    # prefix instead of long, mostly-equal strings.
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return by_block(base).withColumn("rank", F.row_number().over(w))


def best_offers(
    offer_rows: DataFrame,
    policy: ServicePolicy = DEFAULT_POLICY,
    per_class: bool = False,
    keep_unrated: bool = False,
) -> DataFrame:
    """One row per location (per class when ``per_class``) with its best offer.

    Order: highest score, highest download + upload, technology order of the
    policy, brand name in binary order, class R/B/X, higher download.

    With ``keep_unrated`` every location with any offer keeps a row; a
    location without a rated offer then has ``rated`` false and null score.
    This lets block totals include blocks that only have unrated offers
    without a second pass over the offers.
    """
    ranked = ranked_offers(offer_rows, policy, per_class, keep_unrated)
    return ranked.where(F.col("rank") == 1).drop("rank")


def best_offer_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best rated offer of every location in every block."""
    best = best_offers(load_offers(spark, base_dir))
    return best.select(
        "state_fips", "block_geoid", "location_id",
        F.col("score").cast("int").alias("score"),
        "class", "technology", "brand_name", "download", "upload",
    )


def best_offer_per_location_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best rated offer of every location within each customer class."""
    best = best_offers(load_offers(spark, base_dir), per_class=True)
    return best.select(
        "state_fips", "block_geoid", "class", "location_id",
        F.col("score").cast("int").alias("score"),
        "technology", "brand_name", "download", "upload",
    )


BEST_OFFER_PER_LOCATION_SQL = BEST_CTE + """
SELECT state_fips, block_geoid, location_id, CAST(score AS INTEGER) AS score, class,
       technology, brand_name, download, upload
FROM best"""

BEST_OFFER_PER_LOCATION_CLASS_SQL = RATED_CTE + """
SELECT state_fips, block_geoid, class, location_id, CAST(score AS INTEGER) AS score,
       technology, brand_name, download, upload
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY state_fips, block_geoid, class, location_id
      ORDER BY score DESC, download + upload DESC, tech_rank, brand_name,
               download DESC) AS rn
  FROM rated) WHERE rn = 1"""
