"""Per-block service statistics before census data is attached.

Two rating modes exist.  The default rates each location once, by its best
offer over all classes; the per-class mode rates a location separately in
every class that offers it.  Both aggregate location rows to blocks with
partial (map-side) aggregation, so a block with very many locations does not
concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.constants import CLASSES, RESIDENTIAL_CLASSES
from blockrate.functions.service import (
    DEFAULT_POLICY,
    ServicePolicy,
    service_score,
    tech_qualifies,
)
from blockrate.functions.sql import BEST_CTE, RATED_CTE
from blockrate.operators.ranking import best_offers
from blockrate.sources.availability import by_block, load_offers

BLOCK_KEY = ("state_fips", "block_geoid")


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def block_totals(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Default-mode totals per block with any offer.

    ``rated_bsls`` locations with a rated offer; ``score0``, ``total_served``,
    ``total_underserved`` by best score 0, 2, 1; ``residential_bsls`` those
    whose best offer is class R or X; ``offer_locations`` any offer at all.
    """
    best = best_offers(offer_rows, policy, keep_unrated=True)
    rated = F.col("rated")
    return best.groupBy(*BLOCK_KEY).agg(
        F.count("*").cast("bigint").alias("offer_locations"),
        _count_if(rated).alias("rated_bsls"),
        _count_if(rated & (F.col("score") == 0)).alias("score0"),
        _count_if(rated & F.col("class").isin(*RESIDENTIAL_CLASSES)).alias("residential_bsls"),
        _count_if(rated & (F.col("score") == 2)).alias("total_served"),
        _count_if(rated & (F.col("score") == 1)).alias("total_underserved"),
    )


def block_service_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served, underserved and unserved rated locations per block with offers."""
    t = block_totals(load_offers(spark, base_dir))
    return t.select(
        *BLOCK_KEY,
        F.col("rated_bsls").alias("total_bsls"),
        "residential_bsls",
        "total_served",
        "total_underserved",
        F.greatest(
            F.col("rated_bsls") - F.col("total_served") - F.col("total_underserved"),
            F.lit(0),
        ).cast("bigint").alias("total_unserved"),
    )


def _bucket_aggs(won_in, score_col: str) -> list:
    """Sorted id lists per class and score: ``<class>_<2|1|0>`` columns."""
    aggs = []
    for c in CLASSES:
        for score in (2, 1, 0):
            aggs.append(F.sort_array(F.collect_list(
                F.when(won_in(c) & (F.col(score_col) == score), F.col("location_id"))
            )).alias(f"{c}_{score}"))
    return aggs


def _bucket_struct(c: str):
    return F.struct(
        F.col(f"{c}_2").alias("served_ids"),
        F.col(f"{c}_1").alias("underserved_ids"),
        F.col(f"{c}_0").alias("unserved_ids"),
        F.size(f"{c}_2").cast("bigint").alias("served"),
        F.size(f"{c}_1").cast("bigint").alias("underserved"),
    )


def with_ratings(profiles: DataFrame) -> DataFrame:
    """Counts and per-class id buckets of block profiles, from the locations ``won`` in them.

    ``R``, ``B`` and ``X`` are structs of ``served_ids``, ``underserved_ids``,
    ``unserved_ids``, ``served`` and ``underserved``.  ``served_r/b/x``, ``total_served``
    and ``total_underserved`` add up their counts, and ``residential_bsls`` counts the
    locations in R or X.
    """
    def won(c, score):
        own = F.filter("won", lambda x: (x["class"] == c) & (x["score"] == score))
        return F.sort_array(F.flatten(F.transform(own, lambda x: x["ids"])))

    listed = profiles.select("*", *[won(c, score).alias(f"{c}_{score}")
                                    for c in CLASSES for score in (2, 1, 0)])
    residential = [F.concat(*[f"{c}_{score}" for score in (2, 1, 0)]) for c in RESIDENTIAL_CLASSES]
    rated = listed.select(*[c for c in profiles.columns if c != "won"],
                          F.size(F.array_union(*residential)).cast("bigint").alias("residential_bsls"),
                          *[_bucket_struct(c).alias(c) for c in CLASSES])
    return rated.select(
        "*", *[F.col(f"{c}.served").alias(f"served_{c.lower()}") for c in CLASSES],
        sum(F.col(f"{c}.served") for c in CLASSES).alias("total_served"),
        sum(F.col(f"{c}.underserved") for c in CLASSES).alias("total_underserved"))


def class_buckets(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per block and winning class: sorted served / underserved / unserved ids.

    Every block with an offer gets all three classes; a class no location won
    has empty lists and zero counts.
    """
    best = best_offers(offer_rows, policy, keep_unrated=True)
    per_block = best.groupBy(*BLOCK_KEY).agg(
        *_bucket_aggs(lambda c: F.col("rated") & (F.col("class") == c), "score"))
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), _bucket_struct(c).alias("b")) for c in CLASSES])
    return per_block.select(*BLOCK_KEY, F.inline(rows)).select(
        *BLOCK_KEY, "class", "b.served_ids", "b.underserved_ids", "b.unserved_ids",
        "b.served", "b.underserved")


def class_score_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location ids per block and winning class, split by service score."""
    return class_buckets(load_offers(spark, base_dir))


def _per_class_locations(offer_rows: DataFrame, policy: ServicePolicy) -> DataFrame:
    rated = F.coalesce(tech_qualifies("technology", policy), F.lit(False))
    score = F.when(rated, service_score("download", "upload", "low_latency_flag", policy))
    return (
        by_block(offer_rows).withColumn("_score", score)
        .groupBy(*BLOCK_KEY, "location_id")
        .agg(*[F.max(F.when(F.col("class") == c, F.col("_score"))).alias(f"best_{c}")
               for c in CLASSES])
    )


def per_class_totals(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per-class-mode totals per block with any offer.

    A location is rated in each class that offers it, by its highest score
    there.  ``served_r/b/x`` count locations at 2 per class, ``total_served``
    their sum, ``total_underserved`` (class, location) pairs at 1.
    """
    per_location = _per_class_locations(offer_rows, policy)
    served = {c: _count_if(F.col(f"best_{c}") == 2) for c in CLASSES}
    under = [_count_if(F.col(f"best_{c}") == 1) for c in CLASSES]
    any_rated = F.col("best_R").isNotNull() | F.col("best_B").isNotNull() | F.col("best_X").isNotNull()
    residential = F.col("best_R").isNotNull() | F.col("best_X").isNotNull()
    aggs = [
        served["R"].alias("served_r"),
        served["B"].alias("served_b"),
        served["X"].alias("served_x"),
        (under[0] + under[1] + under[2]).alias("total_underserved"),
        _count_if(any_rated).alias("total_bsls"),
        _count_if(residential).alias("residential_bsls"),
        F.count("*").cast("bigint").alias("offer_locations"),
    ]
    return per_location.groupBy(*BLOCK_KEY).agg(*aggs).withColumn(
        "total_served", F.col("served_r") + F.col("served_b") + F.col("served_x"))


def per_class_service_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class-mode served and underserved counts per block with offers."""
    t = per_class_totals(load_offers(spark, base_dir))
    return t.select(
        *BLOCK_KEY, "served_r", "served_b", "served_x", "total_served",
        "total_underserved", "total_bsls", "residential_bsls",
        F.greatest(
            F.col("total_bsls") - F.col("total_served") - F.col("total_underserved"),
            F.lit(0),
        ).cast("bigint").alias("total_unserved"),
    )


_BLOCKS_WITH_OFFERS = """,
offer_blocks AS (SELECT DISTINCT state_fips, block_geoid FROM offers)"""

BLOCK_SERVICE_TOTALS_SQL = BEST_CTE + _BLOCKS_WITH_OFFERS + """,
s AS (
  SELECT state_fips, block_geoid, count(*) AS total_bsls,
         count(*) FILTER (WHERE class IN ('R', 'X')) AS residential_bsls,
         count(*) FILTER (WHERE score = 2) AS total_served,
         count(*) FILTER (WHERE score = 1) AS total_underserved
  FROM best GROUP BY ALL
)
SELECT b.state_fips, b.block_geoid,
       coalesce(total_bsls, 0) AS total_bsls,
       coalesce(residential_bsls, 0) AS residential_bsls,
       coalesce(total_served, 0) AS total_served,
       coalesce(total_underserved, 0) AS total_underserved,
       greatest(coalesce(total_bsls, 0) - coalesce(total_served, 0)
                - coalesce(total_underserved, 0), 0) AS total_unserved
FROM offer_blocks b LEFT JOIN s USING (state_fips, block_geoid)"""

CLASS_SCORE_BUCKETS_SQL = BEST_CTE + _BLOCKS_WITH_OFFERS + """,
classes AS (SELECT * FROM (VALUES ('R'), ('B'), ('X')) t(class))
SELECT b.state_fips, b.block_geoid, k.class,
       coalesce(list_sort(list(x.location_id) FILTER (WHERE x.score = 2)), []) AS served_ids,
       coalesce(list_sort(list(x.location_id) FILTER (WHERE x.score = 1)), []) AS underserved_ids,
       coalesce(list_sort(list(x.location_id) FILTER (WHERE x.score = 0)), []) AS unserved_ids,
       count(x.location_id) FILTER (WHERE x.score = 2) AS served,
       count(x.location_id) FILTER (WHERE x.score = 1) AS underserved
FROM offer_blocks b CROSS JOIN classes k
LEFT JOIN best x ON x.state_fips = b.state_fips AND x.block_geoid = b.block_geoid
                AND x.class = k.class
GROUP BY b.state_fips, b.block_geoid, k.class"""

PER_CLASS_SERVICE_TOTALS_SQL = RATED_CTE + _BLOCKS_WITH_OFFERS + """,
pc AS (
  SELECT state_fips, block_geoid, class, location_id, max(score) AS score
  FROM rated GROUP BY ALL
),
s AS (
  SELECT state_fips, block_geoid,
         count(*) FILTER (WHERE class = 'R' AND score = 2) AS served_r,
         count(*) FILTER (WHERE class = 'B' AND score = 2) AS served_b,
         count(*) FILTER (WHERE class = 'X' AND score = 2) AS served_x,
         count(*) FILTER (WHERE score = 1) AS total_underserved,
         count(DISTINCT location_id) AS total_bsls,
         count(DISTINCT location_id) FILTER (WHERE class IN ('R', 'X')) AS residential_bsls
  FROM pc GROUP BY ALL
)
SELECT b.state_fips, b.block_geoid,
       coalesce(served_r, 0) AS served_r, coalesce(served_b, 0) AS served_b,
       coalesce(served_x, 0) AS served_x,
       coalesce(served_r + served_b + served_x, 0) AS total_served,
       coalesce(total_underserved, 0) AS total_underserved,
       coalesce(total_bsls, 0) AS total_bsls,
       coalesce(residential_bsls, 0) AS residential_bsls,
       greatest(coalesce(total_bsls, 0) - coalesce(served_r + served_b + served_x, 0)
                - coalesce(total_underserved, 0), 0) AS total_unserved
FROM offer_blocks b LEFT JOIN s USING (state_fips, block_geoid)"""
