"""Holding companies: attaching provider holders to filings and comparing lists.

The holder map of the most recent provider list is a fixed-size dimension
(one row per listed provider), so it is broadcast after a row-count check;
unlisted providers get ``'Unknown'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.joins import bounded_broadcast
from blockrate.functions.service import (
    DEFAULT_POLICY,
    ServicePolicy,
    service_score,
    tech_qualifies,
)
from blockrate.functions.sql import OFFER_ROWS_CTE, OFFERS_CTE, RATED_CTE
from blockrate.operators.coverage import census_keys
from blockrate.operators.ranking import rated_offers
from blockrate.sources.availability import by_block, distinct_offers, load_offers
from blockrate.sources.census import read_census_blocks
from blockrate.sources.providers import (
    dedup_lines,
    holder_map,
    latest_by_date,
    latest_by_text,
    read_providers,
)

UNKNOWN_HOLDER = "Unknown"


def with_holding_company(offer_rows: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``holding_company`` (``'Unknown'`` for unlisted providers) and ``listed``."""
    dim = bounded_broadcast(holders.withColumn("listed", F.lit(True)))
    joined = offer_rows.join(dim, "provider_id", "left")
    return joined.withColumn("listed", F.coalesce(F.col("listed"), F.lit(False))).withColumn(
        "holding_company",
        F.when(F.col("listed"), F.col("holding_company")).otherwise(F.lit(UNKNOWN_HOLDER)),
    )


def holding_company_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each filing provider with its holding company from the most recent list."""
    ids = load_offers(spark, base_dir).select("provider_id").distinct()
    holders = holder_map(read_providers(spark, base_dir))
    return with_holding_company(ids, holders).select("provider_id", "holding_company", "listed")


def unknown_provider_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filing providers missing from the most recent list, with their volume."""
    providers = read_providers(spark, base_dir)
    latest_ids = latest_by_text(providers).select("provider_id").distinct()
    all_ids = providers.select("provider_id").distinct().withColumn("in_other_list", F.lit(True))
    offer_rows = distinct_offers(load_offers(spark, base_dir))
    missing = offer_rows.join(bounded_broadcast(latest_ids), "provider_id", "left_anti")
    per_provider = missing.groupBy("provider_id").agg(
        F.count("*").cast("bigint").alias("offer_rows"),
        F.countDistinct("block_geoid", "location_id").cast("bigint").alias("locations"),
    )
    # Ids outside the most recent list that any list names are in another list.
    return per_provider.join(bounded_broadcast(all_ids), "provider_id", "left").select(
        "provider_id", "offer_rows", "locations",
        F.coalesce(F.col("in_other_list"), F.lit(False)).alias("in_other_list"),
    )


def snapshot_changes(providers: DataFrame) -> DataFrame:
    """Providers added, dropped or re-assigned between the text-order and the
    calendar-order choice of the most recent list."""
    t = dedup_lines(latest_by_text(providers)).select(
        "provider_id", F.col("holding_company").alias("holder_text"), F.lit(True).alias("in_t"))
    d = dedup_lines(latest_by_date(providers)).select(
        "provider_id", F.col("holding_company").alias("holder_date"), F.lit(True).alias("in_d"))
    j = t.join(d, "provider_id", "full_outer")
    change = (
        F.when(F.col("in_d").isNull(), F.lit("only_text"))
        .when(F.col("in_t").isNull(), F.lit("only_date"))
        .when(~F.col("holder_text").eqNullSafe(F.col("holder_date")), F.lit("changed"))
    )
    return j.select("provider_id", "holder_text", "holder_date", change.alias("change")).where(
        F.col("change").isNotNull())


def provider_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider differences between the text-order and date-order latest lists."""
    return snapshot_changes(read_providers(spark, base_dir))


def brand_holders(offer_rows: DataFrame, holders: DataFrame) -> DataFrame:
    """One holder per (block, technology, brand): that of the smallest provider id.

    Aggregates first and joins the holder map to the much smaller result.
    """
    per_brand = offer_rows.groupBy(
        "state_fips", "block_geoid", "technology", "brand_name"
    ).agg(
        F.min("provider_id").alias("provider_id"),
        F.countDistinct("provider_id").cast("bigint").alias("provider_count"),
    )
    return with_holding_company(per_brand, holders).drop("listed")


def brand_holding_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """The holding company of each brand in each block and technology."""
    out = brand_holders(load_offers(spark, base_dir),
                        holder_map(read_providers(spark, base_dir)))
    return out.select("state_fips", "block_geoid", "technology", "brand_name",
                      "holding_company", "provider_count")


def provider_footprint(
    offer_rows: DataFrame, holders: DataFrame, policy: ServicePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per state and holding company: locations, blocks and served locations.

    Offers are reduced to (block, location) pairs with a served flag, set by rated
    offers scoring 2, then counted per block and per holder with plain counts.
    """
    with_holder = with_holding_company(by_block(offer_rows), holders)
    served = F.coalesce(tech_qualifies("technology", policy), F.lit(False)) & (
        service_score("download", "upload", "low_latency_flag", policy) == 2)
    key = ["state_fips", "holding_company"]
    pairs = with_holder.groupBy(*key, "block_geoid", "location_id").agg(F.max(served).alias("served"))
    located = F.col("block_geoid").isNotNull() & F.col("location_id").isNotNull()
    blocks = pairs.groupBy(*key, "block_geoid").agg(
        F.count_if(located).alias("locations"),
        F.count_if(located & F.col("served")).alias("served_locations"))
    return blocks.groupBy(*key).agg(
        F.sum("locations").alias("locations"), F.count("block_geoid").alias("blocks"),
        F.sum("served_locations").alias("served_locations"))


def provider_footprint_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach of every holding company per state, overall and at served level."""
    return provider_footprint(load_offers(spark, base_dir),
                              holder_map(read_providers(spark, base_dir)))


def approx_provider_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate national distinct locations per holding company (HyperLogLog++,
    relative standard deviation 1%)."""
    with_holder = with_holding_company(load_offers(spark, base_dir),
                                       holder_map(read_providers(spark, base_dir)))
    return with_holder.groupBy("holding_company").agg(
        F.approx_count_distinct("location_id", rsd=0.01).cast("bigint").alias("approx_locations"))


def block_competition(spark: SparkSession, base_dir: str,
                      policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per census block, distinct providers and holding companies offering
    served-level rated service (0 when none), beside its housing units.

    Served offers are aggregated per block with partial aggregation and joined
    to every census block; holders come from the most recent provider list
    ('Unknown' when unlisted, a listed blank holder not counted).
    """
    rows = with_holding_company(load_offers(spark, base_dir),
                                holder_map(read_providers(spark, base_dir)))
    served = F.coalesce(tech_qualifies("technology", policy), F.lit(False)) & (
        service_score("download", "upload", "low_latency_flag", policy) == 2)
    per_block = rows.where(served).groupBy("state_fips", "block_geoid").agg(
        F.countDistinct("provider_id").cast("bigint").alias("served_providers"),
        F.countDistinct("holding_company").cast("bigint").alias("served_holders"))
    blocks = census_keys(read_census_blocks(spark, base_dir))
    return blocks.join(per_block, ["state_fips", "block_geoid"], "left").select(
        "state_fips", "block_geoid", "housing20",
        F.coalesce("served_providers", F.lit(0)).cast("bigint").alias("served_providers"),
        F.coalesce("served_holders", F.lit(0)).cast("bigint").alias("served_holders"),
    )


def holder_overlap(offer_rows: DataFrame, holders: DataFrame,
                   policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per state, pairs of holding companies that serve the same locations.

    A location is reduced to the set of its holders, and equal sets of a state are counted
    before any pair is made.  So a pair costs one row for each set that holds it, however many
    locations it shares.  Offers without a known holder count as a third choice.
    """
    name = F.when(F.col("listed"), F.nullif(F.trim("holding_company"), F.lit("")))
    served = rated_offers(offer_rows, policy).where("score = 2")
    sets = with_holding_company(served, holders).groupBy(
        "state_fips", "block_geoid", "location_id").agg(
        F.sort_array(F.collect_set(name)).alias("holders"), F.max(name.isNull()).alias("others"))
    counted = sets.where(F.size("holders") > 1).groupBy("state_fips", "holders", "others").agg(
        F.count("*").alias("locations"))
    first = counted.select("*", F.posexplode("holders").alias("at", "holder_a"))
    pairs = first.select("*", F.explode(F.expr("slice(holders, at + 2, size(holders))")).alias("holder_b"))
    only = ~F.col("others") & (F.size("holders") == 2)
    return pairs.groupBy("state_fips", "holder_a", "holder_b").agg(
        F.sum("locations").alias("shared_locations"),
        F.sum(F.when(only, F.col("locations")).otherwise(0)).alias("only_choice_locations"))


def holding_company_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where holding companies compete, and where a merger would leave one choice."""
    return holder_overlap(load_offers(spark, base_dir), holder_map(read_providers(spark, base_dir)))


LATEST_HOLDERS_CTE = """,
latest_file AS (
  SELECT max(regexp_extract(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$', 1)) AS sfx
  FROM providers
  WHERE regexp_matches(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$')
),
latest AS (
  SELECT * FROM providers
  WHERE regexp_extract(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$', 1)
        = (SELECT sfx FROM latest_file)
),
holders AS (
  SELECT provider_id, nullif(arg_max_null(holding_company, row_seq), '') AS holding_company
  FROM latest GROUP BY provider_id
)"""

HOLDING_COMPANY_JOIN_SQL = OFFER_ROWS_CTE + LATEST_HOLDERS_CTE + """
SELECT p.provider_id,
       CASE WHEN h.provider_id IS NULL THEN 'Unknown' ELSE h.holding_company END AS holding_company,
       h.provider_id IS NOT NULL AS listed
FROM (SELECT DISTINCT provider_id FROM offer_rows) p
LEFT JOIN holders h ON h.provider_id = p.provider_id"""

UNKNOWN_PROVIDER_OFFERS_SQL = OFFERS_CTE + LATEST_HOLDERS_CTE + """
SELECT provider_id, count(*) AS offer_rows,
       count(DISTINCT (block_geoid, location_id)) AS locations,
       provider_id IN (SELECT provider_id FROM providers) AS in_other_list
FROM offers
WHERE provider_id NOT IN (SELECT provider_id FROM latest)
GROUP BY provider_id"""

BRAND_HOLDING_COMPANY_SQL = OFFERS_CTE + LATEST_HOLDERS_CTE + """
SELECT b.state_fips, b.block_geoid, b.technology, b.brand_name,
       CASE WHEN h.provider_id IS NULL THEN 'Unknown' ELSE h.holding_company END AS holding_company,
       b.provider_count
FROM (SELECT state_fips, block_geoid, technology, brand_name,
             min(provider_id) AS provider_id, count(DISTINCT provider_id) AS provider_count
      FROM offers GROUP BY ALL) b
LEFT JOIN holders h ON h.provider_id = b.provider_id"""

PROVIDER_FOOTPRINT_BY_STATE_SQL = RATED_CTE + LATEST_HOLDERS_CTE + """,
o AS (
  SELECT o.*, CASE WHEN h.provider_id IS NULL THEN 'Unknown' ELSE h.holding_company END AS holder,
         CASE WHEN technology IN (10, 40, 50, 71, 72) AND low_latency <> 0
                   AND download >= 100 AND upload >= 20 THEN 1 ELSE 0 END AS served
  FROM offers o LEFT JOIN holders h ON h.provider_id = o.provider_id
)
SELECT state_fips, holder AS holding_company,
       count(DISTINCT (block_geoid, location_id)) AS locations,
       count(DISTINCT block_geoid) AS blocks,
       count(DISTINCT (block_geoid, location_id)) FILTER (WHERE served = 1) AS served_locations
FROM o GROUP BY state_fips, holder"""

PROVIDER_SNAPSHOT_CHANGES_SQL = """
WITH f AS (
  SELECT *, regexp_extract(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$', 1) AS sfx,
         try_strptime(regexp_extract(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$', 1), '%d%b%Y') AS dt
  FROM providers
),
t AS (SELECT provider_id, nullif(arg_max_null(holding_company, row_seq), '') AS h
      FROM f WHERE sfx = (SELECT max(sfx) FROM f WHERE regexp_matches(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$'))
      GROUP BY provider_id),
d AS (SELECT provider_id, nullif(arg_max_null(holding_company, row_seq), '') AS h
      FROM f WHERE dt = (SELECT max(dt) FROM f) GROUP BY provider_id)
SELECT coalesce(t.provider_id, d.provider_id) AS provider_id, t.h AS holder_text, d.h AS holder_date,
       CASE WHEN d.provider_id IS NULL THEN 'only_text'
            WHEN t.provider_id IS NULL THEN 'only_date' ELSE 'changed' END AS change
FROM t FULL OUTER JOIN d ON t.provider_id = d.provider_id
WHERE t.provider_id IS NULL OR d.provider_id IS NULL OR t.h IS DISTINCT FROM d.h"""

BLOCK_COMPETITION_SQL = OFFER_ROWS_CTE + LATEST_HOLDERS_CTE + """,
s AS (
  SELECT o.state_fips, o.block_geoid, count(DISTINCT o.provider_id) AS served_providers,
         count(DISTINCT CASE WHEN h.provider_id IS NULL THEN 'Unknown' ELSE h.holding_company END)
           AS served_holders
  FROM offer_rows o LEFT JOIN holders h ON h.provider_id = o.provider_id
  WHERE o.technology IN (10, 40, 50, 71, 72) AND o.low_latency <> 0
    AND o.download >= 100 AND o.upload >= 20
  GROUP BY ALL
)
SELECT c.STATEFP20 AS state_fips, c.GEOID20 AS block_geoid, c.HOUSING20 AS housing20,
       coalesce(served_providers, 0) AS served_providers, coalesce(served_holders, 0) AS served_holders
FROM census_blocks c LEFT JOIN s ON s.state_fips = c.STATEFP20 AND s.block_geoid = c.GEOID20"""

HOLDING_COMPANY_OVERLAP_SQL = RATED_CTE + LATEST_HOLDERS_CTE + """,
served AS (
  SELECT DISTINCT state_fips, block_geoid, location_id, nullif(trim(h.holding_company), '') AS holder
  FROM rated r LEFT JOIN holders h ON h.provider_id = r.provider_id
  WHERE score = 2
),
choices AS (
  SELECT state_fips, block_geoid, location_id, count(*) AS choices FROM served GROUP BY ALL
)
SELECT a.state_fips, a.holder AS holder_a, b.holder AS holder_b, count(*) AS shared_locations,
       count(*) FILTER (WHERE choices = 2) AS only_choice_locations
FROM served a
JOIN served b ON b.state_fips = a.state_fips AND b.block_geoid = a.block_geoid
             AND b.location_id = a.location_id AND a.holder < b.holder
JOIN choices c ON c.state_fips = a.state_fips AND c.block_geoid = a.block_geoid
              AND c.location_id = a.location_id
GROUP BY ALL"""
