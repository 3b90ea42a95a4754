"""Availability staging: raw filings in, one validated offer table out.

Validation runs as projections every row passes through, so a bad technology
or class code, or a null id, brand or speed, fails the job and names the
value.  The table is partitioned by state and written with dynamic partition
overwrite, so re-staging some states replaces only theirs.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.service import tech_abbr, tech_qualifies
from blockrate.operators.filings import validated_offers
from blockrate.functions.sql import OFFER_ROWS_CTE
from blockrate.operators.holders import LATEST_HOLDERS_CTE, with_holding_company
from blockrate.session import shuffle_partitions, work_dir
from blockrate.sources.availability import load_offers
from blockrate.sources.providers import holder_map, read_providers

STAGED_COLUMNS = ("state_fips", "block_geoid", "location_id", "provider_id", "brand_name",
                  "holding_company", "technology", "tech_abbr", "qualifies", "download",
                  "upload", "low_latency", "class")


def staged_offers(offer_rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct validated offers with holding company and technology facts."""
    valid = with_holding_company(validated_offers(offer_rows), holder_map(providers))
    rows = valid.select(
        "state_fips", "block_geoid", "location_id", "provider_id", "brand_name",
        "holding_company", "technology",
        tech_abbr("technology").alias("tech_abbr"),
        tech_qualifies("technology").alias("qualifies"),
        "download", "upload", F.col("low_latency_flag").alias("low_latency"), "class",
    )
    # Ranges of blocks keep a state's rows in few tasks, so few files are written per state.
    return rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), "state_fips", "block_geoid").distinct()


def write_staged(offers: DataFrame, path: str) -> DataFrame:
    """Write staged offers partitioned by state, replacing only those states,
    and return the stored table."""
    (offers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("state_fips").parquet(path))
    return offers.sparkSession.read.schema(offers.schema).parquet(path).select(*STAGED_COLUMNS)


def availability_staging(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Stage the availability filings as a clean offer table."""
    path = path or posixpath.join(work_dir(spark), "staging", uuid.uuid4().hex, "offers")
    return write_staged(
        staged_offers(load_offers(spark, base_dir), read_providers(spark, base_dir)), path)


AVAILABILITY_STAGING_SQL = OFFER_ROWS_CTE + LATEST_HOLDERS_CTE + """
SELECT DISTINCT o.state_fips, o.block_geoid, o.location_id, o.provider_id, o.brand_name,
       CASE WHEN h.provider_id IS NULL THEN 'Unknown' ELSE h.holding_company END AS holding_company,
       o.technology,
       CASE o.technology WHEN 10 THEN 'Copper' WHEN 40 THEN 'Cable' WHEN 50 THEN 'Fiber'
            WHEN 60 THEN 'GeoSat' WHEN 61 THEN 'NGeoSt' WHEN 70 THEN 'UnlFWA'
            WHEN 71 THEN 'LicFWA' WHEN 72 THEN 'LBRFWA' WHEN 0 THEN 'Other' END AS tech_abbr,
       o.technology IN (10, 40, 50, 71, 72) AS qualifies,
       o.download, o.upload, o.low_latency <> 0 AS low_latency, o.class
FROM offer_rows o
LEFT JOIN holders h ON h.provider_id = o.provider_id"""
