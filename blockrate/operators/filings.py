"""Filing-level jobs: file discovery, validation, normalisation checks and
data-quality reports over the raw availability rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.constants import CLASSES, STATES_AND_TERRITORIES, TECH_CODES
from blockrate.functions.service import (
    DEFAULT_POLICY,
    ServicePolicy,
    checked_class,
    checked_technology,
    latency_flag,
    pad_geoid,
    service_score,
    tech_abbr,
    tech_qualifies,
)
from blockrate.functions.sql import OFFER_ROWS_CTE
from blockrate.sources.availability import (
    FILING_COLUMNS,
    by_block,
    filing_rows,
    load_offers,
    read_availability,
)


def availability_dataset_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of correctly named availability files with state and file facts."""
    rows = filing_rows(read_availability(spark, base_dir))
    return rows.select(
        "source_file", "state_fips", "state_abbr", "state_name", "file_tech", "file_format",
        "provider_id", "brand_name", "location_id", "technology", "block_geoid",
        "business_residential_code",
    )


def state_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each availability state directory with its files and rows."""
    rows = filing_rows(read_availability(spark, base_dir))
    return rows.groupBy("state_fips", "state_abbr", "state_name").agg(
        F.countDistinct("source_file").cast("bigint").alias("files"),
        F.count("*").cast("bigint").alias("offer_rows"),
    )


def expand_state_selectors(selectors: list[str]) -> list[tuple[str, str]]:
    """Resolve state codes and inclusive ranges ``A..B`` to (abbr, fips) pairs.

    Ranges follow FIPS order.  An unknown single code is skipped; a range with
    an unknown end or a start after its end raises ``ValueError``.
    """
    order = [(abbr, fips) for fips, abbr, _ in STATES_AND_TERRITORIES]
    position = {abbr: i for i, (abbr, _) in enumerate(order)}
    chosen: list[tuple[str, str]] = []
    for sel in selectors:
        sel = sel.strip().upper()
        if ".." in sel:
            start, end = (part.strip() for part in sel.split("..", 1))
            if start not in position or end not in position:
                raise ValueError(f"unknown state in range: {sel}")
            if position[start] > position[end]:
                raise ValueError(f"reversed state range: {sel}")
            picked = order[position[start]: position[end] + 1]
        elif sel in position:
            picked = [order[position[sel]]]
        else:
            continue
        for item in picked:
            if item not in chosen:
                chosen.append(item)
    return chosen


def select_states(
    spark: SparkSession, base_dir: str, selectors: tuple[str, ...] = ("AL..CA", "RI", "XX")
) -> DataFrame:
    """Filing rows of the selected states, counted per state."""
    states = expand_state_selectors(list(selectors))
    fips = [f for _, f in states]
    rows = filing_rows(read_availability(spark, base_dir), fips)
    return rows.groupBy("state_abbr", "state_fips").agg(
        F.count("*").cast("bigint").alias("offer_rows"))


def normalize_block_geoid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each filed block id and its 15-character padded form."""
    ids = read_availability(spark, base_dir).select("block_geoid").distinct()
    return ids.withColumn("padded_geoid", pad_geoid("block_geoid"))


def normalize_latency_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each filed latency value, its low-latency flag and how often it occurs."""
    rows = read_availability(spark, base_dir)
    return rows.groupBy("low_latency").agg(F.count("*").cast("bigint").alias("offer_rows")).select(
        "low_latency", latency_flag("low_latency").alias("is_low_latency"), "offer_rows")


def decode_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each technology code with its short name and rating flag.

    The job fails, naming the code, when a code is outside the nine known.
    """
    rows = read_availability(spark, base_dir)
    counts = rows.groupBy("technology").agg(F.count("*").cast("bigint").alias("offer_rows"))
    return counts.select(
        checked_technology("technology").alias("technology"),
        tech_abbr("technology").alias("tech_abbr"),
        tech_qualifies("technology").alias("qualifies"),
        "offer_rows",
    )


def qualifying_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct offers of the technologies that count toward ratings."""
    o = load_offers(spark, base_dir).where(tech_qualifies("technology"))
    return by_block(o.select(
        "state_fips", "block_geoid", "location_id", "provider_id", "brand_name", "technology",
        "download", "upload", F.col("low_latency_flag").alias("low_latency"), "class",
    )).distinct()


def offer_service_score(spark: SparkSession, base_dir: str,
                        policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """The service score of every filed (download, upload, latency) tier."""
    rows = read_availability(spark, base_dir)
    tiers = rows.groupBy(
        F.col("max_advertised_download_speed").alias("download"),
        F.col("max_advertised_upload_speed").alias("upload"),
        "low_latency",
    ).agg(F.count("*").cast("bigint").alias("offer_rows"))
    return tiers.select(
        "download", "upload", "low_latency",
        service_score("download", "upload", F.col("low_latency") != 0, policy)
        .cast("int").alias("score"),
        "offer_rows",
    )


def invalid_reason(rows: DataFrame):
    """The first filing rule a row breaks, or null for a valid row."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    missing = (
        blank("location_id") | blank("block_geoid") | blank("provider_id") | blank("brand_name")
        | F.col("max_advertised_download_speed").isNull()
        | F.col("max_advertised_upload_speed").isNull()
        | F.col("low_latency").isNull()
    )
    return (
        F.when(~F.coalesce(F.col("technology").isin(*TECH_CODES), F.lit(False)), "technology")
        .when(~F.coalesce(F.col("business_residential_code").isin(*CLASSES), F.lit(False)), "class")
        .when(missing, "missing")
        .when((F.col("max_advertised_download_speed") < 0)
              | (F.col("max_advertised_upload_speed") < 0), "speed")
        .when(~F.col("block_geoid").rlike("^[0-9]*$") | (F.length("block_geoid") > 15), "block")
    )


def invalid_offer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filing rows that break a filing rule, with the first rule broken."""
    rows = filing_rows(read_availability(spark, base_dir))
    return rows.withColumn("reason", invalid_reason(rows)).where(F.col("reason").isNotNull()).select(
        "source_file", "provider_id", "location_id", "block_geoid", "technology",
        "business_residential_code", "reason",
    )


def cross_state_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filing rows whose block lies in another state than their directory."""
    o = load_offers(spark, base_dir).withColumn("block_state", F.substring("block_geoid", 1, 2))
    return o.where(F.col("block_state") != F.col("state_fips")).groupBy(
        "state_fips", "block_state").agg(
        F.count("*").cast("bigint").alias("offer_rows"),
        F.countDistinct("location_id").cast("bigint").alias("locations"),
    )


def duplicate_offer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct lines and repeats per file, and csv/zip twin files.

    Distinct lines are counted by grouping on (file, line) first, which keeps
    the count exact and lets a file of any size spread over many tasks.
    """
    rows = by_block(read_availability(spark, base_dir))
    per_line = rows.groupBy("source_file", *FILING_COLUMNS).agg(
        F.count("*").alias("_n"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_rows"),
    )
    twin_of = (
        F.when(F.col("source_file").endswith(".csv"),
               F.regexp_replace("source_file", r"\.csv$", ".zip"))
        .when(F.col("source_file").endswith(".zip"),
              F.regexp_replace("source_file", r"\.zip$", ".csv"))
    )
    files = per_file.select("source_file").withColumnRenamed("source_file", "_twin")
    return per_file.join(files, twin_of == F.col("_twin"), "left").select(
        "source_file", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.col("_twin").isNotNull().alias("twin_file"),
    )


def validated_offers(offer_rows: DataFrame) -> DataFrame:
    """Offers with a failure, naming the value, on an unknown technology or
    class, or a null id, brand or speed.

    The checks are projections every row passes through, so no filter placed
    later can skip them.
    """
    def required(c):
        return F.when(F.col(c).isNotNull(), F.col(c)).otherwise(
            F.raise_error(F.lit(f"null {c} in availability row")))

    return offer_rows.select(
        *[c for c in offer_rows.columns if c not in (
            "technology", "class", "location_id", "block_geoid", "provider_id", "brand_name",
            "download", "upload")],
        checked_technology("technology").alias("technology"),
        checked_class("class").alias("class"),
        *[required(c).alias(c) for c in (
            "location_id", "block_geoid", "provider_id", "brand_name", "download", "upload")],
    )


AVAILABILITY_DATASET_SCAN_SQL = OFFER_ROWS_CTE.replace(
    "CASE WHEN length(block_geoid) >= 15 THEN block_geoid\n              ELSE lpad(block_geoid, 15, '0') END AS block_geoid",
    "block_geoid") + """
SELECT o.source_file, o.state_fips,
       regexp_extract(o.source_file, 'USA_FCC-bdc/[0-9]{2}_([A-Z]{2})_', 1) AS state_abbr,
       regexp_extract(o.source_file, 'USA_FCC-bdc/[0-9]{2}_[A-Z]{2}_([^/]+)/', 1) AS state_name,
       regexp_extract(o.source_file, '/bdc_[0-9]{2}_([A-Za-z]+)_fixed_broadband', 1) AS file_tech,
       regexp_extract(o.source_file, '[.](csv|zip)$', 1) AS file_format,
       provider_id, brand_name, location_id, technology, block_geoid, class AS business_residential_code
FROM offer_rows o"""

STATE_LOOKUP_JOIN_SQL = OFFER_ROWS_CTE + """
SELECT state_fips,
       regexp_extract(source_file, 'USA_FCC-bdc/[0-9]{2}_([A-Z]{2})_', 1) AS state_abbr,
       regexp_extract(source_file, 'USA_FCC-bdc/[0-9]{2}_[A-Z]{2}_([^/]+)/', 1) AS state_name,
       count(DISTINCT source_file) AS files, count(*) AS offer_rows
FROM offer_rows GROUP BY ALL"""

SELECT_STATES_SQL = OFFER_ROWS_CTE + """
SELECT regexp_extract(source_file, 'USA_FCC-bdc/[0-9]{2}_([A-Z]{2})_', 1) AS state_abbr,
       state_fips, count(*) AS offer_rows
FROM offer_rows
WHERE state_fips IN ('01', '02', '04', '05', '06', '44')
GROUP BY ALL"""

NORMALIZE_BLOCK_GEOID_SQL = """
SELECT block_geoid,
       CASE WHEN length(block_geoid) >= 15 THEN block_geoid
            ELSE lpad(block_geoid, 15, '0') END AS padded_geoid
FROM (SELECT DISTINCT block_geoid FROM availability)"""

NORMALIZE_LATENCY_FLAG_SQL = """
SELECT low_latency, low_latency <> 0 AS is_low_latency, count(*) AS offer_rows
FROM availability GROUP BY low_latency"""

DECODE_TECHNOLOGY_SQL = """
SELECT technology,
       CASE technology WHEN 10 THEN 'Copper' WHEN 40 THEN 'Cable' WHEN 50 THEN 'Fiber'
            WHEN 60 THEN 'GeoSat' WHEN 61 THEN 'NGeoSt' WHEN 70 THEN 'UnlFWA'
            WHEN 71 THEN 'LicFWA' WHEN 72 THEN 'LBRFWA' WHEN 0 THEN 'Other' END AS tech_abbr,
       technology IN (10, 40, 50, 71, 72) AS qualifies, count(*) AS offer_rows
FROM availability GROUP BY technology"""

QUALIFYING_OFFERS_SQL = OFFER_ROWS_CTE + """
SELECT DISTINCT state_fips, block_geoid, location_id, provider_id, brand_name, technology,
       download, upload, low_latency <> 0 AS low_latency, class
FROM offer_rows WHERE technology IN (10, 40, 50, 71, 72)"""

OFFER_SERVICE_SCORE_SQL = """
SELECT max_advertised_download_speed AS download, max_advertised_upload_speed AS upload,
       low_latency,
       CAST(CASE WHEN low_latency <> 0 AND max_advertised_download_speed >= 100
                      AND max_advertised_upload_speed >= 20 THEN 2
                 WHEN low_latency <> 0 AND max_advertised_download_speed >= 25
                      AND max_advertised_upload_speed >= 3 THEN 1
                 ELSE 0 END AS INTEGER) AS score,
       count(*) AS offer_rows
FROM availability GROUP BY ALL"""

INVALID_OFFER_ROWS_SQL = OFFER_ROWS_CTE.replace(
    "CASE WHEN length(block_geoid) >= 15 THEN block_geoid\n              ELSE lpad(block_geoid, 15, '0') END AS block_geoid",
    "block_geoid") + """
SELECT * FROM (
  SELECT source_file, provider_id, location_id, block_geoid, technology,
         class AS business_residential_code,
         CASE WHEN technology IS NULL OR technology NOT IN (0, 10, 40, 50, 60, 61, 70, 71, 72) THEN 'technology'
              WHEN class IS NULL OR class NOT IN ('R', 'B', 'X') THEN 'class'
              WHEN coalesce(location_id, '') = '' OR coalesce(block_geoid, '') = ''
                   OR coalesce(provider_id, '') = '' OR coalesce(brand_name, '') = ''
                   OR download IS NULL OR upload IS NULL OR low_latency IS NULL THEN 'missing'
              WHEN download < 0 OR upload < 0 THEN 'speed'
              WHEN NOT regexp_matches(block_geoid, '^[0-9]*$') OR length(block_geoid) > 15 THEN 'block'
         END AS reason
  FROM offer_rows) WHERE reason IS NOT NULL"""

CROSS_STATE_OFFERS_SQL = OFFER_ROWS_CTE + """
SELECT state_fips, substr(block_geoid, 1, 2) AS block_state, count(*) AS offer_rows,
       count(DISTINCT location_id) AS locations
FROM offer_rows WHERE substr(block_geoid, 1, 2) <> state_fips GROUP BY ALL"""

DUPLICATE_OFFER_ROWS_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS rows,
         count(DISTINCT (frn, provider_id, brand_name, location_id, technology,
                         max_advertised_download_speed, max_advertised_upload_speed,
                         low_latency, business_residential_code, state_usps, block_geoid,
                         h3_res8_id)) AS distinct_rows
  FROM availability GROUP BY source_file
)
SELECT source_file, rows, distinct_rows, rows - distinct_rows AS repeated_rows,
       EXISTS (SELECT 1 FROM f g WHERE
               (f.source_file LIKE '%.csv' AND g.source_file = regexp_replace(f.source_file, '[.]csv$', '.zip'))
            OR (f.source_file LIKE '%.zip' AND g.source_file = regexp_replace(f.source_file, '[.]zip$', '.csv'))) AS twin_file
FROM f"""
