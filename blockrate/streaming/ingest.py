"""Streaming ingest of availability filings into live per-block counts.

Rows arrive as files.  Each offer gives its location a *level*: 0 for an offer
of an unrated technology, 1 for a rated offer, 2 and 3 for a rated offer that
scores 1 and 2.  The state store holds one entry per block, the set of its
locations with their levels, from which the distinct-location counts are exact:
a location counts by its highest level.  Sets only ever grow, so arrival order
and repeated lines cannot change the result, and no watermark is needed for
exactness.

Updated block rows are written per micro-batch into ``<table>/batch_id=N``,
overwriting that batch's folder, so a batch replayed after a restart replaces
its own output; the checkpoint records which files have been consumed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockrate.functions.service import (
    DEFAULT_POLICY,
    ServicePolicy,
    service_score,
    tech_qualifies,
)
from blockrate.functions.sql import BEST_CTE
from blockrate.session import work_dir
from blockrate.storage import is_folder
from blockrate.sources.availability import FILING_SCHEMA, offers

STREAM_SCHEMA = T.StructType(FILING_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
BLOCK_COUNTS_SCHEMA = T.StructType([
    T.StructField("state_fips", T.StringType()),
    T.StructField("block_geoid", T.StringType()),
    T.StructField("offer_locations", T.LongType()),
    T.StructField("rated_bsls", T.LongType()),
    T.StructField("total_served", T.LongType()),
    T.StructField("total_underserved", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def location_marks(offer_rows: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """(state_fips, block_geoid, location_id, level) of every offer."""
    score = service_score("download", "upload", "low_latency_flag", policy)
    level = F.when(tech_qualifies("technology", policy), score + 1).otherwise(F.lit(0))
    return offer_rows.select(
        "state_fips", "block_geoid", "location_id", level.cast("tinyint").alias("level"))


def block_counts(marks: DataFrame) -> DataFrame:
    """Exact per-block counts of locations by their highest level (batch or stream)."""
    blocks = marks.groupBy("state_fips", "block_geoid").agg(
        F.collect_set(F.struct("location_id", "level")).alias("_seen"))

    def reaching(level: int):
        seen = F.filter("_seen", lambda s: s["level"] >= level)
        return F.size(F.array_distinct(F.transform(seen, lambda s: s["location_id"]))).cast("bigint")

    return blocks.select(
        "state_fips", "block_geoid",
        reaching(0).alias("offer_locations"),
        reaching(1).alias("rated_bsls"),
        reaching(3).alias("total_served"),
        (reaching(2) - reaching(3)).alias("total_underserved"),
    )


def _batch_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(table_path, f"batch_id={batch_id}"))
    return write


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int = 100,
    available_now: bool = True,
    policy: ServicePolicy = DEFAULT_POLICY,
):
    """Start the streaming ingest from Parquet filing files in ``source_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    stream = (spark.readStream.schema(STREAM_SCHEMA)
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    counts = block_counts(location_marks(offers(stream), policy))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(table_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_block_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest row of every block in the ingest table."""
    rows = spark.read.schema(BLOCK_COUNTS_SCHEMA).parquet(table_path)
    latest = rows.groupBy("state_fips", "block_geoid").agg(
        F.max_by(F.struct("offer_locations", "rated_bsls", "total_served", "total_underserved"),
                 "batch_id").alias("r"))
    return latest.select("state_fips", "block_geoid", "r.offer_locations", "r.rated_bsls",
                         "r.total_served", "r.total_underserved")


def streaming_availability_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the availability table through the ingest and return final counts."""
    run = posixpath.join(work_dir(spark), "ingest", uuid.uuid4().hex)
    table = posixpath.join(run, "block_counts")
    source = posixpath.join(base_dir, "availability.parquet")
    # Spark writes a table as a folder of part files; a single file is picked by name.
    folder, files = (source, "*.parquet") if is_folder(spark, source) else (
        base_dir, "availability.parquet")
    query = start_ingest(spark, folder, table, posixpath.join(run, "checkpoint"), file_glob=files)
    query.awaitTermination()
    return current_block_counts(spark, table)


STREAMING_AVAILABILITY_INGEST_SQL = BEST_CTE + """,
offer_blocks AS (
  SELECT state_fips, block_geoid, count(DISTINCT location_id) AS offer_locations
  FROM offer_rows GROUP BY ALL
),
s AS (
  SELECT state_fips, block_geoid, count(*) AS rated_bsls,
         count(*) FILTER (WHERE score = 2) AS total_served,
         count(*) FILTER (WHERE score = 1) AS total_underserved
  FROM best GROUP BY ALL
)
SELECT b.state_fips, b.block_geoid, b.offer_locations,
       coalesce(rated_bsls, 0) AS rated_bsls, coalesce(total_served, 0) AS total_served,
       coalesce(total_underserved, 0) AS total_underserved
FROM offer_blocks b LEFT JOIN s USING (state_fips, block_geoid)"""
