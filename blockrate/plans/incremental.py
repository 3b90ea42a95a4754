"""Incremental upkeep of a stored block coverage table.

A batch of filings names the states it covers.  Their blocks are recomputed
from the batch and the census, and written over exactly those states'
partitions with dynamic partition overwrite; other states are untouched.
Applying the same batch again yields the same table, and a stopped run leaves
the previous partitions in place, so a restart converges to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockrate.functions.service import DEFAULT_POLICY, ServicePolicy
from blockrate.functions.sql import CENSUS_BLOCK_VALUES_CTE
from blockrate.operators.coverage import block_values

COVERAGE_SCHEMA = T.StructType([
    T.StructField("block_geoid", T.StringType()),
    T.StructField("housing20", T.LongType()),
    T.StructField("total_served", T.LongType()),
    T.StructField("total_underserved", T.LongType()),
    T.StructField("total_unserved", T.LongType()),
    T.StructField("state_fips", T.StringType()),
])


def batch_coverage(offer_batch: DataFrame, census: DataFrame,
                   policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Block coverage of the census blocks of the states a batch covers.

    The batch's states are found with a semi join, so no list of states is
    gathered on the driver.
    """
    batch_states = offer_batch.select(F.col("state_fips").alias("STATEFP20")).distinct()
    # State codes are two digits, so this table has at most 100 rows.
    census_in_batch = census.join(F.broadcast(batch_states), "STATEFP20", "left_semi")
    values = block_values(offer_batch, census_in_batch, policy)
    return values.select("block_geoid", "housing20", "total_served", "total_underserved",
                         "total_unserved", "state_fips")


def upsert_coverage(spark: SparkSession, table_path: str, offer_batch: DataFrame,
                    census: DataFrame, policy: ServicePolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge a batch of filings into the stored coverage table at ``table_path``.

    Every block of a state in the batch is replaced; other states stay as they
    are.  Returns the stored table after the merge.
    """
    rows = batch_coverage(offer_batch, census, policy)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("state_fips").parquet(table_path))
    return read_coverage(spark, table_path)


def read_coverage(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored coverage table, with state codes kept as text."""
    return spark.read.schema(COVERAGE_SCHEMA).parquet(table_path).select(
        "state_fips", "block_geoid", "housing20", "total_served", "total_underserved",
        "total_unserved")


INCREMENTAL_COVERAGE_UPSERT_SQL = CENSUS_BLOCK_VALUES_CTE + """
SELECT state_fips, block_geoid, housing20, total_served, total_underserved, total_unserved
FROM block_values
WHERE state_fips IN (SELECT DISTINCT state_fips FROM offer_rows)"""
