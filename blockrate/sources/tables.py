"""Loading the staged input tables.

Inputs are Parquet tables named ``availability``, ``providers``,
``census_blocks`` and ``published_features`` under one base folder.  Reading is
lazy: column pruning and filter pushdown reach the Parquet scan because every
job below is a plain DataFrame plan.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("availability", "providers", "census_blocks", "published_features")


def table_path(base_dir: str, name: str) -> str:
    """Path of a staged table ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one staged Parquet table."""
    return spark.read.parquet(table_path(base_dir, name))


def kept(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new table in ``folder`` and read it back, which ends its lineage."""
    path = posixpath.join(folder, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
