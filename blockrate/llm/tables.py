"""Shared helpers of the corpus operators: tables, batches and work folders."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blockrate.session import work_dir
from blockrate.storage import fs_for, qualified

# Text bytes that one step of a Python task holds at a time.
STEP_BYTES = 4 << 20
# Folders of the tables written by ``stored``.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    This ends the lineage: a lost executor costs no recomputation of what
    stands before, and numbers given to rows stay as they are.
    """
    spark = df.sparkSession
    path = posixpath.join(work_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    # Shuffle files go once the driver's JVM has dropped their plans.
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run, once nothing reads it any more."""
    fs, path = fs_for(qualified(table.sparkSession, _FOLDERS.pop(table)))
    fs.delete_dir(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def steps(batches, column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``size`` bytes of ``column``.

    A slice has one row at least, so a single longer text passes whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(column))
        offsets = text_offsets(values)
        first = 0
        while first < batch.num_rows:
            fits = np.searchsorted(offsets, offsets[first] + size, side="right") - 1
            last = min(batch.num_rows, max(first + 1, int(fits)))
            yield batch.slice(first, last - first)
            first = last


def text_offsets(values: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary array within its data buffer."""
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    kind = np.int64 if wide else np.int32
    raw = np.frombuffer(values.buffers()[1], dtype=kind)
    return raw[values.offset:values.offset + len(values) + 1].astype(np.int64)


def text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all values joined, offsets from 0) of a string or binary array."""
    offsets = text_offsets(values)
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]
