"""Reads large GeoJSON FeatureCollection files with many tasks per file.

A collection is one JSON document, often without line breaks, so a task that starts in its
middle can't tell whether it stands inside a text or how deep.  Each file is therefore read
in byte ranges, three times.  First, each range counts its quotes and brackets, for both
cases: that it starts inside a text, and that it doesn't.  Running sums over a file's ranges
then tell where each one really starts.  Next, the ranges return what stands outside of the
document's members, which is short: it shows whether the document is whole and where its
features are.  At last, each range returns the features that begin in it.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockrate.storage import fs_for

# A task needs about 25 times a range's bytes of memory to find its quotes and brackets.
RANGE_BYTES = 4 << 20
# Bytes read at a time to find the end of a feature that goes on in the next range.
STEP_BYTES = 1 << 20

QUOTE, BACKSLASH, OBJECT = b'"\\{'
RANGE = "layer_file string, first bigint, size bigint"
STARTS = ("first", "size", "in_text", "depth")


def _read(path: str, first: int, size: int) -> bytes:
    fs, inner = fs_for(path)
    with fs.open_input_file(inner) as source:
        return source.read_at(size, first)


def _escaped_first(path: str, first: int) -> bool:
    """Whether an odd run of backslashes ends right before ``first``."""
    run = 0
    while first > run and _read(path, first - run - 1, 1) == b"\\":
        run += 1
    return run % 2 == 1


def _quotes(data: np.ndarray, escaped_first: bool) -> np.ndarray:
    """Places of the quotes that begin or end a text, which are not escaped."""
    places = np.flatnonzero(data == QUOTE)
    if not len(places):
        return places
    other = np.where(data != BACKSLASH, np.arange(len(data)), -1)
    last_other = np.append(-1, np.maximum.accumulate(other))[places]
    run = places - 1 - last_other + ((last_other == -1) & escaped_first)
    return places[run % 2 == 0]


def _brackets(data: np.ndarray, quotes: np.ndarray, in_text: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, 1 or -1) of the brackets that stand outside of texts."""
    places = np.flatnonzero(np.isin(data, np.frombuffer(b"{}[]", np.uint8)))
    outside = (np.searchsorted(quotes, places) + in_text) % 2 == 0
    places = places[outside]
    return places, np.where(np.isin(data[places], np.frombuffer(b"{[", np.uint8)), 1, -1)


def _count_range(path: str, first: int, size: int) -> dict:
    data = np.frombuffer(_read(path, first, size), np.uint8)
    quotes = _quotes(data, _escaped_first(path, first))
    deeper = [int(_brackets(data, quotes, start)[1].sum()) for start in (0, 1)]
    return {"quotes": len(quotes), "outside": deeper[0], "inside": deeper[1]}


def _outline_range(path: str, first: int, size: int, in_text: int, depth: int) -> dict:
    """The document without its members' content, where these begin and end, and the
    number of objects before, between and after these places."""
    data = np.frombuffer(_read(path, first, size), np.uint8)
    places, steps = _brackets(data, _quotes(data, _escaped_first(path, first)), in_text)
    after = depth + np.cumsum(steps)
    opens, closes = (after == 2) & (steps == 1), (after == 1) & (steps == -1)
    objects = places[(after == 3) & (steps == 1) & (data[places] == OBJECT)]
    # Runs of bytes from one bracket to the next.  Of a member, only the brackets stay.
    level, runs = np.append(depth, after), np.append(np.append(0, places), len(data))
    kept = [data[runs[i]:runs[i + 1] if level[i] <= 1 else runs[i] + 1].tobytes()
            for i in np.flatnonzero((level <= 1) | np.append(False, opens))]
    edges = places[opens | closes]
    return {"text": b"".join(kept), "edges": (edges + first).tolist(),
            "objects": np.diff(np.append(np.append(0, np.searchsorted(objects, edges)), len(objects))).tolist(),
            "ends_at": int(level[-1])}


def _features_of_range(path: str, first: int, size: int, in_text: int, depth: int,
                       begin: int, end: int, before: int):
    """``(position, text)`` of the features that begin in this range."""
    data, escaped = _read(path, first, size), _escaped_first(path, first)
    found = np.frombuffer(data, np.uint8)
    places, steps = _brackets(found, _quotes(found, escaped), in_text)
    after = depth + np.cumsum(steps)
    starts = places[(after == 3) & (steps == 1) & (found[places] == OBJECT)]
    starts = starts[(starts + first > begin) & (starts + first < end)]
    stops = places[(after == 2) & (steps == -1)]
    while len(starts) and not (len(stops) and stops[-1] > starts[-1]):
        # The last feature goes on; read up to its end.
        data += _read(path, first + len(data), min(STEP_BYTES, end - first - len(data)))
        rest = np.frombuffer(data, np.uint8)[starts[-1]:]
        places, steps = _brackets(rest, _quotes(rest, False), 0)
        stops = np.append(stops, places[2 + np.cumsum(steps) == 2][:1] + starts[-1])
    for i, (start, stop) in enumerate(zip(starts, stops[np.searchsorted(stops, starts)])):
        yield before + i + 1, data[start:stop + 1].decode()


def _per_range(read, columns: str):
    """Applies ``read`` to each row and adds the columns that it returns."""
    names = [c.split()[0] for c in columns.split(", ")]

    def apply(batches):
        for batch in batches:
            rows = [row | read(*row.values()) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows]) for n in names], names=names)
    return apply


def _placed_features(table: pa.Table) -> pa.Table:
    """Finds the features of one file from the outline of all its ranges."""
    rows = sorted(table.to_pylist(), key=lambda row: row["first"])
    path = rows[0]["layer_file"]
    try:
        if rows[-1]["ends_at"] != 0:
            raise ValueError("it ends too early")
        members = json.loads(b"".join(r["text"] for r in rows), object_pairs_hook=list)
        if ["type", "FeatureCollection"] not in [list(m) for m in members]:
            raise ValueError("it has another type")
        held = [name for name, value in members if isinstance(value, list)]
        at = held.index("features")
    except (ValueError, TypeError) as error:
        raise ValueError(f"{path} is no whole FeatureCollection: {error}") from error
    edges = [edge for row in rows for edge in row["edges"]]
    begin, end = edges[2 * at], edges[2 * at + 1]
    found, before, passed = [], 0, 0
    for row in rows:
        own = {"begin": begin, "end": end, "before": before}
        found.append({c: row[c] for c in ("layer_file", *STARTS)} | own)
        # The features stand between the edges number 2 * at and 2 * at + 1.
        for i, n in enumerate(row["objects"]):
            before += n if passed + i == 2 * at + 1 else 0
        passed += len(row["edges"])
    return pa.Table.from_pylist(found)


def _features(batches):
    for batch in batches:
        for row in batch.to_pylist():
            path = row["layer_file"]
            if row["first"] + row["size"] > row["begin"] and row["first"] < row["end"]:
                rows = list(_features_of_range(*row.values()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.string())],
                    names=["layer_file", "line_number", "feature"])


def read_feature_collections(spark: SparkSession, path: str,
                             range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Features of GeoJSON FeatureCollection files, one row per feature.

    Each feature keeps its raw JSON text (``feature``), with the file as ``layer_file`` and
    its position from 1 as ``line_number``, so every published-layer query runs on
    collections too.  A document that is cut off or no FeatureCollection fails by name.
    Files without any byte are skipped, as by Spark's own readers.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    ranges = files.select(F.col("path").alias("layer_file"), "length", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)),
                   F.lit(range_bytes).cast("long"))).alias("first")).select(
        "layer_file", "first", F.least(F.lit(range_bytes), F.col("length") - F.col("first")).alias("size"))
    ranges = ranges.repartition(spark.sparkContext.defaultParallelism, "layer_file", "first")
    counts = f"{RANGE}, quotes bigint, outside bigint, inside bigint"
    counted = ranges.mapInArrow(_per_range(_count_range, counts), counts)
    earlier = Window.partitionBy("layer_file").orderBy("first").rowsBetween(
        Window.unboundedPreceding, -1)
    counted = counted.withColumn(
        "in_text", F.coalesce(F.sum("quotes").over(earlier) % 2, F.lit(0)))
    deeper = F.when(F.col("in_text") == 0, F.col("outside")).otherwise(F.col("inside"))
    starts = counted.withColumn("deeper", deeper).select(
        "layer_file", "first", "size", "in_text",
        F.coalesce(F.sum("deeper").over(earlier), F.lit(0)).alias("depth"))
    state = f"{RANGE}, in_text bigint, depth bigint"
    outline = f"{state}, text binary, edges array<bigint>, objects array<bigint>, ends_at bigint"
    outlined = starts.repartition("layer_file", "first").mapInArrow(
        _per_range(_outline_range, outline), outline)
    placed = outlined.groupBy("layer_file").applyInArrow(
        _placed_features, f"{state}, begin bigint, end bigint, before bigint")
    return placed.repartition("layer_file", "first").mapInArrow(
        _features, "layer_file string, line_number bigint, feature string")
