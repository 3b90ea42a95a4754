"""Removal of long byte strings that stand more than once in the corpus.

A 200-byte window is named by the smallest hash among its 32-byte grams, so equal
windows have equal names wherever they stand, and the gram lies at the same place
in them.  Adjoining windows named by one gram make a stretch.  Only stretches of
equal name can share windows, and a suffix table over them tells which.  Of those
with equal content, two stand for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.dealing import groups_of, slices_for
from blockrate.llm.suffixes import BLOCK, repeated_starts
from blockrate.llm.tables import (
    discard,
    read_table,
    shuffle_partitions,
    steps,
    stored,
    text_bytes,
)
from blockrate.llm.words import BASE, INVERSE, mixed, powers

WINDOW_BYTES = 200
GRAM_BYTES = 32
# Text bytes whose windows are named at a time; arrays of this size stay in cache.
NAMING_BYTES = 1 << 19
# Bytes of stretches that one suffix table takes, whole names at a time.
TABLE_BYTES = 1 << 18
# Stretches that are handed back to Spark at a time.
BATCH_ROWS = 1 << 16


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - size + width], values[size - width:]) \
        if size > width else values


def stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, start, count, lead, name, content) of each stretch of windows.

    ``lead`` bytes stand between the start and the gram that names the stretch.
    """
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 6
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(INVERSE, len(data) + 1)
    gram = min(GRAM_BYTES, window)
    grams = mixed((sums[gram:] - sums[:-gram]) * inverse[:len(data) - gram + 1])
    bits = np.uint64(len(grams).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64),
                            window - gram + 1)
    anchor = (least & low).astype(np.int64)
    starts = np.concatenate([np.zeros(0, np.int64), *(
        np.arange(s, e - window + 1) for s, e in zip(offsets[:-1], offsets[1:]))])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    anchor = anchor[starts]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)))
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    end = begin + count + window - 1
    content = mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
    text = np.searchsorted(offsets, begin, side="right") - 1
    anchor = anchor[first]
    return text, begin - offsets[text], count, anchor - begin, grams[anchor], content


def packed(slot: np.ndarray, known: bool, rows: np.ndarray, places: np.ndarray,
           names: np.ndarray, contents: np.ndarray) -> pa.RecordBatch:
    """Stretches as one row for each slice, so that each costs a few bytes."""
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    first, sizes = groups_of(slot)
    found = []
    for own in (order[s:s + n] for s, n in zip(first, sizes)):
        # Bytes of equal weight side by side: the upper ones are zeros and compress.
        planes = np.ascontiguousarray(places[:, own], "<u4").view(np.uint8)
        planes = planes.reshape(3, -1, 4).transpose(0, 2, 1)
        found.append((rows[own].tobytes(), planes.tobytes(), names[own].tobytes(),
                      contents[own].tobytes()))
    columns = zip(*found) if found else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(slot[first].astype(np.int32)), pa.array([known] * len(first), pa.bool_()),
         *(pa.array(c, pa.binary()) for c in columns)],
        names=["slice", "known", "rows", "places", "names", "contents"])


def named_stretches(texts: DataFrame, window: int) -> DataFrame:
    """The stretches whose name stands more than once in all texts, without their bytes.

    Most names stand once, so names are counted first, on packed rows.  Names that
    one step of a task finds repeated are settled there: it sends one of their
    stretches to the count, however many there are.
    """
    slices = slices_for(texts)

    def make(batches):
        for step in steps(batches, "text", NAMING_BYTES):
            data, offsets = text_bytes(step.column(1))
            text, start, count, lead, name, content = stretches(data, offsets, window)
            rows = step.column(0).to_numpy()[text]
            order = np.argsort(name, kind="stable")
            first, sizes = groups_of(name[order])
            heads = np.zeros(len(order), bool)
            heads[first] = True
            repeated = np.repeat(sizes > 1, sizes)
            slot = (name[order].astype(np.uint64) % np.uint64(slices)).astype(np.int64)
            fields = rows, np.stack([start, count, lead]), name.astype(np.uint64), \
                content.astype(np.uint64)
            # Slices below zero need no count.
            for known, where, chosen in ((False, slot, heads & ~repeated),
                                         (True, slot, heads & repeated),
                                         (True, -1 - slot, ~heads)):
                yield packed(where[chosen], known, *(x[..., order[chosen]] for x in fields))

    def count(batches):
        parts = []
        for batch in batches:
            for row in batch.to_pylist():
                names = np.frombuffer(row["names"], np.uint64)
                planes = np.frombuffer(row["places"], np.uint8).reshape(3, 4, -1)
                part = (names, np.frombuffer(row["contents"], np.uint64),
                        np.frombuffer(row["rows"], np.int64),
                        np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0])
                if row["slice"] < 0:
                    yield unpacked(*part)
                else:
                    parts.append((*part, np.full(len(names), row["known"])))
        if parts:
            names, contents, rows, places, known = (
                np.concatenate(x, axis=-1) for x in zip(*parts))
            parts.clear()
            order = np.argsort(names)
            _, sizes = groups_of(names[order])
            own = order[np.repeat(sizes > 1, sizes) | known[order]]
            for s in range(0, len(own), BATCH_ROWS):
                run = own[s:s + BATCH_ROWS]
                yield unpacked(names[run], contents[run], rows[run], places[:, run])

    def unpacked(names, contents, rows, places):
        return pa.RecordBatch.from_arrays(
            [pa.array(rows), *(pa.array(x.astype(np.int32)) for x in places),
             pa.array(names.view(np.int64)), pa.array(contents.view(np.int64))],
            names=["row_", "start", "count", "lead", "name", "content"])

    return texts.select("row_", "text").mapInArrow(
        make, "slice int, known boolean, rows binary, places binary, names binary, contents binary"
    ).repartition(slices, "slice").mapInArrow(
        count, "row_ bigint, start int, count int, lead int, name bigint, content bigint")


def compared(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """``name, content, starts``: the windows of each stretch that repeat; null for all.

    ``places`` holds one place of each stretch, or two if it has copies.  Its bytes
    are read there.
    """
    asked = places.groupBy("row_").agg(
        F.collect_list(F.struct("start", "count", "lead", "name", "content")).alias("asked"))

    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())

    def cut(batches):
        for step in steps(batches):
            rows = []
            for text, asked in zip(step.column(0), step.column(1).to_pylist()):
                data = text.as_py().encode()
                rows += [(a["name"], a["content"], a["lead"],
                          data[a["start"]:a["start"] + a["count"] + window - 1]) for a in asked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                names=["name", "content", "lead", "bytes"])

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= TABLE_BYTES and row[0] != held[-1][0]:
                    yield table_of(held)
                    held, size = [], 0
                if len(held) > 1 and held[-2][:2] == row[:2]:
                    continue  # equal rows of the table give more than two copies
                held.append(row)
                size += len(row[3])
        if held:
            yield table_of(held)

    def table_of(held):
        string, start = repeated_starts([x[3] for x in held], [x[2] % BLOCK for x in held], window)
        order = np.lexsort((start, string))
        string, start = string[order], start[order].astype("<i4")
        which, first = np.unique(string, return_index=True)
        found = {}
        for i, a, b in zip(which, first, [*first[1:], len(start)]):
            name, content, _, data = held[i]
            found[name, content] = None if b - a == len(data) - window + 1 else start[a:b].tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([name for name, _ in found], pa.int64()),
             pa.array([content for _, content in found], pa.int64()),
             pa.array(found.values(), pa.binary())], names=["name", "content", "starts"])

    parts = texts.join(asked, "row_").select("text", "asked").mapInArrow(
        cut, "name bigint, content bigint, lead int, bytes binary")
    return parts.repartition(shuffle_partitions(texts.sparkSession), "name").sortWithinPartitions(
        "name", "content").mapInArrow(compare, "name bigint, content bigint, starts binary")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``row_, spans``: stretches with windows that also start anywhere else.

    A span is (start, count, starts): all its windows repeat if ``starts`` is
    null, else the listed ones.
    """
    named = stored(named_stretches(texts, window), "stretches")
    place = F.struct("row_", "start", "count", "lead")
    kinds = named.groupBy("name", "content").agg(
        F.count("*").alias("copies"), F.min(place).alias("first"), F.max(place).alias("last"))
    places = F.when(F.col("copies") > 1, F.array("first", "last")).otherwise(F.array("first"))
    kinds = stored(kinds.select("name", "content", F.explode(places).alias("at")), "kinds")
    known = compared(texts, kinds.select("name", "content", "at.*"), window)
    spans = stored(named.join(known, ["name", "content"]).groupBy("row_").agg(
        F.collect_list(F.struct("start", "count", "starts")).alias("spans")), "spans")
    discard(named)
    discard(kinds)
    return spans


def removed_runs(spans: list[dict] | None, size: int, window: int) -> np.ndarray:
    """(start, end) of the maximal byte runs that repeated windows cover."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        if span["starts"] is None:
            change[span["start"]] += 1
            change[span["start"] + span["count"] + window - 1] -= 1
        else:
            starts = np.frombuffer(span["starts"], "<i4") + span["start"]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with ``kept_bytes`` and ``removed``, the byte runs cut out of ``text``.

    A byte goes if a string of ``window`` bytes that holds it also starts anywhere
    else, in the same text or another.  Overlaps count, and all is judged on the
    texts as given, so every copy goes.  Null counts as empty; equal rows are
    copies of each other.  Earlier columns of these names go.
    """
    docs = docs.drop("kept_bytes", "removed")
    columns = docs.columns
    rows = docs.withColumn("row_", F.xxhash64("doc_id", "text"))
    texts = rows.select("row_", "text").where(F.octet_length("text") >= window)
    spans = repeated_windows(texts, window)

    def cut(batches):
        for step in steps(batches):
            kept, removed = [], []
            for text, own in zip(step.column("text").to_pylist(), step.column("spans").to_pylist()):
                data = (text or "").encode()
                runs = removed_runs(own, len(data), window) if own else np.zeros((0, 2), np.int64)
                edges = [0, *runs.ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
            run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [*(step.column(c) for c in columns), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(run))], names=[*columns, "kept_bytes", "removed"])

    schema = docs.select("*", F.lit(b"").alias("kept_bytes"), F.expr(
        "cast(array() as array<struct<start: bigint, end: bigint>>)").alias("removed")).schema
    return rows.join(spans, "row_", "left").drop("row_").mapInArrow(cut, schema)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_strings(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
