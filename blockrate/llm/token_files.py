"""Token-id tables in which every id can be read without decoding a block.

Ids are cut into chunks of eight bits.  The first level holds the low chunk of
every id; a bitmap marks the ids that go on, and only those have a chunk in the
next level.  The place of an id in the next level is the number of marks before
its own, which a directory of running counts gives in constant time.

A token table has one row per segment, written by Spark's Parquet writer: the
documents of the segment in ascending ``doc_id`` order, where each one ends, and
the coded ids.  Segments hold whole documents and stand in ``(part, segment)``
order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockrate.llm.encoding import END_ID, default_tokenizer, encoded_steps
from blockrate.llm.tables import read_table, shuffle_partitions, stored

CHUNK_BITS = 8
# Bits of a bitmap that one entry of its directory covers.
RANK_BITS = 512
SEGMENT_IDS = 1 << 20
SEGMENT_SCHEMA = ("part int, segment int, part_start bigint, n_ids bigint, "
                  "doc_ids array<bigint>, doc_ends array<bigint>, codes binary")


def encode_ids(ids: np.ndarray) -> bytes:
    """Levels of chunks, each with its bitmap and rank directory, as bytes."""
    rest = np.asarray(ids, dtype=np.uint32)
    levels = []
    while len(rest):
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        marks = np.packbits(goes_on, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % (RANK_BITS // 8)))
        ones = np.bitwise_count(marks.reshape(-1, RANK_BITS // 8)).sum(1, dtype=np.uint32)
        directory = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append(np.array([len(rest)], "<u4").tobytes() + directory.astype("<u4").tobytes()
                      + marks.tobytes() + (rest & 0xFF).astype(np.uint8).tobytes())
        rest = more[goes_on]
    return b"".join(levels)


class CodedIds:
    """Reads ids out of what ``encode_ids`` wrote."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 0
        while at < len(data):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            blocks = -(-n // RANK_BITS)
            directory = np.frombuffer(data, "<u4", blocks, at + 4)
            at += 4 + 4 * blocks
            marks = np.frombuffer(data, np.uint8, blocks * RANK_BITS // 8, at)
            at += len(marks)
            self.levels.append((directory, marks, np.frombuffer(data, np.uint8, n, at)))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][2]) if self.levels else 0

    def at(self, places) -> np.ndarray:
        """The ids at the given places, touching only their own chunks."""
        places = np.asarray(places, dtype=np.int64)
        found = np.zeros(len(places), np.uint32)
        which = np.arange(len(places))
        for depth, (directory, marks, chunks) in enumerate(self.levels):
            found[which] |= chunks[places].astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
            goes_on = (marks[places >> 3] >> (places & 7)) & 1 == 1
            places, which = places[goes_on], which[goes_on]
            if not len(places):
                break
            block = places // RANK_BITS
            words = marks.reshape(-1, RANK_BITS // 8)[block]
            bit = places % RANK_BITS
            byte = np.arange(RANK_BITS // 8)
            keep = np.where(byte < (bit >> 3)[:, None], 0xFF,
                            np.where(byte == (bit >> 3)[:, None],
                                     ((1 << (bit & 7)) - 1)[:, None], 0)).astype(np.uint8)
            places = directory[block] + np.bitwise_count(words & keep).sum(1, dtype=np.int64)
        return found

    def all(self) -> np.ndarray:
        """Every id in order, level by level."""
        found = np.zeros(len(self), np.uint32)
        which = None
        for depth, (_, marks, chunks) in enumerate(self.levels):
            part = chunks.astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
            if which is None:
                found |= part
            else:
                found[which] |= part
            goes_on = np.unpackbits(marks, count=len(chunks), bitorder="little").view(bool)
            which = np.flatnonzero(goes_on) if which is None else which[goes_on]
        return found


def token_segments(docs: DataFrame, tokenizer: str, segment_ids: int = SEGMENT_IDS) -> DataFrame:
    """Segments of a token table over all ``docs``, in ascending ``doc_id`` order.

    Every text is encoded whole (null: empty) and followed by the end id.  Rows
    that repeat a ``doc_id`` all stay, in text order.  Other columns are unused.
    """
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = columns.repartitionByRange(
        shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        names, parts, held = [], [], 0

        def close():
            ends = np.cumsum([len(x) for x in parts])
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "part_start": start, "n_ids": held,
                "doc_ids": names, "doc_ends": ends.tolist(),
                "codes": encode_ids(np.concatenate(parts))}], schema=schema)

        for step, found in encoded_steps(batches, tokenizer):
            for name, ids in zip(step.column(0).to_pylist(), found):
                names.append(name)
                parts.append(np.append(ids, np.uint32(END_ID)))
                held += len(parts[-1])
                if held >= segment_ids:
                    yield close()
                    segment, start = segment + 1, start + held
                    names, parts, held = [], [], 0
        if parts:
            yield close()

    schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()),
        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())), ("codes", pa.binary())])
    return ordered.mapInArrow(write, SEGMENT_SCHEMA)


def with_starts(segments: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all segments before each one.

    Only one row per written part enters the running sum and the broadcast.
    """
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))


def document_tokens(segments: DataFrame) -> DataFrame:
    """Read a token table back: place, count and checksum of each document's ids."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = CodedIds(row["codes"]).all().astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts + row["start"],
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)],
                                          pa.int64())})

    return with_starts(segments).select("start", "doc_ids", "doc_ends", "codes").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokens_at(segments: DataFrame, places: list[int]) -> DataFrame:
    """``(place, token_id)`` of the given places in the whole id sequence.

    Only segments that hold one of the places are read.  Places beyond the last
    id give no row.
    """
    wanted = np.array(sorted(set(places)), np.int64)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = wanted[(wanted >= row["start"]) & (wanted < row["start"] + row["n_ids"])]
                yield pa.RecordBatch.from_pydict({
                    "place": own,
                    "token_id": CodedIds(row["codes"]).at(own - row["start"]).astype(np.int64)})

    asked = F.array(*[F.lit(int(x)) for x in wanted]).cast("array<bigint>")
    holds = F.exists(asked, lambda x: (x >= F.col("start")) & (x < F.col("start") + F.col("n_ids")))
    return with_starts(segments).where(holds).select("start", "n_ids", "codes").mapInArrow(
        read, "place bigint, token_id bigint")


def token_file_contents(spark: SparkSession, sf_dir: str,
                        tokenizer: str | None = None) -> DataFrame:
    """Write all documents as a token table, read it back, and describe each document."""
    docs = read_table(spark, sf_dir, "documents")
    segments = stored(token_segments(docs, tokenizer or default_tokenizer()), "tokens")
    return document_tokens(segments)
