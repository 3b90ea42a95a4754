"""Grouping of very many small entries by hash, packed into few rows.

An entry is a place in a text with a hash of what stands there.  Entries are
dealt to slices by their hash.  Each row holds the entries of one slice and one
step of a task as arrays, so that a place costs a few bytes and not a row.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes whose entries meet in one slice, on average.
SLICE_BYTES = 8 << 20
DEALT_SCHEMA = ("slice int, owners binary, counts binary, gaps binary, hashes binary, marks binary")
FOUND_SCHEMA = "bucket int, owners binary, counts binary, places binary"
# Least number of buckets that the owners of found places are dealt to.
LEAST_BUCKETS = 1024


@dataclass
class Entries:
    """Places within texts, in text order, with the hash and mark of each."""

    owner: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    mark: np.ndarray

    def take(self, which) -> Entries:
        return Entries(self.owner[which], self.place[which], self.hash[which], self.mark[which])


def slices_for(texts: DataFrame) -> int:
    """How many slices the entries of ``texts`` are dealt to."""
    return 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES


def deal(entries: Entries, slices: int, found: bool = False) -> pa.RecordBatch:
    """Rows of one step; ``found`` entries are already decided and carry no hash."""
    slot = (entries.hash % np.uint64(slices)).astype(np.uint16 if slices < 1 << 16 else np.uint32)
    if found:
        slot[:] = slot[:1]
    order = np.argsort(slot, kind="stable")
    entries, slot = entries.take(order), slot[order]
    first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else []
    rows = []
    for s, e in zip(first, [*first[1:], len(slot)]):
        owner, place = entries.owner[s:e], entries.place[s:e]
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        gaps = np.diff(place, prepend=0)
        gaps[heads] = place[heads]
        rows.append((
            -1 - int(slot[s]) if found else int(slot[s]), owner[heads].tobytes(),
            np.diff(np.append(heads, e - s)).astype("<u4").tobytes(),
            # Bytes of equal weight side by side: the upper ones are zeros and compress.
            gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
            b"" if found else entries.hash[s:e].tobytes(),
            b"" if found else np.packbits(entries.mark[s:e]).tobytes()))
    kinds = [pa.int32()] + [pa.binary()] * 5
    names = ["slice", "owners", "counts", "gaps", "hashes", "marks"]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def places_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """(owner, place) of each entry in a dealt row."""
    counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
    planes = np.frombuffer(row["gaps"], np.uint8).reshape(4, -1)
    gaps = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
    sums = np.cumsum(gaps)
    heads = np.cumsum(counts) - counts
    before = sums[heads] - gaps[heads]
    return np.repeat(np.frombuffer(row["owners"], np.int64), counts), sums - np.repeat(before, counts)


def by_owner(owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owners, number of places of each, their places as 32-bit integers)."""
    order = np.argsort(owner, kind="stable")
    first, counts = groups_of(owner[order])
    return owner[order][first], counts.astype("<u4"), place[order].astype("<i4")


def by_bucket(owner: np.ndarray, place: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places packed by bucket of owners, so that their rows don't grow with the owners."""
    bucket = (owner.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    owner, place = owner[order], place[order]
    first, sizes = groups_of(bucket[order])
    rows = [[x.tobytes() for x in by_owner(owner[s:s + n], place[s:s + n])]
            for s, n in zip(first, sizes)]
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][first]), *(pa.array(c, pa.binary()) for c in columns)],
        names=["bucket", "owners", "counts", "places"])


def decide(dealt: DataFrame, slices: int, choose) -> DataFrame:
    """The entries that ``choose`` picks among all of a slice, packed by bucket of owners.

    ``choose`` gets the entries of whole hash groups, sorted by hash, and returns
    a boolean for each.  Places decided before pass through.
    """

    buckets = max(LEAST_BUCKETS, slices)

    def gather(batches):
        parts = []
        for batch in batches:
            for row in batch.to_pylist():
                owner, place = places_of(row)
                if row["slice"] < 0:
                    yield by_bucket(owner, place, buckets)
                    continue
                kind = np.uint64 if len(row["hashes"]) == 8 * len(owner) else np.uint32
                hashes = np.frombuffer(row["hashes"], kind)
                if kind is np.uint32:
                    hashes = hashes.astype(np.uint64) | np.uint64(row["slice"] << 32)
                marks = np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=len(owner))
                parts.append(Entries(owner, place.astype(np.int32), hashes, marks.view(bool)))
            # Only the copied parts stay in memory while they are sorted.
            del batch
        if parts:
            order = np.argsort(np.concatenate([p.hash for p in parts]))
            # One field at a time, so that only one is held twice.
            sorted_fields = []
            for field in ("owner", "place", "hash", "mark"):
                sorted_fields.append(np.concatenate([getattr(p, field) for p in parts])[order])
                for part in parts:
                    setattr(part, field, None)
            parts.clear()
            entries = Entries(*sorted_fields)
            chosen = choose(entries)
            yield by_bucket(entries.owner[chosen], entries.place[chosen], buckets)

    # A task of its own for each slice: dealt by hash, several would meet in one and
    # be held together.
    return dealt.repartitionById(slices, F.pmod("slice", F.lit(slices)).cast("int")).mapInArrow(
        gather, FOUND_SCHEMA)


def groups_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first entry, size) of each group of equal hashes in sorted order."""
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else \
        np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(hashes)))


def joined_places(found: DataFrame) -> DataFrame:
    """``(owner, places)`` with all places of an owner as 32-bit integers."""

    def join(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in groupby(rows, key=lambda row: row["bucket"]):
            own = list(own)
            owners, counts, places = (
                np.frombuffer(b"".join(row[c] for row in own), kind)
                for c, kind in (("owners", np.int64), ("counts", "<u4"), ("places", "<i4")))
            owners, counts, places = by_owner(np.repeat(owners, counts), places)
            ends = pa.py_buffer(np.append(0, 4 * np.cumsum(counts, dtype=np.int64)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners), pa.Array.from_buffers(
                    pa.binary(), len(owners), [None, ends, pa.py_buffer(places)])],
                names=["owner", "places"])

    return found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        join, "owner bigint, places binary")
