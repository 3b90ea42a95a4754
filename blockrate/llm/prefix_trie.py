"""The trie of all conversation beginnings, from sorted conversations.

A node is a distinct sequence of first turns.  Conversations are sorted by their
turns, so the members of a node stand side by side, and the number of turns that each
one shares with the one before (its LCP) tells where nodes begin and end.  A sparse
table holds the least LCP of every run whose length is a power of two.  With it, each
node finds its first and its last member on its own, by binary search.

The sorted order is cut into runs that tasks handle apart.  Nodes inside a run are
finished there.  A node that crosses a border gives partial sums, which are added up
by the node's name.  A border crosses as many nodes as the conversations on both sides
have turns in common.
"""

from __future__ import annotations

import hashlib
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockrate.functions.joins import bounded_broadcast
from blockrate.llm.tables import shuffle_partitions, steps, stored

# A turn's name: the bytes of its text as 8 hexadecimal digits, then an MD5 of role and text.
SIZE_DIGITS, NAME = 8, 40
# Bytes of conversation names that one step of a task holds.
RUN_BYTES = 4 << 20
# Distinct conversations that a task returns at a time.
OUTPUT_ROWS = 1000

PARTS = ("name binary, parent binary, open boolean, conv_id bigint, depth bigint, "
         "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def common_turns(a: str, b: str) -> int:
    """How many first turns two conversations share."""
    n = min(len(a), len(b)) // NAME
    x, y = (np.frombuffer(s[:n * NAME].encode(), f"S{NAME}") for s in (a, b))
    apart = np.flatnonzero(x != y)
    return int(apart[0]) if len(apart) else n


class SparseTable:
    """Least value of any run of ``values``, from the minima of runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value in each run ``first <= i < end``; no run may be empty."""
        found = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp(end - first)[1] - 1
        for k in np.unique(level):
            own = level == k
            row = self.levels[k]
            found[own] = np.minimum(row[first[own]], row[end[own] - 2 ** int(k)])
        return found

    def right_end(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first position after ``at`` whose value is below ``bound``, or the length."""
        end = at + 1
        for k in reversed(range(len(self.levels))):
            row = self.levels[k]
            fits = end < len(row)
            fits[fits] = row[end[fits]] >= bound[fits]
            end = end + (fits << k)
        return end

    def left_end(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last position up to ``at`` whose value is below ``bound``, or 0."""
        first = at.copy()
        for k in reversed(range(len(self.levels))):
            row = self.levels[k]
            start = first - 2 ** k + 1
            fits = start > 0
            fits[fits] = row[start[fits]] >= bound[fits]
            first = first - (fits << k)
        return first


def prefix_names(key: str, depth: int) -> list[bytes]:
    """Names of the first 0 to ``depth`` turns of a conversation."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for d in range(depth):
        digest.update(key[d * NAME:(d + 1) * NAME].encode())
        names.append(digest.copy().digest())
    return names


def run_nodes(keys: list[str], copies: np.ndarray, least_ids: np.ndarray, ends: list[str],
              before: int, after: int) -> pa.RecordBatch:
    """The nodes of a run of sorted distinct conversations, as rows of ``PARTS``.

    ``before`` and ``after`` are the turns that the first one shares with the
    conversation before the run, and the last one with that after it; -1 if none is there.
    """
    m = len(keys)
    turns = np.frombuffer("".join(keys).encode(), f"S{NAME}")
    length = np.array([len(k) // NAME for k in keys], np.int64)
    offset = np.append(0, np.cumsum(length))
    size = np.array([int(t[:SIZE_DIGITS], 16) for t in turns.tolist()], np.int64)
    # total[offset[i] + i + d] is the size of the first d turns of conversation i.
    total = np.zeros(len(turns) + m, np.int64)
    at = offset[:-1] + np.arange(m)
    total[np.arange(len(turns)) + np.repeat(np.arange(m), length) + 1] = size
    total = np.cumsum(total)
    total -= np.repeat(total[at], length + 1)

    shared = np.zeros(m, np.int64)
    alive, depth = np.arange(1, m), 0
    while len(alive):
        alive = alive[np.minimum(length[alive - 1], length[alive]) > depth]
        alive = alive[turns[offset[alive - 1] + depth] == turns[offset[alive] + depth]]
        depth += 1
        shared[alive] = depth
    shared[0] = -1
    lcps = SparseTable(shared)
    seen = shared.copy()
    seen[0] = before

    # Conversation i is the first of its run with the nodes of depth shared[i] + 1 to length[i].
    begun = length - shared
    start = np.append(0, np.cumsum(begun))
    row = np.repeat(np.arange(m), begun)
    d = np.arange(start[-1]) - start[row] + shared[row] + 1
    first, end = lcps.left_end(row, d), lcps.right_end(row, d)

    upper = np.maximum(d - 1, 0)
    owner = np.where(upper > shared[row], row, lcps.left_end(row, upper))
    parent = np.where(d > 0, start[owner] + upper - shared[owner] - 1, -1)
    new = (d > seen[row]) & (d > 0)
    children = np.bincount(parent[new], minlength=len(d))

    def sums(values):
        added = np.append(0, np.cumsum(values))
        return added[end] - added[first]

    whole = total[at + length]
    leaf = np.append(shared[1:], after) < length
    convs = sums(copies)
    # All bytes from this turn on, less those of each distinct node once.
    above = total[at[row] + upper]
    once = sums(whole - total[at + np.maximum(seen, 0)])
    once += total[at[row] + np.maximum(seen[row], 0)] - total[at[row] + np.maximum(seen[row], upper)]
    saved = sums(copies * whole) - convs * above - once

    opened = ((first == 0) & (before >= d)) | ((end == m) & (after >= d))
    names = np.full(len(d), None, object)
    for i, depth, crosses in ((0, before, first == 0), (m - 1, after, end == m)):
        crossed = np.flatnonzero(crosses & (depth >= d))
        of_border = prefix_names(keys[i], max(depth, 0))
        names[crossed] = [of_border[k] for k in d[crossed]]
    ids = SparseTable(least_ids).least(first, end)
    ended = np.full(len(d), None, object)
    ended[start[1:] - 1] = ends
    inside = (parent >= 0) & ~opened[parent]
    return pa.RecordBatch.from_arrays([
        pa.array(names, pa.binary()),
        pa.array(np.where((parent >= 0) & ~inside, names[parent], None), pa.binary()),
        pa.array(opened), pa.array(ids), pa.array(d),
        pa.array(ids[parent], mask=~inside), pa.array(convs), pa.array(children),
        pa.array(sums(leaf.astype(np.int64))), pa.array(saved), pa.array(ended, pa.string())],
        names=[c.split()[0] for c in PARTS.split(", ")])


def named_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, key)``: the names of each conversation's turns in order, joined."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.concat(F.lower(F.lpad(F.hex(F.octet_length(text)), SIZE_DIGITS, "0")),
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    named = turns.where("conv_id is not null").select("conv_id", F.struct("turn", name.alias("name")).alias("t"))
    names = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["name"])
    return named.groupBy("conv_id").agg(F.array_join(names, "").alias("key"))


def distinct_conversations(batches):
    """``(key, copies, conv_id, ends)`` of equal conversations, from sorted (key, conv_id).

    ``conv_id`` is the smallest of them and ``ends`` the SHA-256 of all, joined by commas.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[0]):
        least = next(own)[1]
        digest, copies = hashlib.sha256(str(least).encode()), 1
        for _, conv_id in own:
            digest.update(f",{conv_id}".encode())
            copies += 1
        yield key, copies, least, digest.hexdigest()


def sorted_conversations(named: DataFrame) -> DataFrame:
    """Distinct conversations, dealt into parts that follow each other in sorted order."""

    def distinct(batches):
        for group in batched(distinct_conversations(batches), OUTPUT_ROWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*group)], names=["key", "copies", "conv_id", "ends"])

    ranges = named.repartitionByRange(shuffle_partitions(named.sparkSession), "key")
    found = ranges.sortWithinPartitions("key", "conv_id").select("key", "conv_id").mapInArrow(
        distinct, "key string, copies bigint, conv_id bigint, ends string")
    # A table on disk, since the borders would not be the same if they were drawn again.
    return stored(found.withColumn("part", F.spark_partition_id()), "conversations")


def border_turns(conversations: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, the turns that it shares with the parts before and after it."""
    ends = conversations.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    borders, last, before = {}, None, -1
    for row in ends.orderBy("part").toLocalIterator():
        if last is not None:
            before = common_turns(last.last, row.first)
            borders[last.part] = (borders[last.part][0], before)
        borders[row.part] = (before, -1)
        last = row
    return borders


def runs(batches):
    """``(part, columns)`` of runs of one part, in order."""
    for step in steps(batches, "key", RUN_BYTES):
        part = step.column("part").to_numpy()
        edges = [0, *np.flatnonzero(part[1:] != part[:-1]) + 1, len(part)]
        for first, end in pairwise(edges):
            own = step.slice(first, end - first)
            yield int(part[first]), own.column("key").to_pylist(), own


def trie_parts(conversations: DataFrame) -> DataFrame:
    """The nodes of each run, as rows of ``PARTS``."""
    borders = border_turns(conversations)

    def nodes(batches):
        last = None
        for run, following in pairwise(chain(runs(batches), [None])):
            part, keys, own = run
            before, after = borders[part]
            if last and last[0] == part:
                before = common_turns(last[1][-1], keys[0])
            if following and following[0] == part:
                after = common_turns(keys[-1], following[1][0])
            yield run_nodes(keys, own.column("copies").to_numpy(), own.column("conv_id").to_numpy(),
                            own.column("ends").to_pylist(), before, after)
            last = run

    return conversations.repartition("part").sortWithinPartitions("part", "key").mapInArrow(
        nodes, PARTS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` may name further ones
    that have no turns.  Returns ``conv_id`` (the smallest one that begins so), ``depth``
    in turns, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (bytes that need no second computation if each node's
    text is computed once for all its conversations, summed over the subtree) and
    ``ends_sha256`` of the conversations that end here.

    Rows of one turn stand in the order of the size and hash of their content, those
    without turn first.  A null role or text counts as empty.  Rows without ``conv_id``
    are left out, and a table without conversations has no nodes.
    """
    named = named_conversations(turns)
    if conversations is not None:
        without = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            named, "conv_id", "left_anti")
        named = named.unionByName(without.withColumn("key", F.lit("")))
    parts = stored(trie_parts(sorted_conversations(named)), "trie")
    added = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    crossing = stored(parts.where("open").groupBy("name", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"),
        *(F.sum(c).alias(c) for c in added), F.max("ends_sha256").alias("ends_sha256")), "crossing")
    above = bounded_broadcast(crossing.select(
        F.col("name").alias("parent"), F.col("conv_id").alias("crossing_parent")))
    nodes = parts.where("not open").unionByName(crossing, allowMissingColumns=True)
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "crossing_parent").alias("parent_conv_id"),
        *added, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
