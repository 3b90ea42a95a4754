"""Packing of tokenized documents into sequences of one fixed length.

How many pieces of each length there are is a histogram of at most
``capacity`` numbers, whatever the size of the corpus.  A configuration is a set
of lengths that fit one sequence together.  Which configurations to use, and how
often, is a linear program over the histogram.  It is solved by multiplicative
weights: lengths that are still badly covered gain in price, and a knapsack over
the prices gives the next configuration.  The rounded solution covers nearly all
pieces; the few left over go, longest first, where they fit best.

The corpus itself is never gathered: each piece finds its sequence from its
length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockrate.llm.encoding import END_ID, default_tokenizer, encoded_steps
from blockrate.llm.tables import read_table, stored

SEQUENCE_TOKENS = 1024
PRICE_ROUNDS = 400
STEP = 0.1

Configuration = dict[int, int]


def best_configuration(prices: np.ndarray, capacity: int) -> Configuration:
    """The lengths, with repeats, of highest total price that fit ``capacity``."""
    lengths = np.flatnonzero(prices)
    value = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    own = prices[lengths]
    for room in range(1, capacity + 1):
        n = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if n:
            totals = value[room - lengths[:n]] + own[:n]
            k = int(totals.argmax())
            if totals[k] > value[room]:
                value[room], taken[room] = totals[k], lengths[k]
    found: Configuration = {}
    room = capacity
    while room > 0:
        length = int(taken[room])
        if length:
            found[length] = found.get(length, 0) + 1
        room -= length or 1
    return found


def fractional_solution(counts: np.ndarray, capacity: int,
                        rounds: int = PRICE_ROUNDS) -> list[tuple[Configuration, float]]:
    """Configurations with the share of the covering that each one carries."""
    present = counts > 0
    covered = np.zeros(len(counts))
    used: dict[tuple, float] = {}
    for _ in range(rounds):
        prices = np.where(present, np.exp(-(covered - covered[present].min()))
                          / np.maximum(counts, 1), 0.0)
        chosen = best_configuration(prices, capacity)
        times = STEP * min(counts[n] / k for n, k in chosen.items())
        for length, k in chosen.items():
            covered[length] += times * k / counts[length] / STEP
        key = tuple(sorted(chosen.items(), reverse=True))
        used[key] = used.get(key, 0.0) + times / STEP
    scale = covered[present].mean()
    return [(dict(key), times / scale) for key, times in used.items()]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how often to fill each, covering ``counts`` exactly.

    ``counts[n]`` is the number of pieces of length ``n``.
    """
    left = counts.astype(np.int64).copy()
    plan = []
    full = int(left[capacity])
    if full:
        plan.append(({capacity: 1}, full))
        left[capacity] = 0
    if left.any():
        solution = fractional_solution(left.astype(float), capacity)
        for chosen, share in sorted(solution, key=lambda x: -x[1]):
            times = min(int(share), *(int(left[n]) // k for n, k in chosen.items()))
            if times:
                plan.append((chosen, times))
                for length, k in chosen.items():
                    left[length] -= times * k
    while left.any():
        room, chosen = capacity, {}
        lengths = np.flatnonzero(left)
        while (n := int(np.searchsorted(lengths, room, side="right"))):
            length = int(lengths[n - 1])
            k = min(room // length, int(left[length]))
            chosen[length] = k
            room -= k * length
            lengths = lengths[:n - 1]
        times = min(int(left[n]) // k for n, k in chosen.items())
        plan.append((chosen, times))
        for length, k in chosen.items():
            left[length] -= times * k
    return plan


def seats(plan: list[tuple[Configuration, int]], shift: int) -> dict[str, np.ndarray]:
    """Runs of ranks within each length, with the sequences and offsets they take."""
    rows = []
    taken: dict[int, int] = {}
    sequence = 0
    for chosen, times in plan:
        offset = 0
        for length, k in sorted(chosen.items(), reverse=True):
            first = taken.get(length, 0)
            rows.append(((length << shift) + first, first, k, sequence, offset))
            taken[length] = first + k * times
            offset += k * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("key", "first", "each", "sequence", "offset"), table.T))


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Encode whole texts, add the end id and cut what is longer than ``capacity``.

    Only the first piece of a cut document is shorter.  ``rank`` counts the
    pieces of the same length that one task made before.
    """

    def cut(batches):
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for step, found in encoded_steps(batches, tokenizer):
            rows = []
            for name, ids in zip(step.column(0).to_pylist(), found):
                ids = np.append(ids, END_ID).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((part, name, piece, s, e - s, zlib.crc32(ids[s:e]), seen[e - s]))
                    seen[e - s] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("rank", pa.int64())])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "part int, doc_id bigint, piece int, start bigint, length bigint, "
             "ids_crc32 bigint, rank bigint")


def pack_documents(docs: DataFrame, tokenizer: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document with its sequence and place there.

    A null or empty text is a piece of one end id.  Repeated rows are packed
    each on their own.  An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity), "pieces")
    counted = pieces.groupBy("part", "length").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    shift = 48
    table = seats(plan_sequences(histogram, capacity), shift)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = pieces.join(
        counted.select("part", "length",
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")),
        ["part", "length"])

    def seat(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() + batch.column("before").to_numpy()
            row = np.searchsorted(table["key"], (length << shift) + rank, side="right") - 1
            nth = rank - table["first"][row]
            each = table["each"][row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 pa.array(table["sequence"][row] + nth // each),
                 pa.array(table["offset"][row] + nth % each * length)],
                names=[*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.mapInArrow(seat, "doc_id bigint, piece int, start bigint, length bigint, "
                                   "ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer or default_tokenizer())
