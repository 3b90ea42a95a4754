"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their text, so that equal texts stand together,
and then by ``doc_id``.  Splitters between shards are found by counting: each
round sums the exact bytes between candidate keys around every splitter and
narrows it to the gap that holds its target.  When all splitters are exact or
within the tolerance, the rows move to their shards in one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from blockrate.llm.tables import read_table, shuffle_partitions

SHARDS = 16
# Candidate keys that a round tries, shared by the splitters that are still open.
PROBES = 128
# Share of a shard's size by which a splitter may miss its target.
TOLERANCE = 0.001
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def text_size() -> F.Column:
    """UTF-8 bytes of the text, none for null, and one for its end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _interval(key: F.Column, bounds: list[int], first: int = 0) -> F.Column:
    """How many bounds are at or below the key, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < F.lit(bounds[middle]), _interval(key, bounds[:middle], first)).otherwise(
        _interval(key, bounds[middle + 1:], first + middle + 1))


def splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which the shards begin, the first one aside.

    ``keyed`` has ``key`` and ``size``.  Only sums between candidate keys come
    to the driver, about ``PROBES`` in each round.
    """
    total, lowest, highest = keyed.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if not total or shards < 2:
        return []
    targets = [total * i // shards for i in range(1, shards)]
    # Around each target: keys with the bytes below them, and the rows between.
    spans = [((lowest, 0), (highest + 1, total), total) for _ in targets]
    slack = tolerance * total / shards

    def is_open(span, target):
        (low, less), (high, more), rows = span
        return rows > 1 and high - low > 1 and min(target - less, more - target) > slack

    while wanted := {s for s, t in zip(spans, targets) if is_open(s, t)}:
        each = max(2, PROBES // len(wanted))
        probes = sorted({low + (high - low) * i // each
                         for (low, _), (high, _), _ in wanted for i in range(each + 1)})
        sums = {gap: (n, rows) for gap, n, rows in keyed.groupBy(
            _interval(F.col("key"), probes).alias("gap")).agg(
            F.sum("size"), F.count("*")).collect()}
        below, gaps = sums.get(0, (0, 0))[0], []
        for i, (low, high) in enumerate(zip(probes, probes[1:]), start=1):
            size, rows = sums.get(i, (0, 0))
            gaps.append(((low, below), (high, below + size), rows))
            below += size
        spans = [next((g for g in gaps if g[0][1] <= target < g[1][1]), span)
                 if span in wanted else span for span, target in zip(spans, targets)]
    return [min(span[:2], key=lambda x: abs(x[1] - target))[0]
            for span, target in zip(spans, targets)]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, shards near equal in bytes.

    Rows are never cut, so shards can differ by the size of one row.  Equal texts
    share a shard unless a boundary falls within their group; large groups must
    be split for the sizes to be equal.  ``slot`` numbers the rows of a shard
    from 0 without gaps.  Null texts count as one byte, repeated rows each on
    their own; an empty table stays empty.  Earlier columns of these names go.
    """
    docs = docs.drop("size", "shard", "slot")
    # The upper bits order by text, the lower ones spread the rows of one text.
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    row_key = F.xxhash64("doc_id", F.lit("row"))
    key = F.shiftleft(F.shiftright(text_key, 28), 28) + F.shiftrightunsigned(row_key, 36)
    rows = docs.withColumn("size", text_size()).withColumn("shard_key_", key)
    keyed = rows.select(F.col("shard_key_").alias("key"), "size").persist()
    bounds = splitters(keyed, shards)
    keyed.unpersist()
    lanes = max(1, shuffle_partitions(docs.sparkSession) // shards)
    lane = F.pmod(F.xxhash64("shard_key_", F.lit("lane")), F.lit(lanes)).cast("int")
    rows = rows.withColumn("shard", _interval(F.col("shard_key_"), bounds)).withColumn("lane_", lane)
    counts = {(s, k): n for s, k, n in rows.groupBy("shard", "lane_").count().collect()}
    before, starts = {}, []
    for place, n in sorted(counts.items()):
        starts += [F.lit(place[0] * lanes + place[1]), F.lit(before.get(place[0], 0))]
        before[place[0]] = before.get(place[0], 0) + n
    own = Window.partitionBy("shard", "lane_").orderBy("shard_key_")
    start = F.create_map(*starts)[F.col("shard") * lanes + F.col("lane_")] if starts else F.lit(0)
    slot = F.row_number().over(own) - 1 + start
    return rows.withColumn("slot", slot.cast("long")).drop("shard_key_", "lane_")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal size."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
