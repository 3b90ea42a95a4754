"""Near duplicates by an inverted join over MinHash coordinates.

Each text becomes its set of word shingles, and each set a signature of 32
minima.  A signature is posted under its (coordinate, value) pairs.  Linked sets
agree in a number of coordinates that follows from the resemblance asked for (16
for 0.85, 13 for 0.80), except with a chance below one in a million.  So they must
meet within the rarest pairs of either one, and only those are posted; a pair that
nothing else shares is skipped.

Sets that are equal count once.  Of a large group of near copies not all pairs
are tried.  All sets of a posting list are first compared with its hub, the one
that the others were most likely made from.  What most of them have in common
makes up the group's centre, and each set is reduced to the shingles in which it
differs from the centre.  Two sets that differ little from it are linked for
certain; one star around the nearest set holds all such links.  Any other linked
pair must share some of its differences, the more the further it is from the
centre.  Only pairs that meet early enough in their rarest differences are
compared, and every link of theirs is confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.components import components
from blockrate.llm.tables import read_table, steps, stored
from blockrate.llm.words import mixed, shingle_sets, words_of

COORDINATES = 32
# Largest chance that a linked pair agrees in fewer coordinates than are asked for.
MISSED = 1e-6
# Links join sets whose intersection is this share, in percent, of their union.
RESEMBLANCE = 85

_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * 2 + 1


def least_matches(resemblance: int) -> int:
    """Coordinates in which a pair of this resemblance agrees at least, but for ``MISSED``."""
    share, chance = resemblance / 100, 0.0
    for n in range(COORDINATES):
        chance += math.comb(COORDINATES, n) * share**n * (1 - share)**(COORDINATES - n)
        if chance >= MISSED:
            return max(1, n)
    return COORDINATES


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal for equal sets, 0 for the empty one."""
    if not len(shingles):
        return 0
    total = mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64))
    return int(total.view(np.int64)[0])


def signatures(docs: DataFrame) -> DataFrame:
    """Size, name and signature of the shingle set of each whole text."""

    def sign(batches):
        for step in steps(batches):
            sets = shingle_sets(words_of(step.column(1), fold_case=True))
            sizes = np.array([len(s) for s in sets], np.int64)
            full = sizes > 0
            minima = np.zeros((len(sets), COORDINATES), np.uint32)
            if full.any():
                joined = np.concatenate(sets)
                first = (np.cumsum(sizes) - sizes)[full]
                for k, factor in enumerate(_FACTORS):
                    minima[full, k] = np.minimum.reduceat(
                        (joined * factor) >> np.uint64(32), first).astype(np.uint32)
            flat = pa.array(minima.view(np.int32).ravel())
            offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [step.column(0), pa.array(sizes), pa.array([set_name(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(offsets, flat)],
                names=["doc_id", "n_shingles", "node", "signature"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, node bigint, signature array<int>")


def postings(signed: DataFrame, resemblance: int = RESEMBLANCE) -> DataFrame:
    """``(key, level, node, central)`` for the rarest keys of each distinct set, without lone keys.

    ``central`` adds up how many sets share each of the set's keys: among edited
    copies of one text it is highest for the text that they were made from.
    Linked sets are of like size: each set stands at two neighbouring levels of
    size, and two linked ones have a level in common.
    """
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.first("signature").alias("signature"), F.first("n_shingles").alias("size"))
    level = F.floor(F.log("size") / max(math.log(100 / resemblance), 0.01) * (1 - 1e-9))
    posted = nodes.select("node", F.posexplode("signature")).select(
        "node", (F.shiftleft(F.col("pos").cast("long"), 32)
                 + F.col("col").cast("long")).alias("key"))
    shared = posted.groupBy("key").count().where("count > 1")
    by_node = posted.join(shared, "key").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys"),
        F.sum("count").alias("central"))
    matches = least_matches(resemblance)
    # Lone keys are the rarest and take their part of the prefix.
    prefix = F.expr(f"slice(keys, 1, size(keys) - {matches - 1})")
    rarest = by_node.where(F.size("keys") >= matches).select(
        "node", "central", F.explode(prefix).alias("k"))
    levels = nodes.select("node", F.explode(F.array(level, level + 1)).alias("level"))
    return rarest.join(levels, "node").select("k.key", "level", "node", "central")


def full_sets(docs: DataFrame, signed: DataFrame, posted: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the posted sets, made anew from their texts."""
    wanted = signed.join(posted.select("node").distinct(), "node", "left_semi").groupBy(
        "node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()

    def make(batches):
        for step in steps(batches):
            sets = shingle_sets(words_of(step.column(0), fold_case=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_name(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    texts = docs.join(wanted, "doc_id", "left_semi").select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(make, "node bigint, shingles binary").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, resemblance: int) -> DataFrame:
    """The pairs (a, b) whose full sets meet the resemblance."""

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                x = np.frombuffer(a.as_buffer(), np.uint64)
                y = np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= resemblance * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.toDF(k, f"of_{k}") for k in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(
        compare, "a bigint, b bigint")


def against_hubs(pairs: DataFrame, sets: DataFrame, resemblance: int) -> DataFrame:
    """Whether each ``node`` is linked with its ``hub``, and the shingles only one of them has."""

    def compare(batches):
        for batch in batches:
            sizes, linked, differs = [], [], []
            for a, b in zip(batch.column("own"), batch.column("central")):
                x = np.frombuffer(a.as_buffer(), np.uint64)
                y = np.frombuffer(b.as_buffer(), np.uint64)
                apart = np.setxor1d(x, y, assume_unique=True)
                sizes.append(len(x))
                linked.append((100 + resemblance) * len(apart)
                              <= (100 - resemblance) * (len(x) + len(y)))
                differs.append(apart.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["node", "hub"]).columns, pa.array(sizes, pa.int64()),
                 pa.array(linked, pa.bool_()), pa.array(differs, pa.list_(pa.int64()))],
                names=["node", "hub", "size", "linked", "differs"])

    own, central = sets.toDF("node", "own"), sets.toDF("hub", "central")
    return pairs.join(own, "node").join(central, "hub").mapInArrow(
        compare, "node bigint, hub bigint, size bigint, linked boolean, differs array<bigint>")


def around_centres(met: DataFrame, resemblance: int) -> DataFrame:
    """``hub, node, size, slack, keys``: each set by its differences from the group's centre.

    The centre is the hub, changed wherever most sets of the group differ from it.
    Sets x and y are linked if they differ in at most (100 - r) / (100 + r) of the
    sum of their sizes, r being the resemblance.  ``slack`` is a set's part of that
    bound less its own differences, times 100 + r: a sum of 0 or more proves a link.
    ``keys`` holds the differences that another set shares, the rarest first.
    """
    counts = met.select("hub", F.explode("differs").alias("shingle")).groupBy(
        "hub", "shingle").count().join(met.groupBy("hub").agg(F.count("*").alias("n")), "hub")
    # Fewer than two such shingles for each one in which a set differs on average.
    usual = counts.where("2 * count > n").groupBy("hub").agg(
        F.collect_list("shingle").alias("usual"))
    placed = met.join(usual, "hub", "left").withColumn("differs", F.when(
        F.col("usual").isNull(), F.col("differs")).otherwise(F.concat(
            F.array_except("differs", "usual"), F.array_except("usual", "differs"))))
    shared = counts.select("hub", "shingle", F.when(
        F.expr("2 * count > n"), F.expr("n - count")).otherwise(F.col("count")).alias("count")).where(
        "count > 1")
    keys = placed.select("hub", "node", F.explode("differs").alias("shingle")).join(
        shared, ["hub", "shingle"]).groupBy("hub", "node").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("keys"))
    slack = (100 - resemblance) * F.col("size") - (100 + resemblance) * F.size("differs")
    return placed.select("hub", "node", "size", slack.alias("slack")).join(
        keys, ["hub", "node"], "left")


def certain_links(placed: DataFrame) -> DataFrame:
    """Links (a, b) that the distance from the centre proves, as stars around the nearest set."""
    nearest = placed.groupBy("hub").agg(F.max(F.struct("slack", "node")).alias("best"))
    return placed.join(nearest, "hub").where("slack + best.slack >= 0 and node != best.node").select(
        F.col("node").alias("a"), F.col("best.node").alias("b"))


def remaining_pairs(placed: DataFrame, groups: DataFrame, resemblance: int) -> DataFrame:
    """Pairs (a, b) of different groups that may share enough of their differences."""
    both = 100 + resemblance
    # ``rest`` counts the shared differences from this one on.  A partner is at most
    # 100 / r times as large, so a set far from the centre needs many in common.
    posted = placed.where("keys is not null").join(groups, "node", "left").select(
        "hub", "node", "slack", "size", F.coalesce("component", "node").alias("component"),
        F.size("keys").alias("n_keys"), F.posexplode("keys").alias("at", "key")).select(
        "hub", "key.shingle", "size", F.struct(
            "node", "component", "slack", (F.col("n_keys") - F.col("at")).alias("rest")).alias("x"))
    posted = posted.where(resemblance * (both * F.col("x.rest") + F.col("x.slack"))
                          + 100 * (100 - resemblance) * F.col("size") >= 0).drop("size")
    met = posted.join(posted.withColumnRenamed("x", "y"), ["hub", "shingle"]).where(
        "x.node < y.node and x.component != y.component").where(
        2 * both * F.least("x.rest", "y.rest") + F.col("x.slack") + F.col("y.slack") >= 0)
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def linked_groups(posted: DataFrame, sets: DataFrame, resemblance: int) -> DataFrame:
    """``(node, component)`` of the sets that have a link."""
    rank = F.struct(-F.col("central"), "node")
    hubs = posted.groupBy("key", "level").agg(F.min_by("node", rank).alias("hub"))
    pairs = posted.join(hubs, ["key", "level"]).where("node != hub").select("node", "hub").distinct()
    met = stored(against_hubs(pairs, sets, resemblance), "met")
    placed = stored(around_centres(met, resemblance), "placed")
    links = met.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b")).union(
        certain_links(placed))
    others = stored(remaining_pairs(placed, components(links), resemblance), "pairs")
    return components(links.union(stored(confirmed(others, sets, resemblance), "links")))


def near_duplicate_groups(docs: DataFrame, resemblance: int = RESEMBLANCE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    that are null or without words are linked with nothing; a row without
    ``doc_id`` is kept.  Of repeated rows all are kept or none.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signatures(docs), "signatures")
    posted = stored(postings(signed, resemblance), "postings")
    groups = None
    if not posted.isEmpty():
        groups = linked_groups(posted, stored(full_sets(docs, signed, posted), "sets"), resemblance)
    rows = signed.drop("signature")
    if groups is None:
        rows = rows.withColumn("component", F.col("node"))
    else:
        rows = rows.join(groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    least = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    alone = F.col("n_shingles") == 0
    rows = rows.join(least, "component", "left").withColumn(
        "component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("least")))
    return rows.select("doc_id", "n_shingles", "component_id",
                       F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, resemblance: int = RESEMBLANCE) -> DataFrame:
    """``docs`` with the first document of each near-duplicate group only."""
    dropped = near_duplicate_groups(docs, resemblance).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
