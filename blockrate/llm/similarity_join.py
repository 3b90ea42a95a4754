"""Exact similarity join of texts by their word shingles, over grouped prefixes.

Two sets whose intersection is a given share of their union have many of their shingles
in common early in any fixed order.  So the first part of each set in the order of its
hashes, the prefix, is enough to find its partners.  Sets of one size with the same prefix
form a group.  Linked groups share a known number of the shingles in their prefixes, so
they must meet within the rarest of these, and only those are posted.  Most texts share too
little with any other and leave here.

Then each group is expanded to its members, and every link is confirmed on the full sets.
Of a large group of near copies not all pairs are tried.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.near_duplicates import full_sets, linked_groups, set_name
from blockrate.llm.tables import read_table, steps, stored
from blockrate.llm.words import shingle_sets, words_of

# Links join sets whose intersection is this share, in percent, of their union.
RESEMBLANCE = 80
# Shingles that linked sets share in their prefixes, in percent of the smaller set's size.
COMMON = 10


def prefix_size(size, resemblance: int):
    """Length of a set's prefix: it holds the first ``COMMON`` percent of what a link shares."""
    unshared = size - (size * resemblance + 99) // 100
    return unshared + np.maximum(1, size * COMMON // 100)


def prefixes(docs: DataFrame, resemblance: int) -> DataFrame:
    """Size, name, group and prefix of each whole text's set."""

    def sign(batches):
        for step in steps(batches):
            sets = shingle_sets(words_of(step.column(1), fold_case=True))
            sizes = np.array([len(s) for s in sets], np.int64)
            firsts = [s[:n] for s, n in zip(sets, prefix_size(sizes, resemblance))]
            group = [set_name(np.append(f, np.uint64(n))) for f, n in zip(firsts, sizes)]
            yield pa.RecordBatch.from_arrays(
                [step.column(0), pa.array(sizes), pa.array([set_name(s) for s in sets], pa.int64()),
                 pa.array(group, pa.int64()),
                 pa.array([f.view(np.int64) for f in firsts], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "group", "prefix"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, node bigint, group bigint, prefix array<bigint>")


def rarest_keys(signed: DataFrame, resemblance: int) -> DataFrame:
    """``(key, level, group, central)``: groups posted under the rarest shingles of their prefixes.

    Shingles of one group only are left out, though they take their part of the rarest
    ones.  Linked sets are of like size: each group stands at two neighbouring levels, and
    two linked ones have a level in common.  ``central`` adds up how many sets share each
    of the group's shingles.
    """
    posted = signed.select("group", F.explode("prefix").alias("key"))
    sizes = signed.groupBy("group").agg(F.first("n_shingles").alias("size"))
    counts = posted.groupBy("key").agg(
        F.count("*").alias("count"), F.min("group").alias("a"), F.max("group").alias("b")).where(
        "a < b").select("key", "count")
    # Repeated texts post the same shingles, so these are gathered as sets.
    groups = posted.join(counts, "key").groupBy("group").agg(
        F.sort_array(F.collect_set(F.struct("count", "key"))).alias("keys")).join(sizes, "group")
    smallest = F.ceil(F.col("size") * resemblance / 100)
    matches = F.greatest(F.lit(1), F.floor(smallest * COMMON / 100))
    level = size_level(F.col("size"), resemblance)
    central = F.aggregate("keys", F.lit(0).cast("long"), lambda n, k: n + k["count"])
    return groups.where(F.size("keys") >= matches).select(
        "group", central.alias("central"), F.array(level, level + 1).alias("levels"),
        F.explode(F.slice("keys", F.lit(1), (F.size("keys") - matches + 1).cast("int"))).alias("k")
    ).select("k.key", F.explode("levels").alias("level"), "group", "central")


def members_posted(posted: DataFrame, signed: DataFrame) -> DataFrame:
    """``(key, level, node, central)`` of the sets in the posted groups.

    The sets of a group also meet under its own name, whether or not it meets another.
    """
    members = signed.where("n_shingles > 0").select("group", "node").distinct()
    several = members.groupBy("group").agg(F.min("node").alias("a"), F.max("node").alias("b")).where(
        "a < b").select("group")
    own = several.select(F.col("group").alias("key"), F.lit(0).cast("long").alias("level"), "group",
                         F.lit(0).cast("long").alias("central"))
    return posted.unionByName(own).join(members, "group").select("key", "level", "node", "central")


def size_level(size: Column, resemblance: int) -> Column:
    """Levels so wide that sizes of linked sets differ by one level at most."""
    return F.floor(F.log(size) / max(math.log(100 / resemblance), 0.01) * (1 - 1e-9))


def similar_documents(docs: DataFrame, resemblance: int = RESEMBLANCE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included.  Texts that are null or without words are linked with nothing.  Rows
    without ``doc_id`` link others, but have none themselves to be named by.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(prefixes(docs, resemblance), "prefixes")
    groups = stored(rarest_keys(signed, resemblance), "groups")
    posted = stored(members_posted(groups, signed), "postings")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    if not posted.isEmpty():
        sets = stored(full_sets(docs, signed, posted), "sets")
        nodes = nodes.join(linked_groups(posted, sets, resemblance), "node", "left")
        least = nodes.where("component is not null").groupBy("component").agg(
            F.min("least").alias("of_component"))
        nodes = nodes.join(least, "component", "left").select(
            "node", F.coalesce("of_component", "least").alias("least"))
    return signed.join(nodes, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(
            F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
