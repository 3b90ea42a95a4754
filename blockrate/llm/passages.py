"""Removal of passages that stand earlier in the corpus.

Every text is cut into non-overlapping reference blocks of ten words, and every
run of ten words of every text probes them.  A repeat of twenty words or more
holds a whole reference block of its first occurrence, so both occurrences have
a hit within them.  Hits are then extended: the twenty-word windows around them
are compared over all texts, and adjoining repeated windows make up the maximal
repeats, which are removed everywhere but where they stand first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockrate.llm import dealing
from blockrate.llm.dealing import Entries
from blockrate.llm.tables import read_table, shuffle_partitions, steps, stored
from blockrate.llm.words import Words, windows, words_of

BLOCK = 10
WINDOW = 20
# Text bytes whose runs of words are in memory at a time.
STEP_BYTES = 2 << 20


def _starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, text, place in the text) of each run of ``size`` words within a text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    word = np.arange(len(text))
    fits = word + size <= words.first[1:][text]
    word, text = word[fits], text[fits]
    return word, text, word - words.first[text]


def probes(rows: DataFrame, slices: int) -> DataFrame:
    """Deal every ten-word run of every text; those on the grid are reference blocks."""

    def make(batches):
        for step in steps(batches, size=STEP_BYTES):
            owners = step.column(0).to_numpy()
            words = words_of(step.column(1))
            hashes = windows(words.hashes(), BLOCK)
            word, text, place = _starts(words, BLOCK)
            long_enough = np.diff(words.first)[text] >= WINDOW
            word, text, place = word[long_enough], text[long_enough], place[long_enough]
            entries = Entries(owners[text], place, hashes[word], place % BLOCK == 0)
            order = np.argsort(entries.hash)
            first, sizes = dealing.groups_of(entries.hash[order])
            blocks = np.logical_or.reduceat(entries.mark[order], first) if len(first) else first
            # What repeats within the step is a hit already; one entry stands for all.
            repeated = np.zeros(len(word), bool)
            repeated[order] = np.repeat(sizes > 1, sizes)
            entries.mark[order[first]] = blocks
            sent = np.zeros(len(word), bool)
            sent[order[first]] = True
            yield dealing.deal(entries.take(repeated), slices, found=True)
            yield short_hashes(dealing.deal(entries.take(sent), slices))

    def short_hashes(dealt):
        """Keep half of each hash: a false hit only costs one more comparison."""
        half = [np.frombuffer(x.as_buffer(), np.uint32)[1::2].tobytes() for x in dealt.column(4)]
        return dealt.set_column(4, "hashes", pa.array(half, pa.binary()))

    return rows.select("row_", "text").mapInArrow(make, dealing.DEALT_SCHEMA)


def hits(entries: Entries) -> np.ndarray:
    """Entries whose hash a reference block and another place share."""
    first, sizes = dealing.groups_of(entries.hash)
    return np.repeat((sizes > 1) & np.logical_or.reduceat(entries.mark, first), sizes)


def extended(texts: DataFrame, slices: int) -> DataFrame:
    """Deal the twenty-word windows that hold a hit."""

    def make(batches):
        for step in steps(batches, size=STEP_BYTES):
            owners = step.column(0).to_numpy()
            words = words_of(step.column(1))
            hashes = windows(words.hashes(), WINDOW)
            near = np.zeros(len(words.starts) + 1, np.int64)
            for first, found in zip(words.first, step.column(2).to_pylist()):
                places = np.frombuffer(found, "<i4") + first
                np.add.at(near, np.maximum(places - (WINDOW - BLOCK), first), 1)
                np.add.at(near, places + 1, -1)
            word, text, place = _starts(words, WINDOW)
            held = np.cumsum(near)[word] > 0
            word, text, place = word[held], text[held], place[held]
            entries = Entries(owners[text], place, hashes[word], np.zeros(len(word), bool))
            # Only the first of equal windows in a step can stand first of all.
            repeated = later(entries)
            yield dealing.deal(entries.take(repeated), slices, found=True)
            yield dealing.deal(entries.take(~repeated), slices)

    return texts.select("line", "text", "places").mapInArrow(make, dealing.DEALT_SCHEMA)


def later(entries: Entries) -> np.ndarray:
    """All entries of a hash but the one that stands first."""
    order = np.lexsort((entries.place, entries.owner, entries.hash))
    first, _ = dealing.groups_of(entries.hash[order])
    chosen = np.ones(len(order), bool)
    chosen[order[first]] = False
    return chosen


@F.arrow_udf(T.StructType().add("text", "string").add("removed", "long"))
def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the words of its later windows, and how many those were."""
    repeats = places.is_valid()
    changed = pa.RecordBatch.from_arrays(
        [texts.filter(repeats), places.filter(repeats)], names=["text", "places"])
    kept, removed = [], []
    for step in steps([changed], size=STEP_BYTES):
        words = words_of(step.column(0))
        for s, e, found in zip(words.first, words.first[1:], step.column(1).to_pylist()):
            change = np.zeros(e - s + 1, np.int64)
            places = np.frombuffer(found, "<i4")
            np.add.at(change, places, 1)
            np.add.at(change, places + WINDOW, -1)
            keep = np.flatnonzero(np.cumsum(change[:-1]) == 0) + s
            kept.append(" ".join(words.data[a:b].tobytes().decode()
                                 for a, b in zip(words.starts[keep], words.ends[keep])))
            removed.append(e - s - len(keep))
    none = pa.array(np.zeros(len(texts), np.int64))
    return pa.StructArray.from_arrays(
        [pc.replace_with_mask(texts, repeats, pa.array(kept, texts.type)),
         pc.replace_with_mask(none, repeats, pa.array(removed, pa.int64()))],
        names=["text", "removed"])


def in_order(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``found`` by ``row_``, with ``line`` ascending in the order of ``doc_id``."""
    ids = rows.select("row_", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order_")).distinct()
    return found.withColumnRenamed("owner", "row_").join(ids, "row_").repartitionByRange(
        shuffle_partitions(rows.sparkSession), "order_", "row_").sortWithinPartitions(
        "order_", "row_").select("row_", "places", F.monotonically_increasing_id().alias("line"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_removed`` words.

    A word goes if a window of 20 words that holds it also starts earlier: in a
    row of smaller ``doc_id``, or earlier in the same text.  The other words of
    such a text are joined by single spaces; texts without a repeat stay as they
    are, null included.  Rows without ``doc_id`` stand last, rows that share one
    in a fixed order, and wholly equal rows count as one.  An earlier
    column ``n_removed`` goes.
    """
    docs = docs.drop("n_removed")
    rows = docs.withColumn("row_", F.xxhash64("doc_id", "text"))
    texts = rows.select("row_", "text").where("text is not null")
    slices = dealing.slices_for(texts)
    found = stored(dealing.joined_places(dealing.decide(probes(texts, slices), slices, hits)), "hits")
    lines = stored(in_order(found, rows), "lines")
    near = texts.join(lines, "row_").dropDuplicates(["row_"])
    repeats = dealing.joined_places(dealing.decide(extended(near, slices), slices, later))
    repeats = stored(lines.drop("places").join(repeats, F.col("line") == F.col("owner")).select(
        "row_", "places"), "repeats")
    done = rows.join(repeats, "row_", "left").withColumn("cut_", cut("text", "places"))
    return done.select(*(F.col("cut_.text").alias(c) if c == "text" else F.col(c)
                         for c in docs.columns), F.col("cut_.removed").alias("n_removed"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    kept = remove_repeated_passages(docs).withColumn("kept", F.trim(text))
    gaps = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" "), F.lit("")))
    return kept.select(
        "doc_id", (F.when(F.col("kept") == "", 0).otherwise(gaps + 1) + F.col("n_removed")).alias(
            "n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
