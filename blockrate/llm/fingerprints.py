"""Document fingerprints: the smallest shingle hashes of each text.

A fingerprint holds the ``SKETCH_SIZE`` smallest of the distinct word-shingle
hashes of a text.  Fingerprints of two parts merge into that of the whole, and
any two of them give estimates of resemblance, containment and the number of
distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.tables import read_table, shuffle_partitions, steps
from blockrate.llm.words import shingle_sets, words_of

SKETCH_SIZE = 128
LAST = 2**63 - 1


def sketch(shingles: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The smallest distinct hashes in ascending order."""
    return np.unique(shingles)[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of the union of what two sketches were made from."""
    return np.union1d(a, b)[:size]


def _common(a: np.ndarray, b: np.ndarray, size: int) -> tuple[int, np.ndarray]:
    whole = merge(a, b, size)
    if not len(whole):
        return 0, whole
    return len(np.intersect1d(a[a <= whole[-1]], b[b <= whole[-1]], assume_unique=True)), whole


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles in all of either; 1 for two empty sets."""
    both, whole = _common(a, b, size)
    return both / len(whole) if len(whole) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    if not len(a):
        return 1.0
    both, whole = _common(a, b, size)
    common = both / len(whole) * distinct_shingles(whole, size)
    return min(1.0, common / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def text_sketches(texts: pa.Array, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    return [s[:size] for s in shingle_sets(words_of(texts))]


def _looked_up(column: str, keys: list[int], find) -> Column:
    """What ``find(keys, values)`` gives for each value; only the column itself leaves the JVM.

    ``keys`` has one entry for each shuffle partition at most.
    """
    keys = np.array(keys, np.int64)
    return F.arrow_udf(lambda values: pa.array(find(keys, values.to_numpy()), pa.int32()), "int")(column)


def _range_of(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The number of bounds at or below each value."""
    return np.searchsorted(bounds, values, side="right").astype(np.int32)


def _place_of(heads: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value among the heads, or -1."""
    place = np.searchsorted(heads, values, side="right") - 1
    return np.where((place >= 0) & (heads[place] == values), place, -1).astype(np.int32)


def with_successors(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of ``doc_id``, each followed by the next range's first.

    Columns: ``span``, ``ahead`` (true for the row lent by the next range),
    ``doc_id`` and ``text``.  The last range borrows the first row of all.  Rows
    without ``doc_id`` come last.
    """
    parts = shuffle_partitions(docs.sparkSession)
    order = F.coalesce("doc_id", F.lit(LAST))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("order"))
    shares = [i / parts for i in range(1, parts)]
    bounds = rows.select(F.percentile_approx("order", shares, 10_000)).first()[0] or []
    rows = rows.withColumn("span", _looked_up("order", sorted(set(bounds)), _range_of))
    heads = sorted(rows.groupBy("span").agg(F.min("order")).collect())
    own = F.struct("span", F.lit(False).alias("ahead"))
    if heads:
        # The first row of each range is lent to the range before it.
        spans = [span for span, _ in heads]
        borrowers = F.lit([spans[-1], *spans[:-1]])
        rows = rows.withColumn("head", _looked_up("order", [head for _, head in heads], _place_of))
        lent = F.struct(F.get(borrowers, "head").alias("span"), F.lit(True).alias("ahead"))
        places = F.when(F.col("head") >= 0, F.array(own, lent)).otherwise(F.array(own))
    else:
        places = F.array(own)
    dealt = rows.withColumn("place", F.explode(places)).select(
        "place.span", "place.ahead", "doc_id", "order", "text")
    return dealt.repartition(parts, "span").sortWithinPartitions(
        "span", "ahead", "order", "text").drop("order")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and a text that is edited by a quarter.

    The edited text ends in the start of the next document in place of its own
    last quarter.  Null counts as empty.  ``near_edited`` and ``near_next`` are
    the estimated resemblance to the edited and to the next document's text.
    """

    def make(batches):
        held = None
        for step in steps(batches):
            if held is not None:
                step = pa.concat_batches([held, step])
            held = step.slice(step.num_rows - 1)
            texts = step.column(3).to_numpy(zero_copy_only=False).tolist()
            sketches = text_sketches(step.column(3))
            counts = pc.utf8_length(step.column(3)).to_numpy()
            edited = [a[:n - n // 4] + b[:n // 4] for a, b, n in zip(texts, texts[1:], counts)]
            others = text_sketches(pa.array(edited, pa.large_string()))
            own = step.slice(0, len(edited))
            result = pa.RecordBatch.from_arrays([
                own.column(2), pa.array(counts[:-1].astype(np.int64)),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([to_text(a) for a in sketches[:-1]], pa.string()),
                pa.array([to_text(a) for a in others], pa.string()),
                pa.array(map(resemblance, sketches, others), pa.float64()),
                pa.array(map(resemblance, sketches, sketches[1:]), pa.float64())],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next"])
            yield result.filter(pc.invert(own.column(1)))

    return with_successors(docs).mapInArrow(
        make, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(read_table(spark, sf_dir, "documents"))
