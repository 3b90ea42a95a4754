"""Removal of documents that hold passages of a benchmark.

An item of ``m`` characters that occurs with at most ``e`` edits shares at least
``m - q + 1 - q * e`` of its q-grams with the place where it occurs, and all of
them lie on diagonals at most ``e`` apart.  So shared q-grams are counted in
overlapping bands of diagonals, and only bands that meet this bound are aligned
with the item, within the band.  Items too short for this bound have shorter q-grams.

Letter case makes no difference: items and texts are compared in their folded
forms, and the places found are those in the text as given.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.tables import read_table, steps, text_bytes
from blockrate.llm.words import BASE, INVERSE, powers

# Longest q-grams, in bytes.
GRAM = 12
# Edits allowed for each hundred bytes of an item.
EDITS_PERCENT = 5
# Text bytes searched at a time; the search holds some forty bytes for each.
STEP_BYTES = 512 << 10
# Benchmark bytes that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
TABLE_BITS = 22


def folded(text: bytes) -> bytes:
    """``text`` without differences of letter case; bytes that are no UTF-8 stay."""
    return text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")


def folded_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(folded, texts.cast(pa.large_binary()).to_pylist()), pa.large_binary())


def given_places(text: bytes, places: np.ndarray) -> np.ndarray:
    """Places in ``text`` of places in its folded form."""
    if text.isascii():
        return places
    letters = text.decode("utf-8", "surrogateescape")
    given, other = (np.cumsum([0, *(len(x.encode("utf-8", "surrogateescape")) for x in row)])
                    for row in (letters, map(str.casefold, letters)))
    letter = np.searchsorted(other, places, side="right") - 1
    return np.minimum(given[letter] + places - other[letter],
                      given[np.minimum(letter + 1, len(letters))])


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each run of ``gram`` bytes."""
    n = len(data) - gram + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return (sums[gram:] - sums[:-gram]) * powers(INVERSE, n)


def edits_within(pattern: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best place of ``pattern`` in ``text``.

    ``text`` is the band: at most ``budget`` bytes more on either side than the
    pattern is long.  Edits beyond the budget come back as ``budget + 1``.
    """
    columns = np.arange(len(text) + 1)
    costs, origins = np.zeros(len(text) + 1, np.int64), columns.copy()
    for symbol in pattern:
        swap = costs[:-1] + (text != symbol)
        drop = costs[1:] + 1
        best = np.append(costs[0] + 1, np.minimum(swap, drop))
        origin = np.append(origins[0], np.where(swap <= drop, origins[:-1], origins[1:]))
        # An inserted byte costs one per column: a running minimum along the row.
        slid = np.minimum.accumulate((best - columns) * (len(text) + 1) + columns)
        costs = slid // (len(text) + 1) + columns
        origins = origin[slid % (len(text) + 1)]
        if costs.min() > budget:
            return budget + 1, 0, 0
    end = int(costs.argmin())
    return int(costs[end]), int(origins[end]), end


def edit_budget(size: int) -> int:
    """Edits that an item of ``size`` bytes may have."""
    return size * EDITS_PERCENT // 100


def gram_size(size: int) -> int:
    """Length of the q-grams of an item: it shares one at least, whatever its edits."""
    return min(GRAM, size // (edit_budget(size) + 1))


class Passages:
    """Folded benchmark items of one q-gram length, indexed by their q-grams."""

    def __init__(self, items: list[tuple[int, bytes]], gram: int):
        self.gram = gram
        self.names = [name for name, _ in items]
        self.texts = [np.frombuffer(text, np.uint8) for _, text in items]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budgets = np.array([edit_budget(len(t)) for t in self.texts], np.int64)
        self.bounds = sizes - gram + 1 - gram * self.budgets
        grams = [gram_hashes(t, gram) for t in self.texts]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[self.slot(self.hashes)] = True

    def slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * BASE) >> np.uint64(64 - TABLE_BITS)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, edits, start, end) of each item's best place in each folded text."""
        hashes = gram_hashes(data, self.gram)
        at = np.flatnonzero(self.present[self.slot(hashes)])
        low = np.searchsorted(self.hashes, hashes[at], side="left")
        counts = np.searchsorted(self.hashes, hashes[at], side="right") - low
        at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
        own = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at, item, place = np.repeat(at, counts), self.item[own], self.place[own]
        text = np.searchsorted(offsets, at, side="right") - 1
        fits = at + self.gram <= offsets[text + 1]
        at, item, place, text = at[fits], item[fits], place[fits], text[fits]
        budget = self.budgets[item]
        width = 2 * (budget + 1)
        diagonal = at - place + self.longest()
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried = set()
        for shift in (0, 1):
            band = (diagonal + shift * (budget + 1)) // width
            # Equal q-grams of one place in the item count once.
            keys = np.stack([text, item, band, place])
            order = np.lexsort(keys[::-1])
            keys = keys[:, order]
            if not keys.shape[1]:
                continue
            new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))
            keys, diagonals = keys[:, new], diagonal[order][new]
            first = np.flatnonzero(np.append(True, (keys[:3, 1:] != keys[:3, :-1]).any(0)))
            shared = np.diff(np.append(first, keys.shape[1]))
            good = shared >= self.bounds[keys[1, first]]
            for k in first[good]:
                t, i, b = int(keys[0, k]), int(keys[1, k]), int(keys[2, k])
                e = int(self.budgets[i])
                low_diagonal = b * 2 * (e + 1) - shift * (e + 1) - self.longest()
                start = max(int(offsets[t]), low_diagonal - e)
                end = min(int(offsets[t + 1]), low_diagonal + 3 * e + 2 + len(self.texts[i]))
                if (t, i, start) in tried or start >= end:
                    continue
                tried.add((t, i, start))
                edits, s, f = edits_within(self.texts[i], data[start:end], e)
                best = found.get((t, i))
                if edits <= e and (best is None or edits < best[0]):
                    base = start - int(offsets[t])
                    found[t, i] = edits, base + s, base + f
        return [(t, i, *x) for (t, i), x in found.items()]

    def longest(self) -> int:
        return max((len(t) for t in self.texts), default=0)


class Benchmark:
    """Benchmark items of any length."""

    def __init__(self, items: list[tuple[int, bytes]]):
        groups = defaultdict(list)
        for name, text in items:
            text = folded(text)
            groups[gram_size(len(text))].append((name, text))
        self.groups = [Passages(own, gram) for gram, own in groups.items()]

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item name, edits, start, end) of each item's best place in each folded text."""
        data, offsets = text_bytes(folded_texts(texts))
        return [(t, group.names[i], *place) for group in self.groups
                for t, i, *place in group.find(data, offsets)]


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """Benchmark items in blocks of bounded size, for one pass each.

    Empty items, or null, mark nothing.
    """
    held, size = [], 0
    rows = benchmark.select("item_id", F.col("text").cast("binary")).where(
        F.octet_length("text") > 0).distinct()
    for name, text in rows.toLocalIterator():
        held.append((name, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start_byte, end_byte`` of benchmark items in texts.

    One row for each document and item: its place with the fewest edits.  Null
    and empty texts hold none.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    found = None
    schema = "doc_id bigint, item_id bigint, edits bigint, start_byte bigint, end_byte bigint"
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(items))

        def search(batches, shared=shared):
            for step in steps(batches, size=STEP_BYTES):
                names, texts = step.column(0), step.column(1)
                places = defaultdict(list)
                for t, *found in shared.value.find(texts):
                    places[t].append(found)
                rows = []
                for t, found in places.items():
                    spans = given_places(texts[t].cast(pa.binary()).as_py(),
                                         np.array([x[2:] for x in found]))
                    rows += [(names[t].as_py(), item, edits, *span)
                             for (item, edits, *_), span in zip(found, spans.tolist())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)],
                        names=["doc_id", "item_id", "edits", "start_byte", "end_byte"])

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item.

    Null and empty texts stay.  Each block of items is one pass without a shuffle.
    """
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(items))

        def clean(batches, shared=shared):
            for step in steps(batches, size=STEP_BYTES):
                keep = np.ones(step.num_rows, bool)
                texts = pc.fill_null(step.column("text"), "")
                keep[[t for t, *_ in shared.value.find(texts)]] = False
                yield step.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_passages(read_table(spark, sf_dir, "documents"),
                              read_table(spark, sf_dir, "benchmark"))
