"""Burrows-Wheeler transform and common prefixes of a collection of strings.

The collection is built column by column from the right: each round puts one more
symbol in front of every string's current suffix and inserts the new suffixes
among all earlier ones.  Where they belong follows from the transform alone, and
their common prefixes with their neighbours follow from those of the round
before.  The columns of the table are rewritten in sequence each round; those of
large collections are kept in files.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

# Suffixes up to which the columns of the table stay in memory.
MEMORY_SUFFIXES = 1 << 24
KINDS = {"symbol": np.uint32, "prefix": np.int32, "string": np.int32, "length": np.int32}


class Columns:
    """Makes the columns of each round: symbol before, common prefix, string, length."""

    def __init__(self, in_files: bool, folder: str, symbols: int):
        self.in_files, self.folder, self.turn = in_files, folder, 0
        # Short symbols sort in linear time.
        self.kinds = KINDS | ({"symbol": np.uint16} if symbols < 1 << 16 else {})

    def fresh(self, n: int) -> dict[str, np.ndarray]:
        if not self.in_files:
            return {k: np.empty(n, t) for k, t in self.kinds.items()}
        self.turn ^= 1
        return {k: np.memmap(os.path.join(self.folder, f"{k}-{self.turn}"), t, "w+", shape=n)
                for k, t in self.kinds.items()}


def sorted_suffixes(strings: list[np.ndarray], memory: int = MEMORY_SUFFIXES) -> dict:
    """All suffixes of ``strings`` in order, as columns ``string``, ``length``,
    ``prefix`` (symbols in common with the suffix before) and ``symbol`` (the one
    in front of the suffix, 0 at the start of its string).

    Strings hold positive numbers.  Their ends differ from each other and from
    every symbol.
    """
    size = sum(map(len, strings)) + len(strings)
    data = np.concatenate([np.zeros(0, np.int64), *strings])
    with tempfile.TemporaryDirectory() as folder:
        columns = Columns(size > memory, folder, int(data.max(initial=0)))
        return _build(data, np.array([len(s) for s in strings], np.int64), columns)


def _build(data: np.ndarray, sizes: np.ndarray, columns: Columns) -> dict:
    count, ends = len(sizes), np.cumsum(sizes)

    def before(string: np.ndarray, length: int) -> np.ndarray:
        """The symbol in front of each string's suffix of that length."""
        found = np.zeros(len(string), columns.kinds["symbol"])
        inside = sizes[string] > length
        found[inside] = data[ends[string[inside]] - length - 1]
        return found

    table = columns.fresh(count)
    table["symbol"][:] = before(np.arange(count), 0)
    table["prefix"][:], table["length"][:] = 0, 0
    table["string"][:] = np.arange(count)
    newest = np.ones(count, bool)
    for length in range(1, int(sizes.max(initial=0)) + 1):
        # Suffixes that begin with a symbol stand in the order of what follows it.
        source = np.argsort(table["symbol"], kind="stable")
        source = source[np.count_nonzero(table["symbol"] == 0):]
        place = count + np.flatnonzero(newest[source])
        size = count + len(source)
        string = table["string"][source[place - count]]
        # New suffixes and those right behind them get their common prefixes anew.
        touched = np.unique(np.append(place, place + 1))
        touched = touched[touched < size] - count
        prefix = np.zeros(len(touched), np.int32)
        own, last = source[touched], source[np.maximum(touched - 1, 0)]
        same = (touched > 0) & (table["symbol"][own] == table["symbol"][last])
        pairs = np.stack([last[same] + 1, own[same] + 1], 1).ravel()
        if len(pairs):
            prefix[same] = 1 + np.minimum.reduceat(np.append(table["prefix"], 0), pairs)[::2]
        old = np.ones(size, bool)
        old[place] = False
        grown = columns.fresh(size)
        for name, column in grown.items():
            column[old] = table[name]
        grown["symbol"][place] = before(string, length)
        grown["string"][place], grown["length"][place] = string, length
        grown["prefix"][touched + count] = prefix
        table, newest = grown, ~old
    return {k: np.array(v) for k, v in table.items()}


BLOCK = 8


def repeated_starts(strings: list[bytes], leads: list[int], size: int,
                    memory: int = MEMORY_SUFFIXES) -> tuple[np.ndarray, np.ndarray]:
    """(string, start) of every run of ``size`` bytes that also stands in another string.

    Runs can only be equal where they lie alike to the grid of eight-byte blocks
    that begins ``leads[i]`` bytes into string ``i``.  The blocks are the symbols
    of the suffix table.  Suffixes that have all whole blocks of a run in common
    then differ at most in the bytes before and after them, under two blocks in all.
    """
    whole = (size - BLOCK + 1) // BLOCK
    blocks = [np.frombuffer(s, "<u8", (len(s) - a) // BLOCK, a) for s, a in zip(strings, leads)]
    counts = np.array([len(b) for b in blocks], np.int64)
    _, symbols = np.unique(np.concatenate([np.zeros(0, np.uint64), *blocks]), return_inverse=True)
    table = sorted_suffixes(np.split(symbols + 1, np.cumsum(counts)[:-1]), memory)
    group = np.cumsum(table["prefix"] < whole)
    shared = np.bincount(group)[group] > 1
    string, group = table["string"][shared], group[shared]
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings], np.int64)
    first = np.cumsum(sizes) - sizes
    start = np.array(leads, np.int64)[string] + (counts[string] - table["length"][shared]) * BLOCK
    found_string, found_start = [string[:0]], [start[:0]]
    for before in range(BLOCK):
        begin = start - before
        fits = np.flatnonzero((begin >= 0) & (begin + size <= sizes[string]))
        at = first[string[fits]] + begin[fits]
        edge = np.zeros(len(fits), np.uint64)
        edges = np.zeros(len(fits), np.uint64)
        for n, place in enumerate([*range(before), *range(before + whole * BLOCK, size)]):
            if n < BLOCK:
                edge = edge << np.uint64(8) | data[at + place]
            else:
                edges = edges << np.uint64(8) | data[at + place]
        order = np.lexsort((edges, edge, group[fits]))
        keys = np.stack([group[fits].astype(np.uint64), edge, edges])[:, order]
        equal = np.zeros(len(order) + 1, bool)
        equal[1:-1] = (keys[:, 1:] == keys[:, :-1]).all(0)
        twice = order[equal[:-1] | equal[1:]]
        found_string.append(string[fits[twice]])
        found_start.append(begin[fits[twice]])
    return np.concatenate(found_string), np.concatenate(found_start)
