"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blockrate.llm.tables import text_bytes

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SHINGLE_WORDS = 5
# Words hashed at a time, which bounds the memory for sums over their bytes.
HASHED_WORDS = 1 << 16

_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2 to the 64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts; word ``i`` of text ``d`` is ``first[d] + i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        found = np.empty(len(self.starts), np.uint64)
        for first in range(0, len(found), HASHED_WORDS):
            run = slice(first, first + HASHED_WORDS)
            starts, ends = self.starts[run], self.ends[run]
            data = self.data[starts[0]:ends[-1]]
            starts, ends = starts - starts[0], ends - starts[0]
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_SYMBOLS[data] * powers(BASE, len(data)), out=sums[1:])
            values = (sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts]
            found[run] = mixed(values + (ends - starts).astype(np.uint64))
        return found


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of each text; null has none.  ``fold_case`` lower-cases A to Z."""
    data, offsets = text_bytes(texts)
    if fold_case:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        data = lower[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.append(True, blank[:-1]) | edge[:-1]
    after = np.append(blank[1:], True) | edge[1:]
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(~blank & after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values; the last ``size - 1`` starts have none."""
    n = max(0, len(hashes) - size + 1)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = found * BASE + hashes[i:i + n]
    return mixed(found + np.uint64(size))


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    hashes = words.hashes()
    runs = windows(hashes, size)
    found = []
    for s, e in zip(words.first[:-1], words.first[1:]):
        if e - s >= size:
            own = np.sort(runs[s:e - size + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            found.append(windows(hashes[s:e], max(1, e - s)))
    return found
