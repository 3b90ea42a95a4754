"""Token ids of whole texts by a byte-level tokenizer file.

Byte-level tokenizers split a text by a fixed pattern before they merge bytes.
The pattern always ends a piece before a single space, so a text is the row of
its space-separated words, a word is the row of its pieces, and each distinct
word and piece is encoded once per task.  Texts with longer runs of
white space, whose pieces can span a space, go to the tokenizer whole, and so do
texts with one of its added tokens, which it finds before it splits.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from blockrate.llm.tables import steps

END_ID = 2
# Distinct words and pieces that a task remembers before it starts afresh.
REMEMBERED = 1_200_000
# Pieces that go to the tokenizer as one text.
JOINED_PIECES = 256
# The split pattern of byte-level tokenizers.
PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BLANK = r"[\s\x0b\x{85}\p{Z}]"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Ids:
    """The ids of distinct strings, joined in one array."""

    def __init__(self):
        self.place: dict[str, int] = defaultdict(count().__next__)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, names: list[str]) -> tuple[np.ndarray, list[str]]:
        """The place of each name, and the names that are new and need ``add`` next."""
        known = len(self.place)
        where = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))
        return where, list(islice(self.place, known, None))

    def add(self, ids: np.ndarray, counts: np.ndarray, order=slice(None)) -> None:
        """Add the ids of the new names; ``order`` says where each name's own stand among them."""
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.starts = np.concatenate([self.starts, starts[order]])
        self.counts = np.concatenate([self.counts, counts[order]])
        self.ids = np.concatenate([self.ids, ids])

    def joined(self, where: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids at ``where`` one after another; a count of 0 leaves one out."""
        ends = np.cumsum(counts)
        if not len(ends):
            return self.ids[:0]
        return self.ids[np.repeat(self.starts[where] - (ends - counts), counts)
                        + np.arange(ends[-1])]


class TokenEncoder:
    """Encodes arrays of texts; equal to encoding each text on its own."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = "|".join([f"{BLANK}{{2}}({BLANK}|$)", *map(re.escape, added)])
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        """Drop all words and pieces remembered so far."""
        self.words, self.pieces = Ids(), Ids()

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def learn_pieces(self, pieces: list[str]) -> None:
        # White space would join the line breaks around it, so it is encoded apart.
        blank = np.fromiter(map(str.isspace, pieces), bool, len(pieces))
        apart = [pieces[i] for i in np.flatnonzero(blank)]
        plain = [p for p in pieces if not p.isspace()] if apart else pieces
        ids = np.concatenate([self.pieces.ids[:0], *self.whole(
            ["\n".join(plain[i:i + JOINED_PIECES]) + "\n"
             for i in range(0, len(plain), JOINED_PIECES)])])
        breaks = np.flatnonzero(ids == self.newline)
        if len(breaks) != len(plain):
            raise ValueError("the tokenizer does not split its input by the byte-level pattern")
        parts = self.whole(apart)
        order = np.argsort(np.append(np.flatnonzero(~blank), np.flatnonzero(blank)))
        self.pieces.add(np.concatenate([ids[ids != self.newline], *parts]), np.concatenate(
            [np.diff(breaks, prepend=-1) - 1, np.array([len(x) for x in parts], np.int64)]), order)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words as they are encoded after a space."""
        pieces = PIECE.findall(" " + " ".join(words))
        first = np.flatnonzero([p[0] == " " for p in pieces])
        if len(first) != len(words):
            # White space at the edges of two words met in one piece.
            split = [PIECE.findall(" " + w) for w in words]
            pieces = [p for x in split for p in x]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            first = np.cumsum(sizes) - sizes
        where, new = self.pieces.find(pieces)
        if new:
            self.learn_pieces(new)
        counts = self.pieces.counts[where]
        self.words.add(self.pieces.joined(where, counts), np.add.reduceat(counts, first))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not len(texts):
            return []
        apart = pc.match_substring_regex(texts, self.apart)
        words = pc.split_pattern(pc.if_else(apart, "", texts), " ")
        offsets = words.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words.place) + len(self.pieces.place) > REMEMBERED:
            self.forget()
        where, new = self.words.find(distinct)
        if new:
            self.learn(new)
        where = where[coded.indices.to_numpy()]
        counts = self.words.counts[where]
        heads = offsets[:-1]
        counts[heads] = 0
        ids = self.words.joined(where, counts)
        ends = np.cumsum(counts)
        first = self.whole([distinct[i] for i in coded.indices.to_numpy()[heads]])
        cuts = np.append(ends[heads], ends[-1])
        found = [np.concatenate([a, ids[s:e]]) for a, s, e in zip(first, cuts[:-1], cuts[1:])]
        rest = np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        for i, x in zip(rest, self.whole(texts.take(pa.array(rest)).to_pylist())):
            found[i] = x
        return found


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """One encoder for each tokenizer file and Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


def encoded_steps(batches, path: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of a task's batches, each with the ids of the texts in its second column.

    Python workers outlive their tasks.  The tokenizer stays with the worker, but
    the words of the task go, so that later steps of a job have this memory.
    """
    own = encoder(path)
    try:
        for step in steps(batches):
            yield step, own.encode(step.column(1))
    finally:
        own.forget()
