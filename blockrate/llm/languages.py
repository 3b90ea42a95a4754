"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text as bytes in windows, forwards and backwards, and gives
each position a distribution over the languages; a document's distribution is
their mean.  It is trained in numpy by backpropagation through time on a bounded
sample of windows from labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.tables import read_table, steps, text_bytes

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 64
# Documents of each language that the network learns from, at most.
SAMPLE_DOCUMENTS = 600
TRAINING_STEPS = 400
BATCH = 256
RATE = 0.02
# Windows that are read side by side.
SIDE_BY_SIDE = 4096


def held_out() -> F.Column:
    """True for the documents that the network never learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def training_windows(docs: DataFrame, limit: int) -> list[tuple[str, str]]:
    """(language, window of text) of at most ``limit`` documents of each language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2.0 * limit / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20))
    rows = known.where(draw < share[F.col("lang")] * (1 << 20)).select(
        "lang", F.expr("substring(text, 1 + pmod(xxhash64(doc_id), greatest(length(text) - "
                       f"{WINDOW}, 1)), {WINDOW})").alias("window"), draw.alias("draw"))
    found: dict[str, list] = {}
    for lang, window, _ in sorted(rows.collect(), key=lambda r: (r[2], r[1])):
        if len(found.setdefault(lang, [])) < limit:
            found[lang].append((lang, window))
    return [x for own in found.values() for x in own]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """A gated recurrent layer over bytes; columns are windows side by side."""

    def __init__(self, rng: np.random.Generator, hidden: int, classes: int):
        self.hidden = hidden
        shapes = {"input": (3 * hidden, 257), "recur": (3 * hidden, hidden),
                  "out": (classes, hidden)}
        self.weights = {k: rng.normal(0, 0.3, x).astype(np.float32) for k, x in shapes.items()}

    def step(self, state, symbols):
        n = self.hidden
        x = self.weights["input"].take(symbols, axis=1)
        gates = self.weights["recur"][:2 * n] @ state
        gates += x[:2 * n]
        gates = sigmoid(gates)
        back = gates[:n] * state
        new = np.tanh(x[2 * n:] + self.weights["recur"][2 * n:] @ back)
        return gates, back, new, state + gates[n:] * (new - state)

    def run(self, windows: np.ndarray, keep: bool = False):
        """States after each position of ``windows`` (positions, windows)."""
        state = np.zeros((self.hidden, windows.shape[1]), np.float32)
        for symbols in windows:
            before = state
            gates, back, new, state = self.step(state, symbols)
            yield (before, gates, back, new, state) if keep else state

    def gradients(self, windows: np.ndarray, trace: list, wrong: np.ndarray) -> dict:
        """Backpropagation through time; ``wrong`` is the loss's slope at each output."""
        n = self.hidden
        found = {k: np.zeros_like(w) for k, w in self.weights.items()}
        recur = self.weights["recur"]
        later = np.zeros_like(trace[0][0])
        for t in range(len(windows) - 1, -1, -1):
            before, gates, back, new, state = trace[t]
            found["out"] += wrong[t] @ state.T
            slope = later + self.weights["out"].T @ wrong[t]
            reset, update = gates[:n], gates[n:]
            d_new = slope * update * (1 - new * new)
            d_back = recur[2 * n:].T @ d_new
            d_gates = np.concatenate([d_back * before, slope * (new - before)]) * gates * (1 - gates)
            found["recur"] += np.concatenate([d_gates @ before.T, d_new @ back.T])
            both = np.concatenate([d_gates, d_new])
            for i in range(3 * n):
                found["input"][i] += np.bincount(windows[t], both[i], 257).astype(np.float32)
            later = slope * (1 - update) + d_back * reset + recur[:2 * n].T @ d_gates
        return found


PADDING = 256


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions x windows of symbols, text of each window, bytes in each window)."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + nth * WINDOW
    sizes = np.minimum(WINDOW, offsets[owner + 1] - starts)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    places = np.arange(WINDOW)[:, None]
    symbols = padded[starts + places].astype(np.int16)
    symbols[places >= sizes] = PADDING
    return symbols, owner, sizes


class LanguageNetwork:
    """Both directions and what they say about each position."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward = Direction(rng, HIDDEN, len(languages))
        self.backward = Direction(rng, HIDDEN, len(languages))
        self.bias = np.zeros((len(languages), 1), np.float32)

    def train(self, texts: list[str], labels: list[str]) -> None:
        rng = np.random.default_rng(2)
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        symbols, owner, _ = windows_of(data, offsets)
        target = np.array([self.languages.index(x) for x in labels])[owner]
        weights = [*self.forward.weights.values(), *self.backward.weights.values(), self.bias]
        mean = [np.zeros_like(w) for w in weights]
        square = [np.zeros_like(w) for w in weights]
        for turn in range(1, TRAINING_STEPS + 1):
            pick = rng.integers(0, len(owner), BATCH)
            own = symbols[:, pick]
            ahead = list(self.forward.run(own, keep=True))
            behind = list(self.backward.run(own[::-1], keep=True))
            wrong = np.stack([self.shares(a[-1], b[-1]) for a, b in zip(ahead, behind[::-1])])
            wrong[:, target[pick], np.arange(BATCH)] -= 1
            wrong *= (own != PADDING)[:, None] / np.float32((own != PADDING).sum())
            slopes = [*self.forward.gradients(own, ahead, wrong).values(),
                      *self.backward.gradients(own[::-1], behind, wrong[::-1]).values(),
                      wrong.sum((0, 2))[:, None]]
            rate = RATE * (1 - turn / (TRAINING_STEPS + 1))
            for w, g, m, q in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                q += 0.01 * (g * g - q)
                w -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(q / (1 - 0.99**turn)) + 1e-8)

    def shares(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        return self.softmax(self.forward.weights["out"] @ ahead
                            + self.backward.weights["out"] @ behind)

    def softmax(self, sums: np.ndarray) -> np.ndarray:
        sums = np.exp(sums + self.bias)
        return sums / sums.sum(0)

    def label_positions(self, symbols: np.ndarray) -> np.ndarray:
        """Probabilities (positions, languages, windows)."""
        found = np.empty((len(symbols), len(self.languages), symbols.shape[1]), np.float32)
        for t, state in enumerate(self.backward.run(symbols[::-1])):
            found[len(symbols) - 1 - t] = self.backward.weights["out"] @ state
        for t, state in enumerate(self.forward.run(symbols)):
            found[t] = self.softmax(found[t] + self.forward.weights["out"] @ state)
        return found

    def document_shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all positions of each text (texts, languages)."""
        symbols, owner, _ = windows_of(data, offsets)
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for s in range(0, len(owner), SIDE_BY_SIDE):
            own = symbols[:, s:s + SIDE_BY_SIDE]
            shares = self.label_positions(own)
            last = own[-1] == PADDING
            shares[:, :, last] *= (own[:, last] != PADDING)[:, None]
            np.add.at(sums, owner[s:s + SIDE_BY_SIDE], shares.sum(0).T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]


def trained_network(docs: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> LanguageNetwork:
    """A network for the languages that the labelled documents have."""
    sample = training_windows(docs, limit)
    network = LanguageNetwork(sorted({lang for lang, _ in sample}))
    if len(network.languages) > 1:
        network.train([t for _, t in sample], [lang for lang, _ in sample])
    return network


def predict_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text.

    Texts that are null or have no letter, and all texts when nothing was
    learned, are ``und`` with score 0.  Earlier columns of these names go.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    names = pa.array([*network.languages, UNKNOWN])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*columns, letters.alias("has_letters_"))

    def predict(batches):
        for step in steps(batches):
            texts = pc.if_else(step.column("has_letters_"), step.column("text"), "")
            known = step.column("has_letters_").to_numpy(zero_copy_only=False)
            if network.languages:
                shares = network.document_shares(*text_bytes(texts))
                best, score = shares.argmax(1), np.minimum(shares.max(1), 1.0)
            else:
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                known = np.zeros(len(texts), bool)
            yield pa.RecordBatch.from_arrays(
                [*(step.column(c) for c in columns),
                 names.take(pa.array(np.where(known, best, len(names) - 1))),
                 pa.array(np.where(known, score, 0.0))],
                names=[*columns, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, sf_dir, "documents")
    network = trained_network(docs)
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict_languages(rows, network).drop("text")
