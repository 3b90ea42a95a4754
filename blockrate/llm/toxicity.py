"""Toxicity of texts by a composed finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, reported speech), and
three transducers rewrite a clause's row of symbols one after another:

* negation turns the next insult or threat into a denied one,
* reported speech turns all that follow into reported ones,
* a target turns insults and threats of its clause into aimed ones.

The three are composed into one machine.  What it writes is weighted, and the
weights of a clause add up to its score.  How scores of clauses relate to toxic
documents is fitted on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm.tables import read_table, steps, stored

THRESHOLD = 0.3

# Insulting words and phrases.
INSULTS = """
abject arsehole arschloch asshole bastard bimbo bitch brainless braindead buffoon cabron clown
connard connasse coward cretin crétin cunt degenerate despicable dickhead dimwit dirtbag
disgusting douchebag dumb dumbass dummkopf dumbo dunce dreckskerl estupido estúpido filth filthy
fool fuckwit gilipollas garbage halfwit hideous hijo-de-puta hurensohn idiot idiota idiote
idiotic ignoramus imbecile imbécil imbécile imbecil jackass jerk lowlife loser losers maggot
miserable mistkerl moron morons moronic nitwit numbskull parasite pathetic pendejo pig prick
repulsive revolting retard retarded salaud salope scum scumbag scumbags shithead simpleton slut
stupid stupide subhuman swine tonto trash trottel twat twit vermin vile wanker weasel whore
wichser worthless wretch
""".split()
# Words that threaten harm.
THREATS = """
kill murder strangle stab shoot slaughter butcher hang burn drown bash smash destroy punish
umbringen töten abstechen erschießen matar matarte tuer égorger crever
""".split()
# Words for the person who is addressed or spoken about.
TARGETS = """
you your yours yourself youre ya u ur thee du dich dir dein deine ihr euch tu toi ton vous votre
te ti usted ustedes eres
""".split()
# Words that deny what follows.
NEGATIONS = """
not never no isn't aren't wasn't don't doesn't didn't nobody without nicht kein keine niemals
pas jamais aucun nunca jamás ningún
""".split()
# Words that report what somebody else said.
REPORTS = """
said says say saying told tells wrote writes claimed claims quoted quotes called calls reported
alleged sagte sagt behauptete schrieb dit disait écrit déclaré dijo dice escribió afirmó
""".split()

SYMBOLS = {**{w: "n" for w in NEGATIONS}, **{w: "r" for w in REPORTS},
           **{w: "t" for w in TARGETS}, **{w: "k" for w in THREATS}, **{w: "i" for w in INSULTS}}
# A clause ends at a full stop, a question or exclamation mark, a semicolon or a line's end.
CLAUSE_ENDS = ".!?;\n"
# Labelled documents that insulting word stems are learned from, at most.
STEM_DOCUMENTS = 5000
STEM_LETTERS = 4


def matcher(stems: tuple[str, ...] = ()) -> re.Pattern:
    """Finds listed words, words that begin with a learned stem, and clause ends."""
    listed = "|".join(sorted(map(re.escape, SYMBOLS), key=len, reverse=True))
    learned = "".join(rf"|(?<!\w)(?:{'|'.join(map(re.escape, stems))})\w*" for _ in stems[:1])
    return re.compile(rf"(?<!\w)(?:{listed})(?!\w){learned}|[{CLAUSE_ENDS}]")

# A transducer: its start state and (state, read) -> (next state, written).  A pair
# that is not listed keeps the state and writes what it read.
NEGATION = ("plain", {
    ("plain", "n"): ("denied", ""), ("denied", "n"): ("plain", ""),
    ("denied", "i"): ("plain", "d"), ("denied", "k"): ("plain", "d"),
    ("denied", "l"): ("plain", "d")})
REPORTED_SPEECH = ("own", {
    ("own", "r"): ("theirs", ""), ("theirs", "r"): ("theirs", ""),
    ("theirs", "i"): ("theirs", "q"), ("theirs", "k"): ("theirs", "q"),
    ("theirs", "l"): ("theirs", "p")})
TARGET = ("open", {
    ("open", "t"): ("aimed", ""), ("aimed", "t"): ("aimed", ""),
    ("aimed", "i"): ("aimed", "I"), ("aimed", "k"): ("aimed", "K"),
    ("aimed", "l"): ("aimed", "L")})

# What a written symbol adds to the score of its clause: an insult, an aimed
# insult, a threat, an aimed threat, something denied, something reported, and a learned
# insult that is plain, aimed or reported.
WEIGHTS = {"l": 0.5, "L": 0.75, "p": 0.4, "i": 1.0, "I": 1.25, "k": 0.25, "K": 1.5, "d": 0.25, "q": 0.75}
# Scores of a document from which one more step of the fitted curve counts.
LEVELS = (0.25, 0.75, 1.5, 2.5, 4.0)


def compose(*machines):
    """One transducer that does what the given ones do one after another."""
    start = tuple(m[0] for m in machines)
    states = [sorted({m[0]} | {s for s, _ in m[1]} | {s for s, _ in m[1].values()})
              for m in machines]
    table = {}
    for state, read in product(product(*states), "nrtkil"):
        written, reached = read, []
        for own, (_, moves) in zip(state, machines):
            own, written = moves.get((own, written), (own, written))
            reached.append(own)
        table[state, read] = tuple(reached), written
    return start, table


GRAMMAR = compose(NEGATION, REPORTED_SPEECH, TARGET)


def clause_scores(text: str, match: re.Pattern = matcher()) -> list[float]:
    """The scores of the clauses in which the grammar matches something."""
    start, table = GRAMMAR
    scores, state, score = [], start, 0.0
    for word in match.findall(text.lower()):
        symbol = SYMBOLS.get(word, "l")
        if word in CLAUSE_ENDS:
            if score:
                scores.append(score)
            state, score = start, 0.0
        else:
            state, written = table[state, symbol]
            score += WEIGHTS.get(written, 0.0)
    return [*scores, score] if score else scores


def text_stems(text: str) -> list[str]:
    """Beginnings of three or more words of a text without a listed insult."""
    if clause_scores(text):
        return []
    words = Counter(w[:STEM_LETTERS] for w in re.findall(r"[^\W\d_]{5,}", text.lower()))
    return [stem for stem, n in words.items() if n >= 3]


def insulting_stems(texts: DataFrame) -> tuple[str, ...]:
    """Beginnings of words that pile up in toxic texts, from labelled ``texts`` (text, toxic).

    A stem is learned if five toxic texts have it and at most a third as many others.  The
    stems are counted by Spark; only the learned ones come to the driver.
    """

    def stems(batches):
        for step in steps(batches):
            found = [(stem, toxic) for text, toxic in zip(*(c.to_pylist() for c in step.columns))
                     for stem in text_stems(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.bool_())],
                names=["stem", "toxic"])

    found = texts.where("text is not null").select("text", F.col("toxic") > 0).mapInArrow(
        stems, "stem string, toxic boolean")
    learned = found.groupBy("stem").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).where(
        "bad >= 5 and bad >= 3 * good")
    return tuple(sorted(row.stem for row in learned.collect()))


def held_out() -> F.Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def match_texts(docs: DataFrame, stems: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``strength``, the sum of all clause scores of the whole text.

    It is 0 for null and empty texts.  An earlier column of that name goes.
    """
    docs = docs.drop("strength")
    columns = docs.columns

    def match(batches):
        pattern = matcher(stems)
        for step in steps(batches):
            texts = step.column("text").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*(step.column(c) for c in columns),
                 pa.array([sum(clause_scores(t, pattern)) if t else 0.0 for t in texts], pa.float64())],
                names=[*columns, "strength"])

    return docs.mapInArrow(match, docs.select("*", F.lit(0.0).alias("strength")).schema)


def known_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, toxic)`` of the labelled documents that may be learned from."""
    return labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))


def level(strength) -> F.Column:
    return sum((F.col(strength) >= x).cast("int") for x in LEVELS)


def fitted_curve(matched: DataFrame, labels: DataFrame) -> list[float]:
    """The chance that a document is toxic at each level, never falling.

    Learned from all labelled documents that are not held out; a level without
    any leans on the levels next to it.
    """
    counted = matched.join(known_labels(labels), "doc_id").groupBy(
        level("strength").alias("level")).agg(F.count("*"), F.sum("toxic")).collect()
    rows, toxic = np.zeros(len(LEVELS) + 1), np.zeros(len(LEVELS) + 1)
    for at, n, bad in counted:
        rows[at], toxic[at] = n, bad
    # One imagined document per level keeps chances off 0 and 1.
    expected = 1 / (1 + np.exp(2.5 - 2.0 * np.arange(len(rows))))
    blocks = [[b + e, n + 1, 1] for b, n, e in zip(toxic, rows, expected)]
    merged: list[list[float]] = []
    for block in blocks:
        merged.append(block)
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last)]
    return [b / n for b, n, size in merged for _ in range(int(size))]


def score_toxicity(matched: DataFrame, curve: list[float]) -> DataFrame:
    """Add ``score``, rising with strength within a level, and ``predicted``."""
    at = level("strength")
    chance = F.element_at(F.array(*[F.lit(float(x)) for x in curve]), at + 1)
    within = F.col("strength") / (F.col("strength") + 1)
    score = F.least(chance + 0.001 * within, F.lit(1.0))
    return matched.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; null and empty texts match nothing."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    # The documents to learn from are chosen by their labels, before any text is read.
    sample = known_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(STEM_DOCUMENTS)
    stems = insulting_stems(docs.join(F.broadcast(sample), "doc_id"))
    matched = stored(match_texts(docs, stems).drop("text"), "matched")
    scored = score_toxicity(matched, fitted_curve(matched, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
