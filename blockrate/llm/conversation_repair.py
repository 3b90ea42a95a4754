"""Repairs the order of roles in conversations at the least cost.

A sound conversation is empty, or an optional system row and then pairs of a user
and an assistant row.  The parser for this small grammar follows every stack that a
row can lead to: a row is kept, given another role or deleted, and rows can be put
in between.  Stacks with equal tops are merged into one that remembers its cheapest
edits.  The rows are read from the last to the first: what follows a row is then
settled when its own edit is chosen, and of two equally cheap edits the one with the
smaller letter also gives the smaller list of edits.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Tops of the parser's stack: nothing read, a system row, an open user row, full pairs.
EMPTY, SYSTEM, USER, PAIRS = range(4)
SHIFTS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": PAIRS}, {"u": USER})
ACCEPTED = (EMPTY, PAIRS)
# The role that new and rerolled rows take on each top; no row becomes a system row.
WANTED = ("u", "u", "a", "u")
NAMES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\x0b\x0c\r"
# A row's code is the initial of its role, or one of these; truncated rows have capitals.
OTHER, MUST_GO = "x", "d"
REPAIRED = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            "repaired_sha256"]
# Conversations that a task returns at a time.
OUTPUT_ROWS = 1000



def with_inserts(costs: list[float], letters: list[str]) -> tuple[tuple[int, ...], str]:
    """Let each stack also go on over a new row; ends when nothing gets cheaper."""
    changed = True
    while changed:
        changed = False
        for top in (EMPTY, SYSTEM, USER, PAIRS):
            new = (costs[SHIFTS[top][WANTED[top]]] + INSERT_COST, INSERT)
            if new < (costs[top], letters[top]):
                costs[top], letters[top] = new
                changed = True
    return tuple(costs), "".join(letters)


END = with_inserts([0 if top in ACCEPTED else float("inf") for top in range(4)], [" "] * 4)


@lru_cache(maxsize=1 << 16)
def merged_tops(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """The cheapest edit of a row for each stack top, given the costs of what follows.

    Returns the least cost of all, each top's cost above it, and the edits' letters.
    """
    costs, letters = [], []
    for top in range(4):
        edits = [(after[top] + DELETE_COST, DELETE)]
        if code != MUST_GO:
            extra = TRUNCATED_COST if code.isupper() else 0
            edits.append((after[SHIFTS[top][WANTED[top]]] + extra + REROLE_COST, REROLE))
            if code.lower() in SHIFTS[top]:
                edits.append((after[SHIFTS[top][code.lower()]] + extra, KEEP))
        cost, letter = min(edits)
        costs.append(cost)
        letters.append(letter)
    found, chosen = with_inserts(costs, letters)
    least = min(found)
    return least, tuple(c - least for c in found), chosen


def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, letters of the edits in order) that make the rows a sound conversation."""
    after, chosen = END
    cost, choices = 0, [chosen]
    for code in reversed(codes):
        least, after, chosen = merged_tops(code, after)
        cost += least
        choices.append(chosen)
    top, at, audit = EMPTY, 0, []
    while at < len(codes) or choices[0][top] == INSERT:
        letter = choices[len(codes) - at][top]
        audit.append(letter)
        if letter != DELETE:
            role = codes[at].lower() if letter == KEEP else WANTED[top]
            top = SHIFTS[top][role]
        at += letter != INSERT
    return cost + after[EMPTY], "".join(audit)


def fault(last: Column, repeat: Column) -> Column:
    """The first fault of a row whose text ends in ``last``: blank, duplicate, truncated or null."""
    return F.when(last == "", "blank").when(repeat > 1, "duplicate").when(
        ~last.isin(".", "!", "?"), "truncated")


def plain_rows(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def judged_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with each row's ``place`` in its conversation, ``fault`` and ``code``."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    rows = rows.select(
        "*", F.row_number().over(order).cast("long").alias("place"),
        (F.coalesce(F.lag("turn").over(order) != F.col("turn"), F.col("turn").isNotNull())).alias(
            "new_turn"),
        F.concat(F.lag(initial).over(order), initial).alias("pair"))
    rows = rows.withColumn("fault", fault(last, F.row_number().over(same)))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    return rows.withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(
        F.col("fault") == "truncated", F.upper(role)).otherwise(role))


def counted_faults(rows: DataFrame) -> DataFrame:
    """The faults of each conversation, and the codes of its rows in order."""
    def count(condition):
        return F.count(F.when(condition, 1))

    codes = F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "code"))), lambda row: row.code), "")
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"), codes.alias("codes"))


def repaired_rows(roles_texts, audit: str):
    """The rows that the edits leave, as (role, text), from an iterator of the rows."""
    top = EMPTY
    for letter in audit:
        if letter == INSERT:
            role, text = NAMES[WANTED[top]], ""
        else:
            role, text = next(roles_texts)
            if letter == DELETE:
                continue
            if letter == REROLE:
                role = NAMES[WANTED[top]]
        top = SHIFTS[top][role[0]]
        yield role, text


def hashed_repairs(batches):
    """Repairs each conversation and returns its head with cost, audit and SHA-256.

    The batches hold the heads' columns, role and text.  A head stands before the rows
    of its conversation and ends in their codes.  Rows pass one by one, so memory does
    not grow with the texts of a conversation.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, own in groupby(rows, key=lambda row: row[0]):
        *head, codes, _, _ = next(own)
        cost, audit = cheapest_edits(codes)
        digest, joint = hashlib.sha256(), b""
        for role, text in repaired_rows(((row[-2], row[-1]) for row in own), audit):
            digest.update(joint + f"{role}:{text}".encode())
            joint = b"\n"
        yield *head, cost, audit, digest.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.  A row counts under its first fault: no text, the same role and
    text as an earlier row, or an end without ``.``, ``!`` or ``?``.  Blank and
    duplicate rows must go.  ``audit`` lists the edits: K keep, R give the role that
    fits, D delete, I insert an empty row.

    Rows of one turn stand in the order of role and text, those without turn first.  A
    null role or text counts as empty; rows of roles other than system, user and
    assistant must change or go.  Rows without ``conv_id`` are left out.
    """
    rows = plain_rows(turns)
    heads = counted_faults(judged_rows(rows))
    columns = [*heads.columns, "role", "text"]
    both = heads.unionByName(rows.withColumn("own", F.lit(True)), allowMissingColumns=True)
    order = ["conv_id", F.asc_nulls_first("own"), F.asc_nulls_first("turn"), "role", "text"]

    def repair(batches):
        for group in batched(hashed_repairs(batches), OUTPUT_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*group)], names=REPAIRED)

    kinds = [f"{c} bigint" for c in REPAIRED[:-2]] + [f"{c} string" for c in REPAIRED[-2:]]
    return both.repartition("conv_id").sortWithinPartitions(*order).select(columns).mapInArrow(
        repair, ", ".join(kinds))
