"""Conversation operators against brute-force versions on small made-up conversations."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from blockrate.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, part int"
SHIFTS = {"": "su", "s": "u", "u": "a", "a": "u"}


def made_up_turns():
    """Invented chat turns with shared beginnings, copies, faults and odd rows."""
    rng = random.Random(3)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.choice([1, 2, 3, 6, 9])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hi.", "Yes é!", "No", "  ", "", "Well?\n", None])
            rows.append((conv_id, rng.choice([turn, turn, 2 * turn, None]), role, text, "x", 1))
    deep = [(conv_id, turn, "user", "Hi.", None, None) for conv_id in (70, 71, 72)
            for turn in range(30 + conv_id % 3)]
    return rows + rows[:5] + deep + [(None, 1, "user", "Lost.", None, None)]


@pytest.fixture(scope="module")
def turns():
    return made_up_turns()


@pytest.fixture(scope="module")
def table(spark, turns):
    return spark.createDataFrame(turns, SCHEMA)


def in_order(turns):
    """Conversations as lists of (turn, role, text) by turn, role and text."""
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            found[conv_id].append((turn, role or "", text or ""))
    for rows in found.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    return found


def cheapest_repair(rows):
    """(cost, audit, repaired rows) by trying every edit; rows are (role, text, fault)."""

    @cache
    def rest(at, last, inserted):
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def edit(letter, cost, step, role, text, inserted=0):
            then = rest(at + step, role[0] if role else last, inserted)
            if then:
                kept = ((role, text),) if role else ()
                found.append((cost + then[0], letter + then[1], kept + then[2]))

        fitting = {"u": "user", "a": "assistant"}[SHIFTS[last][-1]]
        if inserted < 2:
            edit("I", 3, 0, fitting, "", inserted + 1)
        if at < len(rows):
            role, text, fault = rows[at]
            edit("D", 4, 1, "", "")
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                edit("R", 3 + extra, 1, fitting, text)
                if role and role[0] in SHIFTS[last]:
                    edit("K", extra, 1, role, text)
        return min(found, default=None)

    return rest(0, "", 0)


def test_repairs_are_the_cheapest(table, turns):
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(table).collect()}
    expected = in_order(turns)
    assert set(found) == set(expected)
    for conv_id, rows in expected.items():
        seen, faults, judged = set(), Counter(), []
        for _, role, text in rows:
            ends = text.strip(" \t\n\v\f\r")[-1:]
            fault = ("blank" if not ends else "duplicate" if (role, text) in seen
                     else None if ends in ".!?" else "truncated")
            seen.add((role, text))
            faults[fault] += 1
            judged.append((role, text, fault))
        numbers = [turn for turn, *_ in rows if turn is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
        cost, audit, repaired = cheapest_repair(judged)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert tuple(found[conv_id]) == (
            conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal,
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_trie_matches_all_beginnings(spark, table, turns, monkeypatch):
    expected = defaultdict(list)
    conversations = {c: [r[1:] for r in rows] for c, rows in in_order(
        (c, i, *row[1:]) for c, rows in in_order(turns).items() for i, row in enumerate(rows)).items()}
    conversations |= {900: [], 901: []}
    for conv_id, rows in conversations.items():
        for depth in range(len(rows) + 1):
            expected[tuple(rows[:depth])].append(conv_id)
    nodes = Counter()
    for node, members in expected.items():
        below = [n for n in expected if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(expected[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        nodes[min(members), len(node), min(expected[node[:-1]]) if node else None, len(members),
              len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1

    numbered = [(c, i, *row) for c, rows in conversations.items() for i, row in enumerate(rows)]
    rows = spark.createDataFrame(numbered, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id bigint")
    for run_bytes in (prefix_trie.RUN_BYTES, 400):
        monkeypatch.setattr(prefix_trie, "RUN_BYTES", run_bytes)
        found = prefix_trie.conversation_trie(rows, ids).collect()
        assert Counter(tuple(r) for r in found) == nodes
    assert prefix_trie.conversation_trie(table).where("parent_conv_id is null").count() == 1


def test_empty_tables(table):
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0
