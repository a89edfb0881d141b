from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from copurchase.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, key string, n long"


def plain_tree(turns: list[tuple], ids: set[int]) -> set[tuple]:
    """The same figures from a dictionary of all prefixes."""
    talks = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        cost = (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += cost
    ends = defaultdict(list)
    for c in sorted(paths):
        ends[paths[c]].append(str(c))
    return {(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, inside in members.items()}


def made_turns() -> list[tuple]:
    """Made-up turns of few words, so that conversations share long beginnings; some are copies."""
    rng, rows = random.Random(3), []
    for conv in range(-3, 160):
        length = 40 if conv == 7 else rng.randint(1, 7)
        rows += [(conv, t, ("user", "assistant")[t % 2], rng.choice(("yes", "no", "é", "", None)) if t else "hello", "clash", 1) for t in range(length)]
    rows += [(conv, t, "user", "same", None, None) for conv in range(9_000, 9_300) for t in range(3)]
    return [*rows, (5, None, None, "first", None, None), (None, 1, "user", "nobody", None, None), (6, 2**40, "user", "x" * 50_000, None, None)]


@pytest.mark.parametrize("range_turns", [20, 10**6])
def test_tree_equals_all_prefixes(spark, range_turns, monkeypatch):
    monkeypatch.setattr("copurchase.llm.conversation_tree.LISTED_IDS", 7)
    turns = made_turns()
    silent = [(-50,), (5,), (400,)]
    result = prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(5), spark.createDataFrame(silent, "conv_id long"), range_turns)
    rows = [tuple(row) for row in result.collect()]
    expected = plain_tree(turns, {c for c, in silent})
    assert len(rows) == len(expected) and set(rows) == expected


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(nothing).isEmpty()
    assert [tuple(row)[:7] for row in prefix_tree(nothing, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()] == [(2, 0, None, 2, 0, 1, 0)]
