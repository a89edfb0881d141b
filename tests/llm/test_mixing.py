"""The mix against its targets, which a plain loop finds."""

import re
from collections import defaultdict

import pytest

from copurchase.llm import mixing


def slow_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_targets(spark, docs, rows):
    got = mixing.mix(docs, [1, 2, 3], 3).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(3), [1, 2, 3], 3).collect()))
    sizes, source = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r[3]] += len(re.findall(mixing.WORDS, r[1] or ""))
        source[r[0]].add(r[3])
    want = slow_targets(sizes, [1, 2, 3], 3)
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        match = [s for s in source[r.doc_id] if sizes[s] == r.source_size and want[s] == pytest.approx(r.target)]
        assert match
        taken[match[0]] += r.taken
    for s, target in want.items():
        assert taken[s] == pytest.approx(target, rel=0.05, abs=40), s


def test_empty_and_wordless(spark, no_docs):
    assert mixing.mix(no_docs, [1, 2, 3], 3).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert sorted(tuple(r) for r in mixing.mix(blank, [1, 2], 3).collect()) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]


def test_targets_with_full_sources(spark):
    sizes = {"a": 10, "b": 10_000, "c": 50, "d": 0, None: 7}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [1, 2, 3], 3).collect()
    assert {r.source: r.target for r in got} == pytest.approx(slow_targets(sizes, [1, 2, 3], 3))


def test_small_sources_beside_large_ones(spark):
    """Every source comes near its target, whatever the size of the others."""
    words = {"a": 2_000_000, "b": 500, "c": 3_000_000, "d": 1_000, "e": 4_000, "f": 40}
    rows = [(k, "w " * (words[s] // n), s) for s, n in zip(words, (400, 5, 300, 20, 8, 4)) for k in range(n)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8), [1, 2, 3], 3)
    for r in got.groupBy("source_size", "target").agg({"taken": "sum"}).collect():
        assert r["sum(taken)"] == pytest.approx(r.target, rel=0.05), r
