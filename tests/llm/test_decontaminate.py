"""Items found in documents against all pairs of shingle sets."""

import random
import re

from copurchase.llm.decontaminate import contaminated
from tests.llm.conftest import sentence


def slow(docs, items, share=0.8):
    split = lambda t: [w for w in re.split(r"[^\w]+|_", (t or "").lower()) if w]
    cut = lambda w, n: {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}
    found = {}
    for i, t in items:
        if w := split(t):
            n = min(5, len(w))
            for r in docs:
                held = len(cut(w, n) & cut(split(r[1]), n)) / len(cut(w, n))
                if held >= share:
                    found[r[0], i] = max(held, found.get((r[0], i), 0))
    return found


def test_matches_all_pairs(spark, rows):
    rng = random.Random(2)
    items = [(k, sentence(rng, rng.randint(1, 60))) for k in range(30)] + [(90, None), (91, ""), (92, "word"), (93, "same same same")]
    planted = []
    for k, (_, text) in enumerate(items[:30]):
        w = text.split()
        w[len(w) // 2 : len(w) // 2 + k % 3] = ["changed"] * (k % 3)
        planted.append((1000 + k, f"{sentence(rng, 300)} {' '.join(w).title()}. {sentence(rng, 900)}", *rows[0][2:]))
    every = [*rows, *planted, planted[0]]
    docs = spark.createDataFrame(every, "doc_id long, text string, lang string, source string, n_chars long, item_id string, hash long, w string")
    got = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in got} == slow(every, items)
    assert len(got) > 20


def test_long_item_in_a_long_document(spark):
    rng = random.Random(4)
    item, around = sentence(rng, 16_000), [sentence(rng, 100_000) for _ in range(2)]
    docs = spark.createDataFrame([(1, f"{around[0]} {item} {around[1]}"), (2, around[0])], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 7, 1.0)]


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert contaminated(no_docs, items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0
