"""Removed spans against a table of all strings; suffix arrays against sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from copurchase.llm import repeats
from copurchase.llm.suffixes import common_prefixes, suffix_array
from tests.llm.conftest import SCHEMA, sentence


def slow(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + length] for t in data for k in range(len(t) - length + 1))
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        yield len(t), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


@pytest.mark.parametrize(("length", "crowd"), [(64, 400), (50, 6), (400, 3)])
def test_matches_table_of_strings(spark, rows, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(length)
    passages = [sentence(rng, n) for n in (12, 30, 90, 160)]
    made = list(rows)
    for k in range(60):
        parts = [sentence(rng, rng.randint(0, 30)), rng.choice(passages)[rng.randint(0, 9) :], "ab" * rng.choice((0, 0, 90, 300)), rng.choice(passages), sentence(rng, 20)]
        made.append((5_000 + k, " ".join(parts), *rows[0][2:]))
    got = repeats.remove_repeats(spark.createDataFrame(made, SCHEMA), length).collect()
    want = [(r[0], *s) for r, s in zip(made, slow([r[1] for r in made], length))]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))


def test_common_passage_is_not_cut_up_in_every_text(spark, monkeypatch):
    written, keep = {}, repeats.stored

    def stored(frame, name):
        table = keep(frame, name)
        written[name] = max(written.get(name, 0), table.count())
        return table

    monkeypatch.setattr(repeats, "CROWD", 10)
    monkeypatch.setattr(repeats, "stored", stored)
    rng = random.Random(8)
    passage = sentence(rng, 60)
    texts = [f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}" for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(docs, 200).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(slow(texts, 200))
    # A few pieces for each text, not one for each string that the texts share.
    assert max(n for name, n in written.items() if name != "runs") < 20 * len(texts), written


def test_suffix_arrays():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(rng.randint(1, rng.choice((1, 2, 9))) for _ in range(rng.randint(0, 40))) + b"\0"
        want = sorted(range(len(text)), key=lambda k: text[k:])
        codes = np.frombuffer(text, np.uint8)
        assert suffix_array(codes).tolist() == want
        before, common = common_prefixes(codes, np.array(want), 64)
        for one, other in zip(want[1:], want):
            a, b = text[one:], text[other:]
            assert before[one] == other
            assert common[one] == next(k for k in range(len(a) + 1) if a[k : k + 1] != b[k : k + 1] or k == len(a))


def test_empty_table(no_docs):
    assert repeats.remove_repeats(no_docs, 400).count() == 0
