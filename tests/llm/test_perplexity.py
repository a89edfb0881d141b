"""Rules against a plain reading of their definitions; the model against what probabilities must do."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from copurchase.llm import perplexity
from tests.llm.conftest import sentence


def slow_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = {t for t, n in Counter(triples).items() if n > 1}
    covered = {k + i for k, t in enumerate(triples) if t in often for i in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(x in lines[:k] for k, x in enumerate(lines)), len(covered), failed


def test_rules_match_definitions(spark, docs, rows):
    extra = [(900, "a b c a b c\n a b\n\nx\n a b\nx #|<", *rows[0][2:]), (901, "w v u " * 40 + "z", *rows[0][2:])]
    got = perplexity.quality_rules(docs.union(spark.createDataFrame(extra, docs.schema))).collect()
    assert sorted(map(str, ((r[0], *r[1:7]) for r in got))) == sorted(map(str, ((r[0], *slow_rules(r[1])) for r in [*rows, *extra])))
    assert not any(r.kept and r.base_failed for r in got)
    assert any(r.kept for r in got)


def test_band_rejects_foreign_text(spark):
    rng = random.Random(4)
    prose = [(k, sentence(rng, 150), "en") for k in range(60)]
    noise = [(99, " ".join(f"q{chr(0x4E00 + 37 * k)}#{k}zx" for k in range(90)), "en")]
    got = {r.doc_id: r for r in perplexity.quality_rules(spark.createDataFrame(prose + noise, "doc_id long, text string, lang string")).collect()}
    assert not got[99].base_failed and not got[99].kept
    assert sum(r.kept for r in got.values()) >= 58


def test_band_rejects_prose_with_some_foreign_words(spark):
    rng = random.Random(4)
    prose = [(k, sentence(rng, 150), "en") for k in range(60)]
    mixed = [(99, " ".join([sentence(rng, 150), *(f"q{k}zx" for k in range(10))]), "en")]
    got = {r.doc_id: r.kept for r in perplexity.quality_rules(spark.createDataFrame(prose + mixed, "doc_id long, text string, lang string")).collect()}
    assert not got.pop(99) and all(got.values())


def test_probabilities_sum_to_one(spark):
    texts = [(1, "abc abd acd bcd abcd aabb"), (2, "abab cdcd")]
    model = perplexity.fit_model(spark.createDataFrame(texts, "doc_id long, text string"))
    # After "ab", any character or the word's end may follow.
    ends = model.surprise(["ab" + c for c in "abcd"]) - model.surprise(["ab" + c + "~" for c in "abcd"])
    assert np.isfinite(ends).all()
    grams, logp, contexts, weights = model.orders[-1]
    assert np.exp(logp).sum() + np.exp(model.unseen) == pytest.approx(1, abs=1e-6)


def test_every_gram_is_in_the_model(spark, docs, monkeypatch):
    """One rare word among millions of characters, and a model too large for the workers."""
    long = [(k, "common words here " * 50_000, "en") for k in range(6)] + [(9, "zyx", "en")]
    model = perplexity.fit_model(spark.createDataFrame(long, "doc_id long, text string, lang string"))
    codes, owner = perplexity.characters(["zyx"])
    grams = perplexity.hashes([codes[np.flatnonzero(owner >= 0) - k] for k in reversed(range(4))])
    assert np.isin(grams, model.orders[0][0]).all()
    scores = lambda: sorted((str(r[:-3]), r.surprise or 0, r.low or 0, r.high or 0) for r in perplexity.quality_rules(docs).collect())
    whole = scores()
    monkeypatch.setattr(perplexity, "HELD", 50)
    for one, other in zip(whole, scores(), strict=True):
        assert one[0] == other[0] and one[1:] == pytest.approx(other[1:])


def test_empty_table(no_docs):
    assert perplexity.quality_rules(no_docs).count() == 0
