from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from copurchase.llm import queries
from copurchase.llm.phrases import collocations
from tests.conftest import data_root
from tests.oracle import assert_same_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows: list[tuple], least: int, covered: int, top: int) -> set[tuple]:
    """Counts every phrase of every text in a dictionary."""
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        size = sum(n for phrase, n in f.items() if len(phrase) == 1)
        longer = Counter()
        for phrase, n in f.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], n)
        kept = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= covered * a):
                score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, size, -score))
    return found


@pytest.mark.parametrize("group_suffixes", [80, 4_000_000])
def test_collocations_equal_plain_counts(spark, docs, rows, group_suffixes):
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "é", "十", "a.b", "x y", "and"]
    more = [(k, rng.choice((" ", "\t ", ", ")).join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(("en", None, "de")), *[None] * 5) for k in range(80)]
    more += [(900, "new york city " * 3_000, "en", *[None] * 5)]
    frame = docs.unionByName(spark.createDataFrame(more, docs.schema))
    result = collocations(frame, least=5, covered=60, top=40, group_suffixes=group_suffixes)
    assert sorted(map(tuple, result.collect())) == sorted(plain_collocations(rows + more, 5, 60, 40))


def test_no_documents(no_docs):
    assert collocations(no_docs).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, folder):
    folder = f"{data_root()}/{folder}"
    assert assert_same_rows(queries.phrase_collocations(spark, folder), folder, queries.PHRASE_COLLOCATIONS_SQL)
