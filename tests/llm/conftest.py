"""Small tables of documents for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "word", "Word, WORD. word", "a\x1cb c d", "don't <|endoftext|>x'll 12,5 !!", "ñandú ÉTÉ Straße İΣ", "x" * 5_000, "same same same same", "same same same same", "一二三 四五", "é ́a"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, n long, bits string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(("an", "er", "tho", "le", "mi", "sta")) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up documents: odd texts, repeated rows and ids, null ids, copies and near copies."""
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randint(3, 400)) for _ in range(60))]
    texts += [t.replace("tho", "Tho", 1) for t in texts[-20:]] + texts[-5:]
    texts += [" ".join([*texts[-1].split()[:-1], "other"]), texts[20] + " tail"]
    made = [(k, t, None if k % 7 == 0 else "en", f"s{k % 3}", None, "clash", 1, "clash") for k, t in enumerate(texts)]
    return [*made, made[20], (made[21][0], "another text", "en", "s0", 1, None, None, None), (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
