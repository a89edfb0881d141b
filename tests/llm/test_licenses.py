from __future__ import annotations

import re

import pytest

from copurchase.llm.licenses import NOTICES, STATEMENTS, find_licenses

SCHEMA = "doc_id long, text string, license string, found string"
FILLER = "The water of the river runs to the sea, and the work of the day is done. "


def plain_statements(text: str | None) -> tuple:
    """Word count and every place of a statement, by comparing all windows."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for notice in STATEMENTS:
        phrase = notice.text.split()
        places += [(notice.license, i) for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]
    return len(words), tuple(sorted(places))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up documents around license statements."""
    said = ["Released under the MIT License.", "under the-mit/license", "Apache License, Version 2.0; apache license version 2", "CC BY-NC 4.0", "under the mit\x00licensee"]
    return [None, "", " \n", *said, *(FILLER * k + s + FILLER for k in (1, 300) for s in said), "under the mit license " * 500, "É" * 70_000 + " cc by nc",
            "under the", "mit license", "cc by nc", "cc by nc", FILLER * 40]


def test_statements_equal_plain_search(spark, texts):
    rows = [(None if k == 4 else k % 15, text, "clash", "clash") for k, text in enumerate(texts)]
    result = find_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    got = sorted((str(r.doc_id), r.n_words, tuple(sorted((f.license, f.first) for f in r.found if f.exact))) for r in result)
    assert got == sorted((str(row[0]), *plain_statements(row[1])) for row in rows)


def test_edited_notices(spark):
    """Each notice is found whole, and with a word added and one lost; ordinary text has none."""
    rows = []
    for k, notice in enumerate(NOTICES):
        words = notice.text.split()
        edited = [*words[:1], "really", *words[1:]] if k % 2 else words[1:]
        rows += [(k, FILLER * (k % 3) + notice.text + ". " + FILLER, None, None), (100 + k, FILLER + " ".join(edited), None, None)]
    rows += [(200 + k, FILLER * k + "a license of the software, with permission of the person", None, None) for k in range(9)]
    for row in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        expected = {NOTICES[row.doc_id % 100].license} if row.doc_id < 200 else set()
        assert {f.license for f in row.found} == expected, row
        assert all(0 <= f.first <= f.last < row.n_words and 0.7 <= f.share <= 1 for f in row.found)


def test_no_documents(no_docs):
    assert find_licenses(no_docs).isEmpty()
