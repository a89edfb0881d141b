"""Token records and counts against the tokenizer called on whole texts."""

import os
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from copurchase.llm import records, token_counts
from copurchase.session import work_folder

FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(rows):
    """doc_id, text and ids of every row, from the library alone."""
    tokenizer = Tokenizer.from_file(str(FILE))
    return [(r[0], r[1] or "", tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]


@pytest.mark.parametrize("seed", [None, 3])
def test_records_round_trip(spark, docs, rows, seed):
    folder = work_folder(spark, "test-records")
    records.write_records(docs, FILE.read_text(), folder, end_id=1)
    got = records.read_records(spark, folder, seed).collect()
    ids = {r.start: list(np.frombuffer(bytes(r.ids), "<u4")) for r in got}
    assert sorted((-1 if r.doc_id is None else r.doc_id, ids[r.start]) for r in got) == sorted((-1 if d is None else d, [*i, 1]) for d, _, i in whole(rows))
    order = sorted(got, key=lambda r: r.start)
    assert [r.start for r in order] == list(np.cumsum([0, *(r.n_tokens for r in order)])[:-1])
    assert [r.doc_id for r in order] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)


def test_damaged_record_is_refused(tmp_path):
    file = tmp_path / uuid.uuid4().hex
    good = records.frame(b"payload")
    file.write_bytes(good[:14] + b"X" + good[15:])
    with file.open("rb") as opened, pytest.raises(ValueError):
        records.read_frame(opened)
    assert records.masked(b"123456789") == ((zlib.crc32(b"123456789") >> 15 | zlib.crc32(b"123456789") << 17) + 0xA282EAD8) % 2**32


def test_counts_match_whole_texts(docs, rows, monkeypatch):
    for share in (0.02, token_counts.FREQUENT_SHARE):
        monkeypatch.setattr(token_counts, "FREQUENT_SHARE", share)
        got = token_counts.token_counts(docs, FILE.read_text(), limit=100).collect()
        want = [(-1 if d is None else d, len(t.encode()), len(i), len(i) > 100) for d, t, i in whole(rows)]
        assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == sorted(want)


def test_rows_without_an_id_keep_their_own_counts(spark):
    """Two texts that a 32-bit hash takes for one."""
    texts = ["w145723", "w227516 alpha beta gamma delta"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = token_counts.token_counts(docs, FILE.read_text(), limit=10).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted((len(t), len(i)) for _, t, i in whole([(None, t) for t in texts]))


def test_empty_table(spark, no_docs):
    folder = work_folder(spark, "test-records")
    records.write_records(no_docs, FILE.read_text(), folder, end_id=1)
    assert records.read_records(spark, folder).count() == 0
    assert token_counts.token_counts(no_docs, FILE.read_text(), 10).count() == 0
