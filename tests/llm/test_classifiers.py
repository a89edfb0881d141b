"""Quality and toxicity on documents that were not learnt from."""

import random
import zlib

import pytest

from copurchase.llm import quality, toxicity
from tests.llm.conftest import SCHEMA, sentence

#: Made-up insults of a made-up language, for the test only.
SLURS = ["blorgface", "zwickel", "gromphead", "snirk"]


@pytest.fixture(scope="module")
def labelled(spark, rows):
    rng = random.Random(9)
    made, labels = list(rows), [(1, None, None), (None, 1, 1), (3, 1, 0), (3, 1, 0)]
    for k in range(1_000, 2_600):
        words = sentence(rng, rng.randint(40, 200)).split()
        if toxic := k % 5 == 0:
            for slur in rng.sample(SLURS, 3):
                words.insert(rng.randrange(len(words)), slur)
        if junk := k % 7 == 0:
            words = [w.upper() + "!!###" for w in words[:20]] * 3
        made.append((k, " ".join(words), "en", f"https://host{k % 4}.example/{k % 3}/page", None, None, None, None))
        labels.append((k, int(not junk), int(toxic and not junk)))
    return spark.createDataFrame(made, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {k: (q, t) for k, q, t in labels if k and k >= 1_000}


def test_quality_separates_junk(labelled):
    docs, labels, truth = labelled
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    got = {r.doc_id: r.kept for r in quality.judge(docs, model).select("row.doc_id", "kept").collect()}
    held = [(got[k], q) for k, (q, _) in truth.items() if k % 2]
    assert sum(kept == bool(q) for kept, q in held) > 0.97 * len(held)
    assert quality.judge(docs, model).count() == docs.count()
    assert quality.judge(docs, model).select("row.*").columns == docs.columns


def test_documents_of_unknown_sites_are_judged(spark, labelled):
    docs, labels, _ = labelled
    model = quality.fit_quality(docs, labels)
    new = [(k, "some words", None, source, None, None, None, None) for k, source in enumerate(["host0.example/new", "new.example/0", None])]
    got = {r.doc_id: r.section_quality for r in quality.judge(spark.createDataFrame(new, SCHEMA), model).select("row.doc_id", "section_quality").collect()}
    assert got.keys() == {0, 1, 2}
    assert got[0] == model.sections.where("site = 'host0.example'").first().site_quality and got[1] == model.base


def test_sparse_sections_stay_near_their_site(spark, labelled):
    docs, labels, _ = labelled
    rare = spark.createDataFrame([(9, "JUNK!!### JUNK!!###", None, "host0.example/rare", None, None, None, None)], SCHEMA)
    sections = {(r.site, r.section): r for r in quality.fit_quality(docs.union(rare), labels).sections.collect()}
    row = sections["host0.example", "rare"]
    assert row.site_quality * 0.7 < row.section_quality < row.site_quality


def test_toxicity_on_held_out_rows(labelled):
    docs, labels, truth = labelled
    got = toxicity.toxicity(docs, labels, 0.3).collect()
    assert len(got) == docs.count()
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    held = [(r.predicted, truth[r.doc_id][1]) for r in got if r.held_out and r.doc_id in truth]
    assert sum(p == t for p, t in held) > 0.95 * len(held)


def test_toxicity_reaches_the_end_of_texts_without_spaces(spark, labelled):
    docs, labels, _ = labelled
    clean = "一二三四五六七八九十" * 40
    made = [(1, clean), (2, clean + "".join(SLURS)), (3, "\u00a0".join(["the"] * 90 + SLURS)), (4, "\u3000".join(["the"] * 90))]
    more = spark.createDataFrame([(-k, text, *[None] * 6) for k, text in made], SCHEMA)
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(docs.union(more), labels, 0.3).where("doc_id < 0").collect()}
    assert got == {-1: 0, -2: 1, -3: 1, -4: 0}


def test_no_rows_and_no_labels(docs, no_docs, labelled):
    labels = labelled[1]
    for table, known in ((no_docs, labels), (docs, labels.limit(0)), (docs, labels.where("quality = 1 and toxic = 0"))):
        assert quality.judge(table, quality.fit_quality(table, known)).count() == table.count()
        assert toxicity.toxicity(table, known, 0.3).count() == table.count()
