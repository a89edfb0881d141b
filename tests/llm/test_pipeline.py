"""The stages in a row over small tables with odd rows and planted cases."""

import random

import pytest

from tests.llm.conftest import SCHEMA, sentence

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_effect(spark, rows, tmp_path):
    rng = random.Random(12)
    item = sentence(rng, 40)
    made = [(k, sentence(rng, 120), "en", f"s{k % 3}", None, "x", 1, "y") for k in range(1_000, 1_400)]
    made += [(2_000 + k, made[k][1], *made[k][2:]) for k in range(50)]
    made += [(3_000 + k, f"{sentence(rng, 80)} {item} {sentence(rng, 50)}", *made[k][2:]) for k in range(5)]
    junk = [(4_000 + k, " ".join(w.upper() + "!!###" for w in sentence(rng, 60).split()), *made[k][2:]) for k in range(60)]
    labels = [(r[0], 1, 0) for r in made[:200]] + [(r[0], 0, 0) for r in junk[:30]]
    spark.createDataFrame([*rows, *made, *junk], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if k < 4:
            assert docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert not kept[0] & {r[0] for r in junk} and kept[0] >= {r[0] for r in made}
    assert all((1_000 + k in kept[1]) != (2_000 + k in kept[1]) for k in range(50)) and kept[1] >= set(range(1_050, 1_400))
    assert not kept[2] & set(range(3_000, 3_005)) and kept[2] == kept[1] - set(range(3_000, 3_005))
    assert kept[4] == kept[3] and len(kept[3]) > 200


def test_unique_texts_stay_whatever_ids_they_share(spark, tmp_path):
    """Texts A and B share id 5, and id 3 has B again; a benchmark item in B of id 5 leaves A alone."""
    rng = random.Random(6)
    a, b, item = sentence(rng, 100), sentence(rng, 100), sentence(rng, 30)
    schema = "doc_id long, text string, key string, copy long, copies string, row string, document string, source string"
    rest = ("x", 1, "y", "z", "d", "s0")
    docs = spark.createDataFrame([(5, a, *rest), (5, b, *rest), (3, b, *rest), (None, a + item, *rest)], schema)
    got = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and sorted(r.text for r in got.collect()) == sorted([a, b, a + item])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    more = docs.union(spark.createDataFrame([(5, f"{b} {item}", *rest)], schema))
    clean = corpus_pipeline.uncontaminated_documents(spark, more, str(tmp_path))
    assert clean.columns == docs.columns and sorted(r.text for r in clean.collect()) == sorted([a, b, b])
    mixed = corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {(r.text, r.copies, r.copy) for r in mixed.collect()} == {(t, "y", 1) for t in (a, b, a + item)}


def test_mix_takes_documents_without_an_id(spark, tmp_path):
    rng = random.Random(3)
    made = [(None if k % 2 else k, sentence(rng, 100), "en", "s0", None, "x", 1, "y") for k in range(40)]
    docs = spark.createDataFrame(made, SCHEMA)
    got = corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert {r.text for r in got.collect()} == {r[1] for r in made}


def test_small_mixes_are_not_broadcast(spark, tmp_path):
    """The list of copies grows with the documents, so a small one goes the way of a large one."""
    rng = random.Random(4)
    docs = spark.createDataFrame([(k, sentence(rng, 100), "en", f"s{k % 2}", None, "x", 1, "y") for k in range(40)], SCHEMA)
    plan = corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
