"""Parameter variants of the read path, checked against plain Python on a
generated pair table."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.operators import ranking, serving
from copurchase.sources.shop import PAIRS_SCHEMA
from tests import golden


def generated(spark, seed=5):
    generator = random.Random(seed)
    rows = set()
    while len(rows) < 400:
        a, b = generator.randint(1, 30), generator.randint(1, 30)
        if a != b:
            rows.add((a, b))
    data = [(a, b, generator.randint(1, 4), dt.datetime(2026, 3, generator.randint(1, 5))) for a, b in sorted(rows)]
    catalog = [(p, 0 if p % 7 == 0 else 1, None if p % 5 == 0 else f"img/{p}", f"M{p}", 1.0) for p in range(1, 29)]
    pairs = spark.createDataFrame(data, PAIRS_SCHEMA)
    cat = spark.createDataFrame(catalog, "product_id long, status int, image string, model string, price double")
    return data, catalog, pairs, cat


def python_lists(data, catalog, k, key):
    sellable = {p for p, status, *_ in catalog if status == 1}
    lists = {}
    for row in data:
        if row[1] in sellable:
            lists.setdefault(row[0], []).append(row)
    return {a: [r[1] for r in sorted(rows, key=key)[:k]] for a, rows in lists.items()}


def test_recency_matches_python(spark):
    data, catalog, pairs, cat = generated(spark)
    want = python_lists(data, catalog, 4, lambda r: (-r[3].timestamp(), -r[2], r[1]))
    assert golden.lists(ranking.ranked_sellable(pairs, cat, 4, "Recency")) == want


@pytest.mark.parametrize("seed", [0, 3, 11])
def test_seeded_random_matches_python_and_ignores_partitioning(spark, seed):
    data, catalog, pairs, cat = generated(spark)

    def key(r):
        return (hashlib.md5(f"{seed}:{r[0]}:{r[1]}".encode()).hexdigest(), r[1])

    want = python_lists(data, catalog, 5, key)
    assert golden.lists(ranking.ranked_sellable(pairs, cat, 5, "Random", seed)) == want
    spread = pairs.repartition(7, "other_id")
    assert golden.lists(ranking.ranked_sellable(spread, cat, 5, "random", seed)) == want


def test_new_seed_gives_a_new_draw(spark):
    _, _, pairs, cat = generated(spark)
    first = golden.lists(ranking.ranked_sellable(pairs, cat, 5, "random", 1))
    second = golden.lists(ranking.ranked_sellable(pairs, cat, 5, "random", 2))
    assert first != second


@pytest.mark.parametrize("columns", [1, 2, 4, 12])
def test_grid_widths(spark, columns):
    data, catalog, pairs, cat = generated(spark)
    top = ranking.ranked_sellable(pairs, cat, 6, "affinity")
    cells = serving.grid_layout(top, columns).collect()
    sizes = {}
    for r in top.collect():
        sizes[r.product_id] = sizes.get(r.product_id, 0) + 1
    for c in cells:
        assert (c.grid_row, c.grid_col) == divmod(c.rank - 1, columns)
        assert c.width_pct == 100 // min(sizes[c.product_id], columns)
    assert serving.grid_layout(top, 0).count() == 0


def test_k_zero_and_k_beyond_list(spark):
    data, catalog, pairs, cat = generated(spark)
    assert ranking.ranked_sellable(pairs, cat, 0).count() == 0
    want = python_lists(data, catalog, 100, lambda r: (-r[2], -r[3].timestamp(), r[1]))
    assert golden.lists(ranking.ranked_sellable(pairs, cat, 100)) == want


def test_sources_for_disabled_and_no_fallback(spark):
    lines, headers, catalog = golden.lines(spark), golden.headers(spark), golden.catalog(spark)
    anchors = spark.createDataFrame([(10,), (50,), (80,)], "product_id long")
    partial = golden.as_set(serving.history_partners(lines, headers, anchors))
    assert {(a, b) for a, b, _, _ in partial} == {(10, 20), (10, 30), (10, 40), (10, 60), (10, 70), (10, 80), (80, 10)}
    pairs = serving.history_partners(lines, headers, anchors.where("product_id = 10"))
    audit = serving.serving_audit(
        anchors, serving.recommend_ungated(pairs, catalog, anchors, lines, headers, fallback=False), fallback=False
    )
    assert {(r.product_id, r.source, r.rows) for r in audit.collect()} == {(10, "pair_table", 4), (50, "none", 0), (80, "none", 0)}
    disabled = serving.recommend_ungated(pairs, catalog, anchors, lines, headers, enabled=False)
    audit = serving.serving_audit(anchors, disabled, enabled=False)
    assert {(r.product_id, r.source, r.rows) for r in audit.collect()} == {(10, "disabled", 4), (50, "disabled", 0), (80, "disabled", 1)}


def test_cards_without_placeholders(spark):
    recs = spark.createDataFrame(
        [(1, 1, 2, None, "pair_table"), (1, 2, 3, "", "pair_table"), (1, 3, 4, "0", "pair_table"), (1, 4, 5, "a.jpg", "pair_table")],
        "product_id long, rank int, other_id long, image string, source string",
    )
    names = spark.createDataFrame([(2, 1, " Two "), (3, 2, "THREE"), (4, 1, None)], "product_id long, language_id int, name string")
    cards = {r.rank: (r.name, r.show_image) for r in serving.product_cards(recs, names, 1, False).collect()}
    assert cards == {1: (" Two ", False), 2: (None, False), 3: (None, False), 4: (None, True)}
    assert all(r.show_image for r in serving.product_cards(recs, names, 1, True).collect())


def test_nested_grid_types(spark):
    _, _, pairs, cat = generated(spark)
    cells = serving.grid_layout(ranking.ranked_sellable(pairs, cat, 6).withColumn("source", F.lit("pair_table")), 4)
    nested = serving.nested_grid(cells)
    grid_type = nested.schema["grid"].dataType
    assert isinstance(grid_type, T.ArrayType) and isinstance(grid_type.elementType, T.ArrayType)
    assert [f.name for f in grid_type.elementType.elementType.fields] == ["other_id", "image", "width_pct"]
    for row in nested.collect():
        assert all(len(r) == 4 for r in row.grid[:-1]) and 1 <= len(row.grid[-1]) <= 4
