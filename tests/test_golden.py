"""The hand-worked shop in ``tests/golden.py``, end to end."""

from __future__ import annotations

from pyspark.sql import functions as F

from copurchase.functions.keys import product_key_id
from copurchase.operators import maintenance, pairs, ranking, serving
from copurchase.operators.cleaning import clean_lines, first_lines
from tests import golden


def built(spark):
    return pairs.build_pairs(golden.lines(spark), golden.headers(spark))


def anchors(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "product_id long")


def test_pair_table(spark):
    assert golden.as_set(built(spark)) == golden.expected_pairs()


def test_affinity_and_recency_lists(spark):
    table = built(spark)
    cat = golden.catalog(spark)
    assert golden.lists(ranking.ranked_sellable(table, cat, 6, "affinity"))[10] == [20, 30, 40, 80]
    assert golden.lists(ranking.ranked_sellable(table, cat, 6, "recency"))[10] == [40, 80, 20, 30]
    assert golden.lists(ranking.ranked_sellable(table, cat, 6, "no-such-ranking"))[10] == [20, 30, 40, 80]


def test_disabled_anchor_keeps_its_list(spark):
    shown = golden.lists(ranking.ranked_sellable(built(spark), golden.catalog(spark), 6, "affinity"))
    assert shown[60] == [90, 10]


def test_empty_lists_fall_back_and_find_nothing(spark):
    recs = serving.recommend_ungated(built(spark), golden.catalog(spark), anchors(spark, [50, 90]),
                                     golden.lines(spark), golden.headers(spark))
    assert recs.count() == 0
    audit = serving.serving_audit(anchors(spark, [50, 90]), recs)
    assert {(r.product_id, r.source, r.rows) for r in audit.collect()} == {(50, "stock_fallback", 0), (90, "stock_fallback", 0)}
    no_fallback = serving.recommend_ungated(built(spark), golden.catalog(spark), anchors(spark, [50]), fallback=False)
    audit = serving.serving_audit(anchors(spark, [50]), no_fallback, fallback=False)
    assert [(r.source, r.rows) for r in audit.collect()] == [("none", 0)]


def test_minimum_display(spark):
    top = ranking.ranked_sellable(built(spark), golden.catalog(spark), 6, "affinity")
    assert set(golden.lists(serving.display_gate(top, 3)).keys()) == {10}
    assert serving.display_gate(top, 0).count() == 0
    assert serving.display_gate(top, 1, columns=0).count() == 0
    assert serving.display_gate(top, 7).count() == 0


def test_grid(spark):
    top = ranking.ranked_sellable(built(spark), golden.catalog(spark), 6, "affinity").where("product_id = 10")
    cells = {(r.grid_row, r.grid_col, r.width_pct) for r in serving.grid_layout(top, 3).collect()}
    assert cells == {(0, 0, 33), (0, 1, 33), (0, 2, 33), (1, 0, 33)}
    nested = serving.nested_grid(serving.grid_layout(top.withColumn("source", F.lit("pair_table")), 3)).collect()
    assert [[c.other_id for c in row] for row in nested[0].grid] == [[20, 30, 40], [80]]


def test_prune_affinity(spark):
    kept = maintenance.prune_pairs(built(spark), 2, "affinity")
    rows = {(r.product_id, r.other_id) for r in kept.collect()}
    assert len(rows) == 12
    assert {o for p, o in rows if p == 10} == {20, 30}
    assert (40, 10) in rows and (10, 40) not in rows
    assert golden.as_set(maintenance.prune_pairs(kept, 2)) == golden.as_set(kept)
    assert maintenance.prune_pairs(built(spark), 2, "Random").count() == 12
    assert golden.as_set(maintenance.prune_pairs(built(spark), 0)) == golden.expected_pairs()


def test_prune_recency_loses_display(spark):
    kept = maintenance.prune_pairs(built(spark), 2, "recency")
    assert {r.other_id for r in kept.where("product_id = 10").collect()} == {60, 40}
    shown = golden.lists(ranking.ranked_sellable(kept, golden.catalog(spark), 2, "recency"))
    assert shown[10] == [40]


def test_prune_report(spark):
    report = maintenance.prune_report(built(spark), 2).first()
    assert (report.rows_before, report.rows_after, report.rows_removed, report.suggest_compact) == (16, 12, 4, False)
    assert maintenance.prune_report(built(spark), 0).first().rows_removed == 0
    assert maintenance.oversized_products(built(spark), 2).collect()[0].product_id == 10
    assert maintenance.oversized_products(built(spark), 0).count() == 0


def test_purge(spark):
    catalog = golden.catalog(spark)
    kept = maintenance.purge_pairs(built(spark), catalog)
    assert kept.count() == 14
    assert kept.where("product_id = 70 or other_id = 70").count() == 0
    assert kept.where("product_id = 60 or other_id = 60").count() == 4
    removed = maintenance.purged_rows(built(spark), catalog)
    assert {(r.product_id, r.missing) for r in removed.collect()} == {(70, "product"), (10, "other")}
    assert golden.as_set(maintenance.purge_pairs(kept, catalog)) == golden.as_set(kept)


def test_range_halves_merge_to_full(spark):
    lines, headers = golden.lines(spark), golden.headers(spark)
    merged = pairs.merge_pairs(pairs.build_pairs(lines, headers, 1, 500), pairs.build_pairs(lines, headers, 501, 1000))
    assert golden.as_set(merged) == golden.expected_pairs()


def test_partial_table_falls_back_for_missing_partner(spark):
    lines, headers = golden.lines(spark), golden.headers(spark)
    partial = pairs.build_pairs(lines, headers, 1, 3)
    recs = serving.recommend(partial, golden.catalog(spark), anchors(spark, [80]), lines, headers)
    assert [(r.other_id, r.source) for r in recs.collect()] == [(10, "stock_fallback")]


def test_live_recommend_is_recency_window(spark):
    live = serving.live_recommend(golden.lines(spark), golden.headers(spark), golden.catalog(spark), anchors(spark, [10]), 2)
    assert golden.lists(live)[10] == [40, 80]
    seeded = serving.live_recommend(golden.lines(spark), golden.headers(spark), golden.catalog(spark),
                                    anchors(spark, [10]), 2, seed=7)
    window = golden.lists(seeded)[10]
    full = [40, 80, 20, 30]
    assert len(window) == 2 and any(full[i:i + 2] == window for i in range(3))


def test_disabled_read_path_uses_history(spark):
    recs = serving.recommend(None, golden.catalog(spark), anchors(spark, [10]), golden.lines(spark),
                             golden.headers(spark), enabled=False)
    assert {r.source for r in recs.collect()} == {"disabled"}
    assert golden.lists(recs)[10] == [40, 80, 20, 30]


def test_product_keys(spark):
    df = spark.createDataFrame([("12:ab",), ("12",), ("x",), ("-3",), (None,), ("12 ",), ("99999999999999999999",)], "k string")
    assert [r.id for r in df.select(product_key_id("k").alias("id")).collect()] == [12, 12, None, None, None, 12, None]


def test_repeated_product_and_first_lines(spark):
    firsts = first_lines(golden.lines(spark)).where("order_id = 2").collect()
    assert {(r.product_id, r.dup_lines) for r in firsts} == {(10, 0), (20, 1)}
    assert clean_lines(golden.lines(spark)).where("order_id = 5").count() == 2


def test_empty_inputs(spark):
    empty_lines = golden.lines(spark).limit(0)
    table = pairs.build_pairs(empty_lines, golden.headers(spark))
    assert table.count() == 0
    stats = pairs.pair_stats(table).first()
    assert (stats.pair_rows, stats.products_covered) == (0, 0)
    report = maintenance.prune_report(table, 50).first()
    assert (report.rows_before, report.rows_after, report.rows_removed) == (0, 0, 0)
