"""Physical plans: filters reach the scan, top-k is a partial limit before
the shuffle, and nothing runs as a Python UDF or a Cartesian product."""

from __future__ import annotations

import importlib

import pytest

from copurchase.operators import pairs, ranking
from copurchase.sources.shop import ShopTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_range_pushed_to_scan(spark, sf001):
    tables = ShopTables(spark, sf001)
    text = plan_text(pairs.build_pairs(tables.lines(), tables.headers(), 1, 500))
    assert "LessThanOrEqual(orders_id,500)" in text


def test_top_k_uses_window_group_limit(spark, sf001):
    tables = ShopTables(spark, sf001)
    text = plan_text(ranking.ranked_sellable(tables.stored_pairs(), tables.catalog(), 6))
    assert "WindowGroupLimit" in text


def test_single_anchor_read_is_pushed_down(spark, sf001):
    tables = ShopTables(spark, sf001)
    text = plan_text(ranking.recommend_one(tables.stored_pairs(), tables.catalog(), 17))
    assert "EqualTo(products_id,17)" in text


QUERIES = [
    ("build", "build_pairs"), ("build", "basket_pairs"), ("read", "recommend_with_fallback"),
    ("read", "stale_recommendations"), ("read", "request_cards"), ("maintain", "pair_symmetry_report"),
    ("logs", "render_latency_percentiles"), ("capture", "pair_deltas"), ("capture", "capture_gaps"),
]


@pytest.mark.parametrize("module_name,query", QUERIES)
def test_no_python_or_cartesian_operators(spark, sf001, module_name, query):
    module = importlib.import_module(f"copurchase.queries.{module_name}")
    text = plan_text(getattr(module, query)(spark, sf001))
    assert not [name for name in FORBIDDEN if name in text]
