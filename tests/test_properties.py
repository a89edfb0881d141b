"""Laws of the pair table, checked on generated baskets against a
brute-force Python build."""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from copurchase.operators import maintenance, pairs
from copurchase.operators.cleaning import valid_lines
from tests import golden

baskets_strategy = st.lists(
    st.tuples(st.integers(1, 12), st.lists(st.integers(-1, 9), min_size=0, max_size=7), st.integers(1, 28)),
    min_size=0, max_size=12, unique_by=lambda t: t[0],
)


def frames(spark, orders):
    lines, line_id = [], 0
    for order_id, products, _ in orders:
        for product in products:
            line_id += 1
            lines.append((line_id, order_id, str(product)))
    headers = [(order_id, dt.datetime(2026, 2, d)) for order_id, _, d in orders]
    header_schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("ordered_at", T.TimestampNTZType())])
    return (spark.createDataFrame(lines, "line_id long, order_id long, raw_product string"),
            spark.createDataFrame(headers, header_schema))


def brute_force(orders):
    counts, last = {}, {}
    for _, products, d in orders:
        valid = sorted({p for p in products if p >= 1})
        for a, b in itertools.permutations(valid, 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
            last[(a, b)] = max(last.get((a, b), dt.datetime.min), dt.datetime(2026, 2, d))
    return {(a, b, n, last[(a, b)]) for (a, b), n in counts.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=baskets_strategy, bulk=st.sampled_from([2, 3, 500]))
def test_build_matches_brute_force(spark, orders, bulk):
    lines, headers = frames(spark, orders)
    assert golden.as_set(pairs.build_pairs(lines, headers, bulk_basket=bulk)) == brute_force(orders)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=baskets_strategy, cut=st.integers(1, 12))
def test_split_by_order_merges_to_full(spark, orders, cut):
    lines, headers = frames(spark, orders)
    merged = pairs.merge_pairs(pairs.build_pairs(lines, headers, 1, cut), pairs.build_pairs(lines, headers, cut + 1, None))
    assert golden.as_set(merged) == brute_force(orders)


def test_symmetric_and_sum_law(spark):
    lines, headers = golden.lines(spark), golden.headers(spark)
    table = pairs.build_pairs(lines, headers)
    rows = golden.as_set(table)
    assert {(b, a, n, t) for a, b, n, t in rows} == rows
    profile = pairs.basket_size_profile(lines.join(headers.select("order_id"), "order_id", "left_semi"))
    assert sum(r.pair_increments for r in profile.collect()) == sum(n for _, _, n, _ in rows)


def test_duplicated_lines_change_nothing(spark):
    lines, headers = golden.lines(spark), golden.headers(spark)
    doubled = lines.unionByName(lines)
    assert golden.as_set(pairs.build_pairs(doubled, headers)) == golden.expected_pairs()


def test_merge_with_empty_is_neutral(spark):
    table = pairs.build_pairs(golden.lines(spark), golden.headers(spark))
    assert golden.as_set(pairs.merge_pairs(table, table.limit(0))) == golden.expected_pairs()


def test_prune_and_purge_idempotent(spark):
    table = pairs.build_pairs(golden.lines(spark), golden.headers(spark))
    once = maintenance.prune_pairs(table, 1, "recency")
    assert golden.as_set(maintenance.prune_pairs(once, 1, "recency")) == golden.as_set(once)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=baskets_strategy, bulk=st.sampled_from([2, 500]), chosen=st.sets(st.integers(1, 9), max_size=4))
def test_anchor_restricted_pairs_match_brute_force(spark, orders, bulk, chosen):
    lines, headers = frames(spark, orders)
    anchors = spark.createDataFrame([(a,) for a in sorted(chosen)], "product_id long")
    got = pairs.aggregate_pairs(pairs.order_pairs(valid_lines(lines), headers, bulk, anchors=anchors))
    want = {row for row in brute_force(orders) if row[0] in chosen}
    assert golden.as_set(got) == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=baskets_strategy, bulk=st.sampled_from([2, 500]), chosen=st.sets(st.integers(1, 9), max_size=5))
def test_partner_restricted_build_matches_brute_force(spark, orders, bulk, chosen):
    lines, headers = frames(spark, orders)
    partners = spark.createDataFrame([(p,) for p in sorted(chosen)], "other_id long")
    got = pairs.build_pairs(lines, headers, bulk_basket=bulk, partners=partners)
    assert golden.as_set(got) == {row for row in brute_force(orders) if row[1] in chosen}
