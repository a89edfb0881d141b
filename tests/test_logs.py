"""Diagnostic log parsing and the approximate reports' accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from copurchase.operators import logs, pairs
from copurchase.sources.shop import ShopTables


def test_parse_sets_aside_invalid_lines(spark):
    # made-up log lines for the test: valid, truncated, empty, numeric ts, array, written twice
    rows = [
        (1, "web-1", '{"ts":"2026-05-01T00:00:00+00:00","event":"render","products_id":5,"source":"pair_table","rows":2,"ms":0.5}'),
        (2, "web-1", '{"ts":"2026-05-01T00:00:01+00:00","event":"render","products_id":5,"ranki'),
        (3, "web-2", ""),
        (4, "web-2", '{"ts":12,"event":"render"}'),
        (5, "web-2", "[1, 2]"),
        (6, "web-2", '{"ts":"2026-05-01T00:00:00+00:00","event":"render","products_id":5,"source":"pair_table","rows":2,"ms":0.5}'),
        (7, "web-3", '{"ts":"2026-05-01T02:00:00+02:00","event":"observer_pairs_recorded","orders_id":9,"products_id":"7"}'),
    ]
    log = spark.createDataFrame(rows, "line_id long, host string, line string")
    parsed = {r.line_id: r for r in logs.parse_debug_log(log).collect()}
    assert set(parsed) == {1, 7}
    assert parsed[7].order_id == 9 and parsed[7].product_id == 7
    assert parsed[7].ts == parsed[1].ts
    assert {r.line_id for r in logs.rejected_log_lines(log).collect()} == {2, 3, 4, 5}


def nearest_rank(values, q):
    ordered = sorted(values)
    return ordered[max(math.ceil(q * len(ordered)), 1) - 1]


def test_latency_percentiles_within_five_percent(spark, sf001):
    events = logs.parse_debug_log(ShopTables(spark, sf001).debug_log())
    approx = {r.source: r for r in logs.render_latency_percentiles(events).collect()}
    exact = {}
    for r in logs.renders(events).where(F.col("ms").isNotNull()).select("source", "ms").collect():
        exact.setdefault(r.source, []).append(r.ms)
    assert set(approx) == set(exact)
    for source, values in exact.items():
        assert approx[source].renders == len(values)
        for q, name in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            want = nearest_rank(values, q)
            assert abs(approx[source][name] - want) <= 0.05 * abs(want) + 1e-12, (source, name)


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    tables = ShopTables(spark, sf001)
    events = logs.parse_debug_log(tables.debug_log())
    approx = {r.day: r.products_approx for r in logs.approx_daily_rendered_products(events).collect()}
    exact = logs.renders(events).where("product_id is not null").groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("product_id").alias("n")
    )
    for r in exact.collect():
        assert abs(approx[r.day] - r.n) <= 0.05 * r.n
    stats = pairs.approx_pair_stats(tables.stored_pairs()).first()
    exact_stats = pairs.pair_stats(tables.stored_pairs()).first()
    assert stats.pair_rows == exact_stats.pair_rows
    assert abs(stats.products_covered_approx - exact_stats.products_covered) <= 0.05 * exact_stats.products_covered
    empty = pairs.approx_pair_stats(tables.stored_pairs().limit(0)).first()
    assert (empty.pair_rows, empty.products_covered_approx) == (0, 0)


def events_frame(spark, rows):
    schema = ("line_id long, host string, ts timestamp, event string, product_id long, order_id long, "
              "source string, ranking string, rows long, ms double")
    return spark.createDataFrame(rows, schema)


def test_latency_sketch_on_built_rows_with_odd_values(spark):
    import datetime as dt
    import random

    generator = random.Random(11)
    when = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows, values = [], {"pair_table": [], "stock_fallback": []}
    for i in range(3000):
        source = "pair_table" if i % 3 else "stock_fallback"
        ms = round(generator.lognormvariate(-1.0, 1.6), 3)
        if i % 97 == 0:
            ms = 0.0
        if i % 389 == 0:
            ms = 12000.0
        rows.append((i, "web-1", when, "render", i % 50, None, source, "Affinity", 3, ms))
        values[source].append(ms)
    rows.append((9001, "web-1", when, "render", 1, None, "pair_table", None, 0, None))
    rows.append((9002, "web-1", when, "observer_pairs_recorded", 1, 5, None, None, None, 1.0))
    approx = {r.source: r for r in logs.render_latency_percentiles(events_frame(spark, rows)).collect()}
    for source, exact in values.items():
        assert approx[source].renders == len(exact)
        for q, name in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            want = nearest_rank(exact, q)
            assert abs(approx[source][name] - want) <= 0.05 * abs(want) + 1e-12, (source, name, want)


def test_daily_distinct_estimate_on_built_rows(spark):
    import datetime as dt

    rows = []
    for day in range(3):
        when = dt.datetime(2026, 5, 1 + day, 23, 59, tzinfo=dt.timezone.utc)
        for i in range(2000 * (day + 1)):
            rows.append((len(rows), "h", when, "render", i % (700 * (day + 1)), None, "pair_table", None, 1, 1.0))
        rows.append((len(rows), "h", when, "render", None, None, "pair_table", None, 1, 1.0))
    got = {r.day.day: (r.renders, r.products_approx) for r in logs.approx_daily_rendered_products(events_frame(spark, rows)).collect()}
    for day in range(3):
        renders, estimate = got[1 + day]
        assert renders == 2000 * (day + 1)
        assert abs(estimate - 700 * (day + 1)) <= 0.05 * 700 * (day + 1)


def test_only_one_strict_object_with_a_text_event_is_valid(spark):
    """Lines damaged on purpose, beside one good line."""
    good = '{"ts": "2026-05-01T10:00:00+00:00", "event": "render"}'
    bad = [good.replace('"', "'"), good + " tail", good + "}", good + ", " + good, good.replace('"render"', "5"), good.replace('"render"', "true"), good.replace('"render"', "{}")]
    log = spark.createDataFrame([(k, "web", line) for k, line in enumerate([good, *bad])], "line_id long, host string, line string")
    assert [r.line_id for r in logs.parse_debug_log(log).collect()] == [0]
