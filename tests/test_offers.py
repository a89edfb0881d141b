"""Bundles of three, on orders built for the test."""

from __future__ import annotations

import datetime as dt

from copurchase.operators import offers
from copurchase.operators.cleaning import with_order_time


def test_bundles_when_no_table_is_small_enough_to_broadcast(spark):
    day = dt.datetime(2026, 3, 1)
    orders = {1: (1, 2, 3), 2: (1, 2, 3), 3: (1, 2, 4), 4: (2, 5)}
    lines = spark.createDataFrame([(10 * o + p, o, str(p)) for o, products in orders.items() for p in products],
                                  "line_id long, order_id long, raw_product string")
    headers = spark.createDataFrame([(o, day + dt.timedelta(days=o)) for o in orders], "order_id long, ordered_at timestamp_ntz")
    catalog = spark.createDataFrame([(p, 1, None) for p in range(1, 6)], "product_id long, status int, image string")
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:
        spark.conf.set(name, "-1")
    try:
        found = {tuple(row)[:4] for row in offers.bundle_offers(with_order_time(lines, headers), catalog).collect()}
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert found == {(1, 2, 3, 2), (2, 1, 3, 2), (3, 1, 2, 2), (4, 1, 2, 1)}


def test_customers_meet_their_purchases_once(spark):
    """A purchase is left out of a customer's candidates without comparing the two again, which takes long for many customers."""
    day = dt.datetime(2026, 3, 1)
    pairs = spark.createDataFrame([(1, 2, 5, day), (1, 3, 2, day), (2, 1, 5, day), (2, 3, 4, day), (2, 4, 9, day), (5, 1, 1, day)],
                                  "product_id long, other_id long, order_count long, last_ordered_at timestamp_ntz")
    purchases = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (8, 1), (9, 3), (6, 5), (6, 4)], "customer_id long, product_id long")
    catalog = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, 0, "d")], "product_id long, status int, image string")
    found = offers.customer_recommendations(pairs, purchases, catalog)
    assert {tuple(r) for r in found.collect()} == {(7, 1, 3, 6, day, "c"), (8, 1, 2, 5, day, "b"), (8, 2, 3, 2, day, "c"), (6, 1, 1, 1, day, "a")}
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
