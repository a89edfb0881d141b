"""The pairs of many orders are spread over tasks by their number, not by the size of the orders."""

from __future__ import annotations

import datetime as dt

from copurchase.operators import pairs


def test_small_orders_are_not_merged_into_one_task(spark):
    lines = spark.createDataFrame([(o, p) for o in range(1, 41) for p in range(o, o + 5)], "order_id long, product_id long")
    headers = spark.createDataFrame([(o, dt.datetime(2026, 3, 1)) for o in range(1, 41)], "order_id long, ordered_at timestamp_ntz")
    found = pairs.order_pairs(lines, headers)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.count() == 40 * 5 * 4


def test_pairs_are_added_up_in_as_many_tasks_as_they_are_made(spark):
    made = spark.createDataFrame([(o, dt.datetime(2026, 3, 1), p, p + 1) for o in range(1, 41) for p in range(o, o + 5)],
                                 "order_id long, ordered_at timestamp_ntz, product_id long, other_id long")
    table = pairs.aggregate_pairs(made)
    assert table.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r.order_count for r in table.collect()) == 40 * 5
