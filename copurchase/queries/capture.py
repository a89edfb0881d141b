"""Batch reports over the capture feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators import capture
from copurchase.queries.sql import FEED_LINES_CTE, feed_pairs_cte
from copurchase.sources.shop import ShopTables

# Default split between earlier and new lines for the pair-delta report.
DEFAULT_SPLIT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def dedup_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per captured line from its first delivery."""
    return capture.dedup_feed_events(ShopTables(spark, folder).feed())


DEDUP_FEED_EVENTS_SQL = """
WITH d AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY orders_products_id ORDER BY received_at, event_id) AS arrival,
           COUNT(*) OVER (PARTITION BY orders_products_id) AS deliveries
    FROM line_feed
)
SELECT orders_products_id AS line_id, event_id, orders_id AS order_id, products_id, products_quantity, ordered_at,
       received_at AS first_received_at, CAST(deliveries AS BIGINT) AS deliveries
FROM d WHERE arrival = 1
"""


def capture_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid captured line labelled recorded or skipped duplicate."""
    return capture.capture_audit(capture.feed_lines(ShopTables(spark, folder).feed()))


CAPTURE_AUDIT_SQL = f"""
WITH {FEED_LINES_CTE}
SELECT CASE WHEN line_id = MIN(line_id) OVER (PARTITION BY order_id, product_id)
            THEN 'observer_pairs_recorded' ELSE 'observer_skip_duplicate_product' END AS event,
       line_id, order_id, product_id
FROM feed_lines
"""


def pair_deltas(spark: SparkSession, folder: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Pair increments of the lines first arriving at or after ``split``,
    given the lines of their orders that arrived before it."""
    lines = capture.feed_lines(ShopTables(spark, folder).feed())
    earlier = F.col("received_at") < F.lit(split)
    return capture.pair_deltas(lines.where(earlier), lines.where(~earlier))


PAIR_DELTAS_SQL = f"""
WITH {FEED_LINES_CTE},
e AS (SELECT DISTINCT order_id, product_id FROM feed_lines WHERE received_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
n AS (
    SELECT order_id, product_id, MAX(ordered_at) AS ordered_at FROM feed_lines
    WHERE received_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY order_id, product_id
),
fresh AS (SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.order_id = n.order_id AND e.product_id = n.product_id)),
t AS (SELECT order_id, MAX(ordered_at) AS ordered_at FROM fresh GROUP BY order_id),
incs AS (
    SELECT f.order_id, f.product_id, e.product_id AS other_id FROM fresh f JOIN e ON e.order_id = f.order_id
    UNION ALL
    SELECT f.order_id, e.product_id, f.product_id FROM fresh f JOIN e ON e.order_id = f.order_id
    UNION ALL
    SELECT a.order_id, a.product_id, b.product_id FROM fresh a JOIN fresh b ON a.order_id = b.order_id AND a.product_id <> b.product_id
)
SELECT i.product_id, i.other_id, CAST(COUNT(*) AS BIGINT) AS order_count, MAX(t.ordered_at) AS last_ordered_at
FROM incs i JOIN t ON t.order_id = i.order_id GROUP BY i.product_id, i.other_id
"""


def late_lines(spark: SparkSession, folder: str, late_after_seconds: int = 600) -> DataFrame:
    """Lines that arrived long after their order's first line."""
    return capture.late_lines(ShopTables(spark, folder).feed(), late_after_seconds)


LATE_LINES_SQL = """
WITH a AS (
    SELECT orders_products_id AS line_id, MIN(orders_id) AS order_id, MIN(received_at) AS received_at
    FROM line_feed WHERE orders_id >= 1 GROUP BY orders_products_id
),
s AS (SELECT order_id, MIN(received_at) AS order_start FROM a GROUP BY order_id)
SELECT a.line_id, a.order_id, a.received_at, s.order_start,
       CAST(floor((epoch_us(a.received_at) - epoch_us(s.order_start)) / 1000000) AS BIGINT) AS delay_seconds
FROM a JOIN s ON s.order_id = a.order_id
WHERE epoch_us(a.received_at) - epoch_us(s.order_start) > 600 * 1000000
"""


def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines missing from the feed or from the shop's table, for captured
    orders."""
    tables = ShopTables(spark, folder)
    return capture.capture_gaps(tables.feed(), tables.lines())


CAPTURE_GAPS_SQL = """
WITH f AS (SELECT DISTINCT orders_products_id AS line_id, orders_id AS order_id FROM line_feed WHERE orders_id >= 1),
captured AS (SELECT DISTINCT order_id FROM f),
h AS (SELECT DISTINCT orders_products_id AS line_id, orders_id AS order_id FROM order_products)
SELECT line_id, order_id, 'missing_in_feed' AS side FROM h
WHERE order_id IN (SELECT order_id FROM captured) AND line_id NOT IN (SELECT orders_products_id FROM line_feed)
UNION ALL
SELECT line_id, order_id, 'missing_in_history' AS side FROM f WHERE line_id NOT IN (SELECT line_id FROM h)
"""

# The feed's own pair table: what the capture stream's increments add up to.
STREAM_PAIR_DELTAS_SQL = f"""
WITH {FEED_LINES_CTE}, {feed_pairs_cte()}
SELECT product_id, other_id, CAST(order_count AS BIGINT) AS order_count, last_ordered_at FROM feed_pairs
"""
