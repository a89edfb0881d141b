"""Figures for decisions about rankings, limits and rebuilds, and offers to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.functions.keys import id_at_least_one
from copurchase.operators import evaluation, offers
from copurchase.operators.cleaning import clean_lines, dated_headers, valid_lines, with_order_time
from copurchase.queries.build import MERGE_PAIR_TABLES_SQL, merge_pair_tables
from copurchase.queries.jobs import REFRESH_PAIR_TABLE_SQL, refresh_pair_table
from copurchase.queries.sql import (
    AFFINITY_ORDER,
    DATED_HEADERS_CTE,
    FEED_LINES_CTE,
    RANDOM_ORDER,
    RECENCY_ORDER,
    VALID_LINES_CTE,
    history_pairs_cte,
)
from copurchase.queries.stream import CAPTURE_START
from copurchase.session import work_folder
from copurchase.sources.shop import ShopTables
from copurchase.streaming.capture import valid_feed_lines


def ranking_backtest(spark: SparkSession, folder: str, split: str = "2026-05-01 00:00:00", k: int = 6) -> DataFrame:
    """How often the lists of each ranking, built from orders before ``split``, hold
    a product that later orders combined."""
    tables = ShopTables(spark, folder)
    return evaluation.ranking_backtest(with_order_time(tables.lines(), tables.headers()), tables.catalog(), split, k)


def _lists_sql(name: str, order: str) -> str:
    return f"""SELECT '{name}' AS ranking, product_id, other_id
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {order}) AS rank FROM sellable) WHERE rank <= 6"""


RANKING_BACKTEST_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {history_pairs_cte("h.ordered_at < TIMESTAMP '2026-05-01'")},
sellable AS (SELECT * FROM history_pairs WHERE other_id IN (SELECT products_id FROM products WHERE products_status = 1)),
lists AS ({_lists_sql("Affinity", AFFINITY_ORDER)} UNION ALL {_lists_sql("Recency", RECENCY_ORDER)} UNION ALL {_lists_sql("Random", RANDOM_ORDER)}),
later AS (
    SELECT DISTINCT v.order_id, v.product_id
    FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id AND h.ordered_at >= TIMESTAMP '2026-05-01'
),
cases AS (SELECT * FROM later QUALIFY COUNT(*) OVER (PARTITION BY order_id) > 1),
hits AS (
    SELECT DISTINCT l.ranking, c.order_id, c.product_id
    FROM cases c JOIN lists l ON l.product_id = c.product_id JOIN cases o ON o.order_id = c.order_id AND o.product_id = l.other_id
),
totals AS (SELECT COUNT(*) AS cases, COUNT(*) FILTER (product_id IN (SELECT product_id FROM lists)) AS answered FROM cases)
SELECT r.ranking, cases, answered, (SELECT COUNT(*) FROM hits h WHERE h.ranking = r.ranking) AS hits,
       (SELECT COUNT(*) FROM hits h WHERE h.ranking = r.ranking) / NULLIF(cases, 0) AS hit_rate
FROM totals, (VALUES ('Affinity'), ('Recency'), ('Random')) r(ranking)
"""


def prune_limit_impact(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Size and changed lists for each limit on the pairs of a product, before any row is removed."""
    return evaluation.prune_limit_impact(merge_pair_tables(spark, folder), ShopTables(spark, folder).catalog(), k)


def _top_sql(source: str, order: str) -> str:
    return f"""(SELECT max_pairs, product_id, LIST(other_id ORDER BY rank) AS ids
        FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY max_pairs, product_id ORDER BY {order}) AS rank FROM {source}) WHERE rank <= 6 GROUP BY ALL)"""


def _changed_sql(order: str) -> str:
    return f"""(SELECT COUNT(*) FROM {_top_sql("whole", order)} a LEFT JOIN {_top_sql("kept", order)} b USING (max_pairs, product_id)
        WHERE a.max_pairs = l.max_pairs AND b.ids IS DISTINCT FROM a.ids)"""


PRUNE_LIMIT_IMPACT_SQL = f"""
WITH merged AS ({MERGE_PAIR_TABLES_SQL}),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS place FROM merged),
limits AS (SELECT CAST(UNNEST([0, 25, 50, 100, 250]) AS BIGINT) AS max_pairs),
whole AS (SELECT * FROM limits, placed WHERE other_id IN (SELECT products_id FROM products WHERE products_status = 1)),
kept AS (SELECT * FROM whole WHERE max_pairs = 0 OR place <= max_pairs)
SELECT max_pairs, (SELECT COUNT(*) FROM placed WHERE l.max_pairs = 0 OR place <= l.max_pairs) AS rows_after,
       (SELECT COUNT(DISTINCT product_id) FROM placed WHERE l.max_pairs > 0 AND place > l.max_pairs) AS products_pruned,
       {_changed_sql(AFFINITY_ORDER)} AS affinity_changed, {_changed_sql(RECENCY_ORDER)} AS recency_changed
FROM limits l
"""


def capture_drift_report(spark: SparkSession, folder: str, since: str = CAPTURE_START) -> DataFrame:
    """Pairs whose captured orders no longer match order history since ``since``."""
    tables = ShopTables(spark, folder)
    recent = F.col("ordered_at") >= F.lit(since).cast("timestamp_ntz")
    recorded = valid_lines(tables.lines()).join(dated_headers(tables.headers()).where(recent), "order_id")
    return evaluation.capture_drift(valid_feed_lines(tables.feed()).where(recent), recorded)


CAPTURE_DRIFT_REPORT_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {FEED_LINES_CTE},
captured AS (SELECT DISTINCT order_id, product_id FROM feed_lines WHERE ordered_at >= TIMESTAMP '{CAPTURE_START}'),
recorded AS (
    SELECT DISTINCT v.order_id, v.product_id
    FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id AND h.ordered_at >= TIMESTAMP '{CAPTURE_START}'
),
c AS (SELECT a.product_id, b.product_id AS other_id, COUNT(*) AS n FROM captured a JOIN captured b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT a.product_id, b.product_id AS other_id, COUNT(*) AS n FROM recorded a JOIN recorded b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, other_id, COALESCE(c.n, 0) AS captured_count, COALESCE(r.n, 0) AS recorded_count, COALESCE(c.n, 0) - COALESCE(r.n, 0) AS drift
FROM c FULL JOIN r USING (product_id, other_id) WHERE c.n IS DISTINCT FROM r.n
"""


def customer_recommendations(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """For every customer, the sellable products most often bought together with what
    they have, written as a table for the mailing system."""
    tables = ShopTables(spark, folder)
    buyers = tables.raw("shop_orders").select(F.col("orders_id").alias("order_id"), F.col("customers_id").alias("customer_id"))
    purchases = clean_lines(tables.lines()).join(buyers.where(id_at_least_one("order_id")), "order_id")
    out = f"{work_folder(spark, 'mailing')}/recommendations"
    offers.customer_recommendations(refresh_pair_table(spark, folder), purchases, tables.catalog(), k).write.parquet(out)
    return spark.read.parquet(out)


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH stored_table AS ({REFRESH_PAIR_TABLE_SQL}), {VALID_LINES_CTE},
bought AS (SELECT DISTINCT o.customers_id AS customer_id, v.product_id FROM valid_lines v JOIN shop_orders o ON o.orders_id = v.order_id),
scored AS (
    SELECT b.customer_id, t.other_id, CAST(SUM(t.order_count) AS BIGINT) AS score, MAX(t.last_ordered_at) AS last_ordered_at, p.products_image AS image
    FROM bought b JOIN stored_table t USING (product_id) JOIN products p ON p.products_id = t.other_id AND p.products_status = 1
    WHERE NOT EXISTS (SELECT 1 FROM bought h WHERE h.customer_id = b.customer_id AND h.product_id = t.other_id)
    GROUP BY b.customer_id, t.other_id, p.products_image
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, other_id, score, last_ordered_at, image
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, last_ordered_at DESC, other_id) AS rank FROM scored)
WHERE rank <= 6
"""


def bundle_offers(spark: SparkSession, folder: str) -> DataFrame:
    """For every sellable product, the two others that most orders combine with it."""
    tables = ShopTables(spark, folder)
    return offers.bundle_offers(with_order_time(tables.lines(), tables.headers()), tables.catalog())


BUNDLE_OFFERS_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
held AS (
    SELECT DISTINCT v.order_id, v.product_id AS id, h.ordered_at
    FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id
    WHERE v.product_id IN (SELECT products_id FROM products WHERE products_status = 1)
),
trios AS (
    SELECT a.id AS x, b.id AS y, c.id AS z, COUNT(*) AS order_count, MAX(a.ordered_at) AS last_ordered_at
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.id < b.id JOIN held c ON b.order_id = c.order_id AND b.id < c.id GROUP BY ALL
),
views AS (
    SELECT x AS product_id, y AS first_id, z AS second_id, order_count, last_ordered_at FROM trios
    UNION ALL SELECT y, x, z, order_count, last_ordered_at FROM trios
    UNION ALL SELECT z, x, y, order_count, last_ordered_at FROM trios
)
SELECT * FROM views
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY order_count DESC, last_ordered_at DESC, first_id, second_id) = 1
"""
