"""Building the pair table from order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators import cleaning, pairs
from copurchase.queries.sql import (
    DATED_HEADERS_CTE,
    HISTORY_PAIRS_CTE,
    STORED_PAIRS_CTE,
    VALID_LINES_CTE,
    history_pairs_cte,
)
from copurchase.sources.shop import ShopTables


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines with integer ids, one row per line id."""
    return cleaning.clean_lines(ShopTables(spark, folder).lines())


CLEAN_ORDER_LINES_SQL = f"WITH {VALID_LINES_CTE} SELECT line_id, order_id, product_id FROM valid_lines"


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines cleaning rejects, each with the first reason that applies."""
    return cleaning.quarantine_lines(ShopTables(spark, folder).lines())


QUARANTINE_BAD_LINES_SQL = """
WITH parsed AS (
    SELECT DISTINCT orders_products_id AS line_id, orders_id AS order_id, products_id AS raw_product,
           TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) AS pid
    FROM order_products
), reasons AS (
    SELECT line_id, order_id, raw_product,
           CASE WHEN order_id < 1 THEN 'bad_order'
                WHEN raw_product IS NULL THEN 'null_product'
                WHEN pid IS NULL THEN 'unparsable_product'
                WHEN pid < 1 THEN 'nonpositive_product'
                WHEN line_id < 1 THEN 'bad_line' END AS reason
    FROM parsed
)
SELECT line_id, order_id, raw_product, reason FROM reasons WHERE reason IS NOT NULL
"""


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of distinct products per order."""
    return pairs.basket_pairs(ShopTables(spark, folder).lines())


BASKET_PAIRS_SQL = f"""
WITH {VALID_LINES_CTE}, p AS (SELECT DISTINCT order_id, product_id FROM valid_lines)
SELECT a.order_id, a.product_id, b.product_id AS other_id
FROM p a JOIN p b ON a.order_id = b.order_id AND a.product_id <> b.product_id
"""


def lines_with_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with their order's purchase time; headerless lines vanish."""
    tables = ShopTables(spark, folder)
    return cleaning.with_order_time(tables.lines(), tables.headers())


LINES_WITH_ORDER_TIME_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}
SELECT v.line_id, v.order_id, v.product_id, h.ordered_at
FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id
"""


def build_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pair table of full order history."""
    tables = ShopTables(spark, folder)
    return pairs.build_pairs(tables.lines(), tables.headers())


BUILD_PAIRS_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {HISTORY_PAIRS_CTE}
SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs
"""


def build_pairs_range(spark: SparkSession, folder: str, start: int = 1, end: int = 500) -> DataFrame:
    """The pair table of the orders with ids in [start, end], as one backfill chunk."""
    tables = ShopTables(spark, folder)
    return pairs.build_pairs(tables.lines(), tables.headers(), start, end)


BUILD_PAIRS_RANGE_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {history_pairs_cte("v.order_id BETWEEN 1 AND 500")}
SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs
"""


def merge_pair_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored pair table folded with the pair table of newer history."""
    tables = ShopTables(spark, folder)
    return pairs.merge_pairs(tables.stored_pairs(), pairs.build_pairs(tables.lines(), tables.headers()))


MERGE_PAIR_TABLES_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {HISTORY_PAIRS_CTE}, {STORED_PAIRS_CTE},
both_sides AS (
    SELECT * FROM stored UNION ALL SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs
)
SELECT product_id, other_id, CAST(SUM(order_count) AS BIGINT) AS order_count, MAX(last_ordered_at) AS last_ordered_at
FROM both_sides GROUP BY product_id, other_id
"""


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """First line of each product in an order, with the count of repeats."""
    return cleaning.first_lines(ShopTables(spark, folder).lines())


FIRST_LINES_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT order_id, product_id, MIN(line_id) AS line_id, CAST(COUNT(DISTINCT line_id) - 1 AS BIGINT) AS dup_lines
FROM valid_lines GROUP BY order_id, product_id
"""


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and pair increments per basket size."""
    return pairs.basket_size_profile(ShopTables(spark, folder).lines())


BASKET_SIZE_PROFILE_SQL = f"""
WITH {VALID_LINES_CTE},
sizes AS (SELECT order_id, COUNT(DISTINCT product_id) AS n FROM valid_lines GROUP BY order_id)
SELECT CAST(n AS BIGINT) AS n_products, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) * n * (n - 1) AS BIGINT) AS pair_increments
FROM sizes GROUP BY n
"""


def built_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and distinct anchors of the pair table built from history."""
    tables = ShopTables(spark, folder)
    return pairs.pair_stats(pairs.build_pairs(tables.lines(), tables.headers()))


BUILT_PAIR_STATS_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {HISTORY_PAIRS_CTE}
SELECT CAST(COUNT(*) AS BIGINT) AS pair_rows, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products_covered
FROM history_pairs
"""
