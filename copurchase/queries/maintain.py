"""Maintenance figures over the stored pair table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators import maintenance, pairs
from copurchase.queries.sql import STORED_PAIRS_CTE
from copurchase.sources.shop import ShopTables


def purge_removed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs a purge removes, with the missing side."""
    tables = ShopTables(spark, folder)
    return maintenance.purged_rows(tables.stored_pairs(), tables.catalog())


PURGE_REMOVED_PAIRS_SQL = f"""
WITH {STORED_PAIRS_CTE}, ids AS (SELECT DISTINCT products_id AS id FROM products)
SELECT product_id, other_id, order_count, last_ordered_at,
       CASE WHEN product_id NOT IN (SELECT id FROM ids) AND other_id NOT IN (SELECT id FROM ids) THEN 'both'
            WHEN product_id NOT IN (SELECT id FROM ids) THEN 'product' ELSE 'other' END AS missing
FROM stored
WHERE product_id NOT IN (SELECT id FROM ids) OR other_id NOT IN (SELECT id FROM ids)
"""


def oversized_products(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Anchors with more stored rows than the limit."""
    return maintenance.oversized_products(ShopTables(spark, folder).stored_pairs(), max_pairs)


OVERSIZED_PRODUCTS_SQL = f"""
WITH {STORED_PAIRS_CTE}
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS pair_count FROM stored GROUP BY product_id HAVING COUNT(*) > 50
"""


def prune_report(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Totals a prune of the stored table would produce."""
    return maintenance.prune_report(ShopTables(spark, folder).stored_pairs(), max_pairs)


PRUNE_REPORT_SQL = f"""
WITH {STORED_PAIRS_CTE}, d AS (SELECT product_id, COUNT(*) AS n FROM stored GROUP BY product_id),
t AS (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_before,
             CAST(COALESCE(SUM(least(n, 50)), 0) AS BIGINT) AS rows_after FROM d)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed, CAST(50 AS BIGINT) AS max_pairs,
       (rows_before - rows_after) >= 100000 AS suggest_compact
FROM t
"""


def pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and exact distinct anchors of the stored table."""
    return pairs.pair_stats(ShopTables(spark, folder).stored_pairs())


PAIR_STATS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS pair_rows, CAST(COUNT(DISTINCT products_id) AS BIGINT) AS products_covered
FROM pair_store
"""


def approx_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and approximate distinct anchors (HyperLogLog++)."""
    return pairs.approx_pair_stats(ShopTables(spark, folder).stored_pairs())


def pair_degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors per number of stored rows."""
    return maintenance.pair_degree_profile(ShopTables(spark, folder).stored_pairs())


PAIR_DEGREE_PROFILE_SQL = """
WITH d AS (SELECT products_id, COUNT(*) AS degree FROM pair_store GROUP BY products_id)
SELECT CAST(degree AS BIGINT) AS degree, CAST(COUNT(*) AS BIGINT) AS products,
       CAST(COUNT(*) * degree AS BIGINT) AS pair_rows
FROM d GROUP BY degree
"""


def pair_symmetry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose reverse is missing or disagrees."""
    return maintenance.pair_symmetry_report(ShopTables(spark, folder).stored_pairs())


PAIR_SYMMETRY_REPORT_SQL = f"""
WITH {STORED_PAIRS_CTE}
SELECT a.product_id, a.other_id, a.order_count, b.order_count AS reverse_count,
       a.last_ordered_at, b.last_ordered_at AS reverse_last,
       CASE WHEN b.product_id IS NULL THEN 'missing_reverse' ELSE 'mismatch' END AS issue
FROM stored a LEFT JOIN stored b ON b.product_id = a.other_id AND b.other_id = a.product_id
WHERE b.product_id IS NULL OR a.order_count <> b.order_count OR a.last_ordered_at <> b.last_ordered_at
"""

