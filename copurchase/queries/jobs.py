"""Stored-table jobs run end to end over the shop's tables.

Each job keeps its stored table in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns the resulting table
or report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators.pairs import build_pairs, pair_stats
from copurchase.plans import backfill as backfill_plan
from copurchase.plans import maintenance as maintenance_plan
from copurchase.plans.serve import serve_recommendations as serve_job
from copurchase.queries.sql import (
    AFFINITY_ORDER,
    DATED_HEADERS_CTE,
    LIVE_CTE,
    SELLABLE_STORED_CTE,
    STORED_PAIRS_CTE,
    VALID_LINES_CTE,
    history_pairs_cte,
    top_k_cte,
)
from copurchase.session import work_folder
from copurchase.sources.pair_table import PairTable
from copurchase.sources.shop import ShopTables


def _stored_table(spark: SparkSession, name: str, tables: ShopTables | None = None) -> PairTable:
    """A fresh stored table; with ``tables``, holding the shop's pair_store."""
    table = PairTable(spark, work_folder(spark, name))
    if tables is not None:
        table.import_table(tables.stored_pairs())
    return table


def seed_pair_table(spark: SparkSession, folder: str, cutover: int | None = None, max_pairs: int = 50,
                    ranking: str = "Affinity", chunk_orders: int = 500) -> DataFrame:
    """Seed an empty stored table from history up to the cutover, pruned."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "seed")
    backfill_plan.backfill(table, tables.lines(), tables.headers(), chunk_orders=chunk_orders, max_pairs=max_pairs,
                           ranking=ranking, cutover=cutover)
    return table.read()


def _pruned_history_sql(where: str, limit: int = 50) -> str:
    return f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {history_pairs_cte(where)}
SELECT product_id, other_id, order_count, last_ordered_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS rank FROM history_pairs)
WHERE rank <= {limit}
"""


# Seeding with the defaults: every order up to the highest id, pruned to 50 by affinity.
SEED_PAIR_TABLE_SQL = _pruned_history_sql("v.order_id <= (SELECT MAX(orders_id) FROM shop_orders)")


def resume_backfill(spark: SparkSession, folder: str, chunks: int = 100, chunk_orders: int = 500) -> DataFrame:
    """The stored table after a first backfill run limited to ``chunks``
    chunks (not pruned yet); a later run resumes at the next chunk."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "resume")
    backfill_plan.backfill(table, tables.lines(), tables.headers(), chunk_orders=chunk_orders, max_chunks=chunks)
    return table.read()


RESUME_BACKFILL_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {history_pairs_cte("v.order_id BETWEEN 1 AND 50000")}
SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs
"""


def backfill_status(spark: SparkSession, folder: str, finished: int = 0) -> DataFrame:
    """Backfill state against the highest order id, given the highest order
    id covered by finished chunks."""
    return backfill_plan.backfill_status(ShopTables(spark, folder).headers(), finished)


BACKFILL_STATUS_SQL = """
SELECT 'not_started' AS state, CAST(NULL AS BIGINT) AS next_order_id,
       CAST(COALESCE(MAX(orders_id), 0) AS BIGINT) AS max_order_id
FROM shop_orders
"""


def rebuild_pair_table(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Discard the stored table (the shop's pair_store) and rebuild it from
    full history."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "rebuild", tables)
    backfill_plan.rebuild(table, tables.lines(), tables.headers(), max_pairs=max_pairs)
    return table.read()


REBUILD_PAIR_TABLE_SQL = _pruned_history_sql("TRUE")


def ensure_pair_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure a pair table exists where the shop's pair_store is stored: the
    existing rows stay untouched, however often it runs."""
    table = _stored_table(spark, "ensure", ShopTables(spark, folder))
    table.ensure()
    table.ensure()
    return table.read()


STORED_ROWS_SQL = f"WITH {STORED_PAIRS_CTE} SELECT product_id, other_id, order_count, last_ordered_at FROM stored"
ENSURE_PAIR_TABLE_SQL = STORED_ROWS_SQL


def upsert_pair_delta(spark: SparkSession, folder: str, start: int = 1, end: int = 500) -> DataFrame:
    """Apply the pairs of orders [start, end] to the stored table as one
    batch; replaying it, also after compaction, changes nothing."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "upsert", tables)
    batch = f"orders-{start}-{end}"
    delta = build_pairs(tables.lines(), tables.headers(), start, end)
    table.upsert(delta, batch)
    table.upsert(delta, batch)
    maintenance_plan.compact_table(table)
    table.upsert(delta, batch)
    return table.read()


UPSERT_PAIR_DELTA_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {history_pairs_cte("v.order_id BETWEEN 1 AND 500")}, {STORED_PAIRS_CTE}
SELECT product_id, other_id, CAST(SUM(order_count) AS BIGINT) AS order_count, MAX(last_ordered_at) AS last_ordered_at
FROM (SELECT * FROM stored UNION ALL SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs)
GROUP BY product_id, other_id
"""


def compact_pair_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored table's live rows as one sorted snapshot."""
    table = _stored_table(spark, "compact", ShopTables(spark, folder))
    maintenance_plan.compact_table(table)
    return table.read()


COMPACT_PAIR_TABLE_SQL = STORED_ROWS_SQL


def storage_stats(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Live and reclaimable bytes of a stored table (the shop's pair_store)
    after a prune has superseded its first snapshot, with its row count."""
    table = _stored_table(spark, "storage", ShopTables(spark, folder))
    backfill_plan.prune_table(table, max_pairs)
    stats = table.storage_stats()
    rows = table.read().agg(F.count(F.lit(1)).cast("bigint").alias("live_rows"))
    return rows.select(
        F.lit(stats["live_bytes"]).cast("bigint").alias("live_bytes"),
        F.lit(stats["reclaimable_bytes"]).cast("bigint").alias("reclaimable_bytes"),
        "live_rows",
        F.lit(stats["pending_batches"]).cast("bigint").alias("pending_batches"),
    )


def maintenance_history(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """The records a stored table keeps for its status page, after a purge,
    a prune and a compaction of the shop's pair_store: kind, time and the
    figures of each job (rows before and after, limit, rows removed, bytes
    after and reclaimed)."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "history", tables)
    maintenance_plan.purge_table(table, tables.catalog())
    backfill_plan.prune_table(table, max_pairs)
    maintenance_plan.compact_table(table)
    return table.history().select(
        "kind", "ts",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("rows_before", "rows_after", "max_pairs", "rows_removed", "bytes_after", "bytes_reclaimed")],
    )


def purge_deleted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table after removing pairs with an end missing from the catalog."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "purge", tables)
    maintenance_plan.purge_table(table, tables.catalog())
    return table.read()


PURGE_DELETED_PRODUCTS_SQL = f"""
WITH {STORED_PAIRS_CTE}
SELECT * FROM stored
WHERE product_id IN (SELECT products_id FROM products) AND other_id IN (SELECT products_id FROM products)
"""


def _prune(spark: SparkSession, folder: str, max_pairs: int, ranking: str) -> DataFrame:
    table = _stored_table(spark, "prune", ShopTables(spark, folder))
    backfill_plan.prune_table(table, max_pairs, ranking)
    return table.read()


def prune_affinity(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Stored table pruned to each product's strongest pairs."""
    return _prune(spark, folder, max_pairs, "affinity")


def prune_recency(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Stored table pruned to each product's most recent pairs."""
    return _prune(spark, folder, max_pairs, "recency")


def refresh_pair_table(spark: SparkSession, folder: str, max_pairs: int = 50) -> DataFrame:
    """Fold newer history into the stored table, purge, then prune."""
    tables = ShopTables(spark, folder)
    table = _stored_table(spark, "refresh", tables)
    maintenance_plan.refresh_table(table, tables.lines(), tables.headers(), tables.catalog(),
                                   batch_id="history-refresh", max_pairs=max_pairs)
    return table.read()


REFRESH_PAIR_TABLE_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {history_pairs_cte()}, {STORED_PAIRS_CTE},
merged AS (
    SELECT product_id, other_id, CAST(SUM(order_count) AS BIGINT) AS order_count, MAX(last_ordered_at) AS last_ordered_at
    FROM (SELECT * FROM stored UNION ALL SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs)
    GROUP BY product_id, other_id
),
kept AS (
    SELECT * FROM merged
    WHERE product_id IN (SELECT products_id FROM products) AND other_id IN (SELECT products_id FROM products)
)
SELECT product_id, other_id, order_count, last_ordered_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS rank FROM kept)
WHERE rank <= 50
"""


def status_report(spark: SparkSession, folder: str, finished: int = 0) -> DataFrame:
    """One status row: stored table size and coverage, and backfill state."""
    tables = ShopTables(spark, folder)
    stats = pair_stats(tables.stored_pairs()).withColumn("_one", F.lit(1))
    state = backfill_plan.backfill_status(tables.headers(), finished).withColumn("_one", F.lit(1))
    return stats.join(state, "_one").select(
        "pair_rows", "products_covered", "state", "next_order_id", "max_order_id"
    )


STATUS_REPORT_SQL = """
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM pair_store) AS pair_rows,
       (SELECT CAST(COUNT(DISTINCT products_id) AS BIGINT) FROM pair_store) AS products_covered,
       'not_started' AS state, CAST(NULL AS BIGINT) AS next_order_id,
       (SELECT CAST(COALESCE(MAX(orders_id), 0) AS BIGINT) FROM shop_orders) AS max_order_id
"""


def serve_recommendations(spark: SparkSession, folder: str, audit: bool = True) -> DataFrame:
    """Precompute ranked lists for every catalog product and write them for
    a serving store (with one audit line per anchor)."""
    tables = ShopTables(spark, folder)
    out = work_folder(spark, "serve")
    return serve_job(tables.stored_pairs(), tables.catalog(), tables.lines(), tables.headers(), f"{out}/recommendations",
                     audit_path=f"{out}/audit" if audit else None)


SERVE_RECOMMENDATIONS_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
anchors AS (SELECT DISTINCT products_id AS product_id FROM products),
{top_k_cte("stored_top", "sellable", AFFINITY_ORDER)},
live_anchors AS (
    SELECT product_id FROM anchors a WHERE NOT EXISTS (SELECT 1 FROM sellable s WHERE s.product_id = a.product_id)
),
{LIVE_CTE},
recs AS (
    SELECT *, 'pair_table' AS source FROM stored_top WHERE product_id IN (SELECT product_id FROM anchors)
    UNION ALL
    SELECT *, 'stock_fallback' AS source FROM live
)
SELECT product_id, rank, other_id, order_count, last_ordered_at, image, source,
       CAST((rank - 1) // 3 AS INTEGER) AS grid_row, CAST((rank - 1) % 3 AS INTEGER) AS grid_col
FROM recs
"""


def serve_recommendations_disabled(spark: SparkSession, folder: str, audit: bool = True) -> DataFrame:
    """The serving job with the pair table switched off: every catalog product is
    answered from order history, and stored pairs are not read."""
    tables = ShopTables(spark, folder)
    out = work_folder(spark, "serve")
    return serve_job(None, tables.catalog(), tables.lines(), tables.headers(), f"{out}/recommendations", enabled=False,
                     audit_path=f"{out}/audit" if audit else None)


SERVE_RECOMMENDATIONS_DISABLED_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, live_anchors AS (SELECT DISTINCT products_id AS product_id FROM products), {LIVE_CTE}
SELECT *, 'disabled' AS source, CAST((rank - 1) // 3 AS INTEGER) AS grid_row, CAST((rank - 1) % 3 AS INTEGER) AS grid_col
FROM live
"""

PRUNE_AFFINITY_SQL = f"""
WITH {STORED_PAIRS_CTE}
SELECT product_id, other_id, order_count, last_ordered_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS rank FROM stored)
WHERE rank <= 50
"""

PRUNE_RECENCY_SQL = f"""
WITH {STORED_PAIRS_CTE}
SELECT product_id, other_id, order_count, last_ordered_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY last_ordered_at DESC, order_count DESC, other_id ASC) AS rank FROM stored)
WHERE rank <= 50
"""
