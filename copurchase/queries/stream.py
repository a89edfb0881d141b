"""Capture jobs run over the shop's feed, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.plans import backfill as backfill_plan
from copurchase.queries.capture import STREAM_PAIR_DELTAS_SQL
from copurchase.queries.sql import (
    AFFINITY_ORDER,
    DATED_HEADERS_CTE,
    FEED_LINES_CTE,
    VALID_LINES_CTE,
    feed_pairs_cte,
    history_pairs_cte,
    top_k_cte,
)
from copurchase.session import work_folder
from copurchase.sources.pair_table import PairTable
from copurchase.sources.shop import LINE_FEED_SCHEMA, ShopTables, conform_feed
from copurchase.streaming.capture import maintain_pairs
from copurchase.streaming.capture import repair_missed_lines as repair
from copurchase.streaming.publish import ServedLists, maintain_lists

__all__ = ["STREAM_PAIR_DELTAS_SQL"]

# Since when the shop has reported its order lines (shop time).
CAPTURE_START = "2026-05-01 00:00:00"


def stream_pair_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Run capture over the whole feed into an empty stored table and return the total
    of its increments: the feed's own pair table."""
    table = PairTable(spark, f"{work_folder(spark, 'increments')}/table")
    maintain_pairs(ShopTables(spark, folder).feed_stream(), table, cutover=0).awaitTermination()
    return table.read()


def capture_line_stream(spark: SparkSession, folder: str, audit: bool = True) -> DataFrame:
    """Keep a stored table (the shop's pair_store) current from the feed
    stream; returns the stored table after the whole feed."""
    tables = ShopTables(spark, folder)
    root = work_folder(spark, "capture")
    table = PairTable(spark, f"{root}/table")
    table.import_table(tables.stored_pairs())
    query = maintain_pairs(tables.feed_stream(), table, audit_path=f"{root}/audit" if audit else None)
    query.awaitTermination()
    return table.read()


def publish_captured_lists(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Keep the stored table and the lists served from it current from the feed
    stream; returns the served lists after the whole feed."""
    tables = ShopTables(spark, folder)
    root = work_folder(spark, "publish")
    table, served = PairTable(spark, f"{root}/table"), ServedLists(spark, f"{root}/lists")
    table.import_table(tables.stored_pairs())
    maintain_lists(tables.feed_stream(), table, tables.catalog(), served, k=k).awaitTermination()
    return served.read()


def repair_missed_lines(spark: SparkSession, folder: str, since: str = CAPTURE_START) -> DataFrame:
    """The stored table after capture and a repair that adds the order lines the feed
    never carried."""
    tables = ShopTables(spark, folder)
    table = PairTable(spark, f"{work_folder(spark, 'repair')}/table")
    table.import_table(tables.stored_pairs())
    maintain_pairs(tables.feed_stream(), table).awaitTermination()
    repair(table, tables.feed(), tables.lines(), tables.headers(), since=since)
    return table.read()


def cutover_handoff(spark: SparkSession, folder: str, cutover: int | None = None) -> DataFrame:
    """Backfill history up to a pinned cutover while capture covers the later
    orders: one unpruned table, no order counted twice. The default cutover
    is just below the first order the feed captured."""
    tables = ShopTables(spark, folder)
    table = PairTable(spark, f"{work_folder(spark, 'handoff')}/table")
    if cutover is None:
        first = tables.feed().where(F.col("order_id") >= 1).agg(F.min("order_id").alias("m")).first()["m"]
        cutover = int(first) - 1 if first is not None else backfill_plan.max_order_id(tables.headers())
    table.pin_cutover(cutover)
    backfill_plan.backfill(table, tables.lines(), tables.headers(), max_pairs=0, cutover=cutover)
    maintain_pairs(tables.feed_stream(), table, name="capture").awaitTermination()
    return table.read()


CUTOVER_HANDOFF_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {FEED_LINES_CTE},
cut AS (SELECT MIN(orders_id) - 1 AS c FROM line_feed WHERE orders_id >= 1),
{history_pairs_cte("v.order_id <= (SELECT c FROM cut)")},
{feed_pairs_cte("order_id > (SELECT c FROM cut)")}
SELECT product_id, other_id, CAST(SUM(order_count) AS BIGINT) AS order_count, MAX(last_ordered_at) AS last_ordered_at
FROM (SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs
      UNION ALL SELECT product_id, other_id, order_count, last_ordered_at FROM feed_pairs)
GROUP BY product_id, other_id
"""


def capture_from(spark: SparkSession, feed_folder: str, table: PairTable, *, watermark: str | None = None,
                 max_files_per_trigger: int | None = 1, name: str = "capture", cutover: int | None = None,
                 audit_path: str | None = None) -> PairTable:
    """Run capture until the files now in ``feed_folder`` (raw line-feed
    Parquet files, as a landing folder receives them) are consumed."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    feed = conform_feed(reader.parquet(feed_folder))
    maintain_pairs(feed, table, cutover=cutover, name=name, watermark=watermark, audit_path=audit_path).awaitTermination()
    return table


CAPTURE_LINE_STREAM_SQL = f"""
WITH {FEED_LINES_CTE}, {feed_pairs_cte()},
stored AS (SELECT products_id AS product_id, also_products_id AS other_id, times_purchased AS order_count,
                  last_purchased AS last_ordered_at FROM pair_store)
SELECT product_id, other_id, CAST(SUM(order_count) AS BIGINT) AS order_count, MAX(last_ordered_at) AS last_ordered_at
FROM (SELECT * FROM stored UNION ALL SELECT product_id, other_id, order_count, last_ordered_at FROM feed_pairs)
GROUP BY product_id, other_id
"""

PUBLISH_CAPTURED_LISTS_SQL = f"""
WITH current_pairs AS ({CAPTURE_LINE_STREAM_SQL}),
sellable AS (
    SELECT c.*, p.products_image AS image
    FROM current_pairs c JOIN products p ON p.products_id = c.other_id AND p.products_status = 1
),
{top_k_cte("lists", "sellable", AFFINITY_ORDER)}
SELECT * FROM lists
"""

REPAIR_MISSED_LINES_SQL = f"""
WITH captured_table AS ({CAPTURE_LINE_STREAM_SQL}),
{VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {FEED_LINES_CTE},
missed AS (
    SELECT DISTINCT v.order_id, v.product_id, h.ordered_at
    FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id AND h.ordered_at >= TIMESTAMP '{CAPTURE_START}'
    WHERE v.line_id NOT IN (SELECT orders_products_id FROM line_feed)
),
captured AS (SELECT DISTINCT order_id, product_id FROM feed_lines),
added AS (
    SELECT order_id, product_id, ordered_at FROM missed m
    WHERE NOT EXISTS (SELECT 1 FROM captured c WHERE c.order_id = m.order_id AND c.product_id = m.product_id)
),
held AS (SELECT order_id, product_id FROM captured UNION SELECT order_id, product_id FROM added),
additions AS (
    SELECT a.product_id AS x, h.product_id AS y, a.order_id, a.ordered_at FROM added a JOIN held h ON a.order_id = h.order_id AND a.product_id <> h.product_id
    UNION
    SELECT h.product_id, a.product_id, a.order_id, a.ordered_at FROM added a JOIN held h ON a.order_id = h.order_id AND a.product_id <> h.product_id
)
SELECT product_id, other_id, CAST(SUM(order_count) AS BIGINT) AS order_count, MAX(last_ordered_at) AS last_ordered_at
FROM (SELECT * FROM captured_table
      UNION ALL SELECT x, y, COUNT(DISTINCT order_id), MAX(ordered_at) FROM additions GROUP BY x, y)
GROUP BY product_id, other_id
"""
