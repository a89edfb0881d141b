"""Reports over the web servers' diagnostic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators import logs
from copurchase.plans.ingest import ingest_debug_log
from copurchase.queries.sql import LOG_EVENTS_CTE
from copurchase.session import work_folder
from copurchase.sources.shop import ShopTables


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_debug_log(ShopTables(spark, folder).debug_log())


def parse_debug_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw log: typed events written as a table, invalid lines
    written with their line id to a quarantine table; returns the events."""
    out = work_folder(spark, "debug-log")
    ingest_debug_log(ShopTables(spark, folder).debug_log(), f"{out}/events", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")


PARSE_DEBUG_LOG_SQL = f"""
WITH {LOG_EVENTS_CTE}
SELECT line_id, host, ts, event, product_id, order_id, source, ranking, rows, ms FROM events
"""


def render_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Render counts per serving source and ranking."""
    return logs.render_source_summary(_events(spark, folder))


RENDER_SOURCE_SUMMARY_SQL = f"""
WITH {LOG_EVENTS_CTE}
SELECT source, ranking, CAST(COUNT(*) AS BIGINT) AS renders, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
       CAST(COUNT(*) FILTER (WHERE rows = 0) AS BIGINT) AS empty_renders, CAST(SUM(rows) AS BIGINT) AS shown_rows
FROM events WHERE event = 'render' GROUP BY source, ranking
"""


def render_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate render latency percentiles per serving source."""
    return logs.render_latency_percentiles(_events(spark, folder))


def capture_event_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily capture event counts."""
    return logs.capture_event_daily(_events(spark, folder))


CAPTURE_EVENT_DAILY_SQL = f"""
WITH {LOG_EVENTS_CTE}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, event, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products
FROM events WHERE event IN ('observer_pairs_recorded', 'observer_skip_duplicate_product')
GROUP BY 1, 2
"""


def approx_daily_rendered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct rendered products per day."""
    return logs.approx_daily_rendered_products(_events(spark, folder))


def fallback_products_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Products served from history or shown empty, per the log."""
    return logs.fallback_products_from_log(_events(spark, folder))


FALLBACK_PRODUCTS_FROM_LOG_SQL = f"""
WITH {LOG_EVENTS_CTE}
SELECT product_id, CAST(COUNT(*) FILTER (WHERE source = 'stock_fallback') AS BIGINT) AS fallback_renders,
       CAST(COUNT(*) FILTER (WHERE rows = 0) AS BIGINT) AS empty_renders, MAX(ts) AS last_ts
FROM events
WHERE event = 'render' AND product_id IS NOT NULL AND (source = 'stock_fallback' OR rows = 0)
GROUP BY product_id
"""
