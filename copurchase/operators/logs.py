"""Diagnostic log ingestion and reports.

Web servers write one JSON object per line: ``ts`` (ISO-8601 with offset)
and ``event``; ``render`` events add ``products_id``, ``source``,
``ranking``, ``rows`` and ``ms``; capture events add ``orders_id`` and
``products_id``. Raw logs hold truncated and empty lines and lines written
twice, so ingestion deduplicates by text and sets invalid lines aside.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.functions.time import utc_day

# Every field is read as text and cast afterwards, so a number written as a
# string still parses and a malformed line is caught by the corrupt column.
EVENT_FIELDS = ["ts", "event", "products_id", "orders_id", "source", "ranking", "rows", "ms"]
_CORRUPT = "_corrupt_line"
EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS] + [T.StructField(_CORRUPT, T.StringType())])

# ISO-8601 date-time with a zone offset (or Z).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

PARSED_COLUMNS = ["line_id", "host", "ts", "event", "product_id", "order_id", "source", "ranking", "rows", "ms"]

CAPTURE_EVENTS = ("observer_pairs_recorded", "observer_skip_duplicate_product")


def _distinct_lines(log: DataFrame) -> DataFrame:
    """Identical text counts once: the smallest line id and its host."""
    first = F.min(F.struct("line_id", "host"))
    return log.groupBy("line").agg(first.alias("first")).select("first.line_id", "first.host", "line")


def _parsed(log: DataFrame) -> DataFrame:
    fields = F.from_json("line", EVENT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return _distinct_lines(log).withColumn("j", fields)


def _one_strict_object() -> F.Column:
    """Whether the line is exactly one JSON object, in strict syntax, with text as ``event``."""
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    event = F.schema_of_variant(F.try_variant_get(whole, "$[0].event", "variant"))
    return F.coalesce(event == "STRING", F.lit(False)) & F.try_variant_get(whole, "$[1]", "variant").isNull()


def _validity() -> F.Column:
    text = F.trim(F.col("line"))
    ts = F.col("j.ts")
    return (
        F.col("line").isNotNull() & text.startswith("{") & text.endswith("}")
        & F.col(f"j.{_CORRUPT}").isNull()
        & ts.isNotNull() & ts.rlike(ISO_WITH_OFFSET) & F.try_to_timestamp(ts).isNotNull()
        & F.col("j.event").isNotNull() & _one_strict_object()
    )


def parsed_log(log: DataFrame) -> DataFrame:
    """Distinct log lines with their parsed fields (``j``), before the
    validity split; ``typed_events`` and ``rejected_lines`` take it apart."""
    return _parsed(log)


def parse_debug_log(log: DataFrame) -> DataFrame:
    """Valid log lines as typed rows (one per distinct text); absent or null
    fields give null, text is kept as written."""
    return typed_events(_parsed(log))


def typed_events(parsed: DataFrame) -> DataFrame:
    """The valid lines of ``parsed_log`` output as typed rows."""
    return parsed.where(_validity()).select(
        "line_id",
        "host",
        F.try_to_timestamp(F.col("j.ts")).alias("ts"),
        F.col("j.event").alias("event"),
        F.col("j.products_id").try_cast("bigint").alias("product_id"),
        F.col("j.orders_id").try_cast("bigint").alias("order_id"),
        F.col("j.source").alias("source"),
        F.col("j.ranking").alias("ranking"),
        F.col("j.rows").try_cast("bigint").alias("rows"),
        F.col("j.ms").try_cast("double").alias("ms"),
    )


def rejected_log_lines(log: DataFrame) -> DataFrame:
    """Lines that are not valid events (empty, truncated, malformed), kept
    with their line id for a quarantine table."""
    return rejected_lines(_parsed(log))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The invalid lines of ``parsed_log`` output."""
    return parsed.where(~_validity() | _validity().isNull()).select("line_id", "host", "line")


def renders(events: DataFrame) -> DataFrame:
    return events.where(F.col("event") == "render")


def render_source_summary(events: DataFrame) -> DataFrame:
    """Per (source, ranking): renders, distinct products, empty renders and
    shown rows. A null ranking forms its own group."""
    return renders(events).groupBy("source", "ranking").agg(
        F.count(F.lit(1)).cast("bigint").alias("renders"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
        F.count(F.when(F.col("rows") == 0, F.lit(1))).cast("bigint").alias("empty_renders"),
        F.sum("rows").cast("bigint").alias("shown_rows"),
    )


def capture_event_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and capture event: events, distinct orders and products."""
    return (
        events.where(F.col("event").isin(*CAPTURE_EVENTS))
        .groupBy(utc_day("ts").alias("day"), "event")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.count_distinct("product_id").cast("bigint").alias("products"),
        )
    )


def approx_daily_rendered_products(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact renders and a HyperLogLog++ estimate of distinct
    rendered products (one pass; no shuffle of product ids)."""
    return (
        renders(events).where(F.col("product_id").isNotNull())
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("renders"),
            F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_approx"),
        )
    )


def fallback_products_from_log(events: DataFrame) -> DataFrame:
    """Products with a render served from history or showing nothing."""
    fallback = F.col("source") == "stock_fallback"
    empty = F.col("rows") == 0
    return (
        renders(events).where(F.col("product_id").isNotNull() & (fallback | empty))
        .groupBy("product_id")
        .agg(
            F.count(F.when(fallback, F.lit(1))).cast("bigint").alias("fallback_renders"),
            F.count(F.when(empty, F.lit(1))).cast("bigint").alias("empty_renders"),
            F.max("ts").alias("last_ts"),
        )
    )


def render_latency_percentiles(events: DataFrame, quantiles=(0.5, 0.95, 0.99), relative_accuracy: float = 0.01,
                               names=("p50_ms", "p95_ms", "p99_ms")) -> DataFrame:
    """Per source: exact render count and nearest-rank latency percentiles,
    each within ``relative_accuracy`` of the exact value.

    A logarithmic histogram (the DDSketch idea): a positive latency x falls
    in bucket ceil(log_gamma x) with gamma = (1 + a) / (1 - a), whose
    representative value 2 gamma^i / (gamma + 1) is within a of every value
    in it. Counting per (source, bucket) is an ordinary aggregation with
    map-side combining; only the bucket counts, at most a few thousand per
    source, are shuffled and scanned by a running-sum window. Zero or
    negative values keep their exact value.
    """
    gamma = (1 + relative_accuracy) / (1 - relative_accuracy)
    log_gamma = math.log(gamma)
    ms = F.col("ms")
    bucket_value = F.when(
        ms > 0, F.lit(2.0 / (gamma + 1)) * F.exp(F.ceil(F.log(ms) / F.lit(log_gamma)) * F.lit(log_gamma))
    ).otherwise(ms)
    counts = (
        renders(events).where(ms.isNotNull())
        .groupBy("source", bucket_value.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("source").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("source")
    cumulative = counts.withColumn("cum", F.sum("n").over(running)).withColumn("total", F.sum("n").over(total))
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(q) * F.col("total")), F.col("value"))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return cumulative.groupBy("source").agg(F.max("total").cast("bigint").alias("renders"), *picks)
