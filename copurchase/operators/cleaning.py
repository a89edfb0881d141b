"""Order-line cleaning.

Raw lines carry a text product key (see ``copurchase.functions.keys``), may
point at order 0 or at orders without a header, and may appear several
times as exact re-extracted copies sharing one line id. Every pair count
starts from the valid lines: order, line and product ids of at least 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.functions.keys import id_at_least_one, key_reject_reason, product_key_id


def _product_id_column(lines: DataFrame):
    """The parsed product id, from a raw text key or an already numeric id."""
    if "raw_product" in lines.columns:
        return product_key_id("raw_product")
    return F.col("product_id").cast("bigint")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a usable key, as ``line_id, order_id, product_id``.

    A narrow filter: copies of a line are kept, so callers that count lines
    must deduplicate, while callers that only need distinct products per
    order need not pay for it. ``line_id`` is optional.
    """
    product_id = _product_id_column(lines)
    has_line = "line_id" in lines.columns
    keep = id_at_least_one("order_id") & id_at_least_one(product_id)
    if has_line:
        keep = keep & id_at_least_one("line_id")
    columns = ([F.col("line_id")] if has_line else []) + [F.col("order_id"), product_id.alias("product_id")]
    return lines.where(keep).select(*columns)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, one row per line id (copies count once).

    Re-running on the output changes nothing; duplicating input rows changes
    nothing. A product repeated in an order keeps all of its lines.
    """
    return valid_lines(lines).dropDuplicates(["line_id"])


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The lines ``clean_lines`` rejects, one row per line id, with the first
    reason that applies (see ``key_reject_reason``)."""
    reason = key_reject_reason("order_id", "raw_product", "line_id")
    return (
        lines.select("line_id", "order_id", "raw_product", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"])
    )


def dated_headers(headers: DataFrame) -> DataFrame:
    """Order headers that can date a pair: positive order id, known time."""
    return headers.where(id_at_least_one("order_id") & F.col("ordered_at").isNotNull()).select("order_id", "ordered_at")


def with_order_time(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Valid lines with their order's purchase time; lines of orders without a
    dated header vanish (inner join on the order key)."""
    return clean_lines(lines).join(dated_headers(headers), "order_id").select(
        "line_id", "order_id", "product_id", "ordered_at"
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per (order, product): its first line and how many further
    distinct lines repeat the product in that order.

    One aggregation with a distinct count, which Spark plans in two phases
    (first on order, product and line, then on order and product), each
    with map-side combining, so copies and hot keys are absorbed early.
    """
    return (
        valid_lines(lines)
        .groupBy("order_id", "product_id")
        .agg(F.min("line_id").alias("line_id"), F.count_distinct("line_id").alias("n_lines"))
        .select("order_id", "product_id", "line_id", (F.col("n_lines") - 1).cast("bigint").alias("dup_lines"))
    )
