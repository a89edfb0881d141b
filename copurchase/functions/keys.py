"""Product keys.

Shops store the product key of an order line as text: the catalog id,
optionally followed by an attribute suffix (``"1234:<hash>"``) that names a
variant. Variants of one product count as one product, so the id is the
leading run of ASCII digits. Keys that do not start with a digit, overflow a
long or give an id below 1 are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading ASCII digits of a product key.
LEADING_DIGITS = r"^([0-9]+)"


def product_key_id(raw: Column | str) -> Column:
    """The product id of a raw key as a long, or null when the key has no
    leading digits or they overflow a long. Ids below 1 are returned as is."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_extract(raw, LEADING_DIGITS, 1).try_cast("bigint")


def id_at_least_one(column: Column | str) -> Column:
    """True when an id is present and at least 1 (ids below 1 never count)."""
    column = F.col(column) if isinstance(column, str) else column
    return column.isNotNull() & (column >= 1)


def key_reject_reason(order_id: Column | str, raw_product: Column | str, line_id: Column | str | None = None) -> Column:
    """Why a raw order line is unusable, or null when it is valid.

    The first reason that applies wins: ``bad_order`` (order id below 1),
    ``null_product``, ``unparsable_product`` (no leading digit, or the digits
    overflow a long), ``nonpositive_product`` (id below 1) and, last,
    ``bad_line`` (line id below 1).
    """
    order_id = F.col(order_id) if isinstance(order_id, str) else order_id
    raw_product = F.col(raw_product) if isinstance(raw_product, str) else raw_product
    parsed = product_key_id(raw_product)
    reason = (
        F.when(~id_at_least_one(order_id), F.lit("bad_order"))
        .when(raw_product.isNull(), F.lit("null_product"))
        .when(parsed.isNull(), F.lit("unparsable_product"))
        .when(parsed < 1, F.lit("nonpositive_product"))
    )
    if line_id is not None:
        line_id = F.col(line_id) if isinstance(line_id, str) else line_id
        reason = reason.when(~id_at_least_one(line_id), F.lit("bad_line"))
    return reason
