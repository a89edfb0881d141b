"""Captured line events: the batch view of the capture feed.

The shop emits one event per inserted order line; redelivered events repeat
the line with a later ``received_at``. These operators read a feed table
(``conform_feed`` shape) as a whole: deduplicate deliveries, label lines,
compute the pair increments a batch of new lines causes, and reconcile the
feed with the shop's order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.functions.keys import id_at_least_one, product_key_id
from copurchase.operators.pairs import BULK_BASKET, pairs_in_cells

RECORDED = "observer_pairs_recorded"
SKIPPED = "observer_skip_duplicate_product"


def dedup_feed_events(feed: DataFrame) -> DataFrame:
    """One row per captured line, from its earliest delivery, with the number
    of deliveries. Keys are not validated here."""
    first = F.min(F.struct("received_at", "event_id", "order_id", "raw_product", "quantity", "ordered_at"))
    return feed.groupBy("line_id").agg(first.alias("f"), F.count(F.lit(1)).cast("bigint").alias("deliveries")).select(
        "line_id",
        F.col("f.event_id").alias("event_id"),
        F.col("f.order_id").alias("order_id"),
        F.col("f.raw_product").alias("products_id"),
        F.col("f.quantity").alias("products_quantity"),
        F.col("f.ordered_at").alias("ordered_at"),
        F.col("f.received_at").alias("first_received_at"),
        "deliveries",
    )


def feed_lines(feed: DataFrame) -> DataFrame:
    """Valid captured lines, one per line id at its first arrival:
    ``line_id, order_id, product_id, ordered_at, received_at``."""
    product_id = product_key_id("raw_product")
    valid = feed.where(id_at_least_one("order_id") & id_at_least_one("line_id") & id_at_least_one(product_id))
    first = F.min(F.struct("received_at", "order_id", "raw_product", "ordered_at"))
    return valid.groupBy("line_id").agg(first.alias("f")).select(
        "line_id",
        F.col("f.order_id").alias("order_id"),
        product_key_id(F.col("f.raw_product")).alias("product_id"),
        F.col("f.ordered_at").alias("ordered_at"),
        F.col("f.received_at").alias("received_at"),
    )


def capture_audit(lines: DataFrame) -> DataFrame:
    """Label each valid captured line: recorded when it is the first line
    (smallest line id) of its product in its order, else a skipped
    duplicate. Arrival order does not matter."""
    firsts = lines.groupBy("order_id", "product_id").agg(F.min("line_id").alias("first_line"))
    labelled = lines.join(firsts, ["order_id", "product_id"])
    event = F.when(F.col("line_id") == F.col("first_line"), F.lit(RECORDED)).otherwise(F.lit(SKIPPED))
    return labelled.select(event.alias("event"), "line_id", "order_id", "product_id")


def pair_deltas(earlier: DataFrame, new: DataFrame, cell_size: int = BULK_BASKET) -> DataFrame:
    """Pair increments caused by ``new`` lines, given the ``earlier`` lines of
    their orders (both ``order_id, product_id, ordered_at``).

    Per order, E = products of earlier lines and N = products of new lines
    not in E. The order adds 1 to (x, y) and (y, x) for x in N and y in E,
    and to (x, y) for distinct x, y in N. Pairs of earlier lines merged with
    these deltas equal the pairs of all lines. Orders of more than ``cell_size``
    products are paired in cells, so no task holds all pairs of one order.
    """
    known = earlier.select("order_id", F.col("product_id").alias("second"), F.lit(True).alias("known")).distinct()
    fresh = (
        new.groupBy("order_id", F.col("product_id").alias("first")).agg(F.max("ordered_at").alias("ordered_at"))
        .join(known.withColumnRenamed("second", "first"), ["order_id", "first"], "left_anti")
    )
    every = known.unionByName(fresh.select("order_id", F.col("first").alias("second"), F.lit(False).alias("known")))
    there, back = (F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_id")) for a, b in (("first", "second"), ("second", "first")))
    order_time = fresh.groupBy("order_id").agg(F.max("ordered_at").alias("ordered_at"))
    cells = pairs_in_cells(fresh.select("order_id", "first"), every, cell_size).join(order_time, "order_id")
    # A new product meets another new one from both sides, but an earlier one only once.
    return cells.select("ordered_at", F.explode(F.when(F.col("known"), F.array(there, back)).otherwise(F.array(there))).alias("pair")).groupBy(
        "pair.product_id", "pair.other_id"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("order_count"), F.max("ordered_at").alias("last_ordered_at"))


def late_lines(feed: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Lines whose first arrival came more than ``late_after_seconds`` after
    their order's first line arrived: the lines a watermark of that length
    would lose. Only order ids of at least 1 count; product keys are not
    validated."""
    arrivals = feed.where(id_at_least_one("order_id")).groupBy("line_id").agg(
        F.min(F.struct("received_at", "order_id")).alias("f")
    ).select("line_id", F.col("f.order_id").alias("order_id"), F.col("f.received_at").alias("received_at"))
    starts = arrivals.groupBy("order_id").agg(F.min("received_at").alias("order_start"))
    delay_micros = F.unix_micros("received_at") - F.unix_micros("order_start")
    return (
        arrivals.join(starts, "order_id")
        .withColumn("delay_seconds", F.floor(delay_micros / F.lit(1_000_000)).cast("bigint"))
        .where(delay_micros > F.lit(int(late_after_seconds) * 1_000_000))
        .select("line_id", "order_id", "received_at", "order_start", "delay_seconds")
    )


def capture_gaps(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the feed with the shop's order lines for captured orders:
    ``missing_in_feed`` for shop lines the feed never carried,
    ``missing_in_history`` for feed lines the shop's table lacks."""
    feed_ids = feed.where(id_at_least_one("order_id")).select("line_id", "order_id").distinct()
    captured = feed_ids.select("order_id").distinct()
    shop_ids = lines.select("line_id", "order_id").distinct()
    missing_in_feed = (
        shop_ids.join(captured, "order_id", "left_semi")
        .join(feed.select("line_id"), "line_id", "left_anti")
        .select("line_id", "order_id", F.lit("missing_in_feed").alias("side"))
    )
    missing_in_history = feed_ids.join(lines.select("line_id"), "line_id", "left_anti").select(
        "line_id", "order_id", F.lit("missing_in_history").alias("side")
    )
    return missing_in_feed.unionByName(missing_in_history)
