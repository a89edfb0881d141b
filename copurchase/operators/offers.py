"""Offers built on co-purchases: mailings to customers and bundles of three."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.operators.pairs import BULK_BASKET, pairs_in_cells
from copurchase.operators.ranking import sellable_catalog


def customer_recommendations(pairs: DataFrame, purchases: DataFrame, catalog: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` sellable products most often bought together with what a customer has,
    never one that they have: ``customer_id, rank, other_id, score, last_ordered_at, image``.

    ``purchases``: ``customer_id, product_id``, repeats allowed. ``score`` adds up the orders
    of all pairs that lead from a purchase to the product. Partners that cannot be sold
    are dropped before customers meet their pairs."""
    bought = purchases.select("customer_id", "product_id").distinct()
    sellable = sellable_catalog(catalog)
    offered = pairs.join(sellable.select("other_id"), "other_id", "left_semi").select("product_id", "other_id", "order_count", "last_ordered_at")
    # Each product also leads to itself. So a purchase marks its own product among the customer's
    # candidates, and these need not be sorted and compared with the purchases once more.
    itself = sellable.select(F.col("other_id").alias("product_id"), "other_id", F.lit(None).cast("bigint").alias("order_count"),
                             F.lit(None).cast("timestamp_ntz").alias("last_ordered_at"))
    scored = bought.join(offered.unionByName(itself), "product_id").groupBy("customer_id", "other_id").agg(
        F.sum("order_count").cast("bigint").alias("score"), F.max("last_ordered_at").alias("last_ordered_at"),
        F.max(F.col("product_id") == F.col("other_id")).alias("owned"),
    )
    fresh = scored.where(~F.col("owned")).drop("owned")
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("last_ordered_at").desc(), F.col("other_id"))
    best = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(sellable, "other_id").select("customer_id", "rank", "other_id", "score", "last_ordered_at", "image")


def bundle_offers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every sellable product, the two others that most orders combine with it:
    ``product_id, first_id, second_id, order_count, last_ordered_at``.

    ``lines``: dated valid lines. Ties go to the latest order, then the lowest ids.
    A trio of two or more orders consists of pairs of two or more orders, so only
    those are extended by a third product. Products without such a trio take their latest
    order with three products: all their trios have one order, and the lowest ids win."""
    held = lines.join(sellable_catalog(catalog).select(F.col("other_id").alias("product_id")), "product_id", "left_semi").select(
        "order_id", "ordered_at", "product_id").distinct()
    pairs = pairs_in_cells(held.select("order_id", "ordered_at", F.col("product_id").alias("first")),
                           held.select("order_id", F.col("product_id").alias("second")), BULK_BASKET).where("first < second")
    strong = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("first", "second")
    edges = pairs.join(strong, ["first", "second"])
    closing = edges.select("order_id", F.col("first").alias("second"), F.col("second").alias("third"))
    trios = (
        edges.join(closing, ["order_id", "second"]).join(strong.withColumnRenamed("second", "third"), ["first", "third"], "left_semi")
        .groupBy("first", "second", "third").agg(F.count(F.lit(1)).alias("order_count"), F.max("ordered_at").alias("last_ordered_at"))
        .where("order_count > 1")
    )
    def seen_from(*ids: str):
        return F.struct(*[F.col(i).alias(name) for i, name in zip(ids, ("product_id", "first_id", "second_id"))])

    views = F.explode(F.array(seen_from("first", "second", "third"), seen_from("second", "first", "third"), seen_from("third", "first", "second")))
    repeated = trios.select(views.alias("t"), "order_count", "last_ordered_at").select("t.*", "order_count", "last_ordered_at")

    # The three lowest ids of an order hold the two lowest others of each of its products.
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id"))
    lowest = held.select("order_id", "product_id", place.alias("place")).where("place <= 3").groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("ids")).where(F.size("ids") == 3)
    others = F.array_except("ids", F.array("product_id"))
    single = held.join(lowest, "order_id").select(
        "product_id", others[0].alias("first_id"), others[1].alias("second_id"), F.lit(1).cast("bigint").alias("order_count"),
        F.col("ordered_at").alias("last_ordered_at"))
    order = Window.partitionBy("product_id").orderBy(F.col("order_count").desc(), F.col("last_ordered_at").desc(), "first_id", "second_id")
    return repeated.unionByName(single).withColumn("rank", F.row_number().over(order)).where("rank = 1").drop("rank")
