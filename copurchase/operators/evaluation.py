"""Figures for decisions about the pair table: which ranking to show, how many
pairs to keep, and whether capture has drifted from order history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.functions.ordering import rank_keys
from copurchase.operators.pairs import BULK_BASKET, build_pairs, pairs_in_cells
from copurchase.operators.ranking import sellable_catalog, top_k

RANKING_NAMES = ("Affinity", "Recency", "Random")
# Limits that the settings offer; 0 keeps all rows.
PAIR_LIMITS = (0, 25, 50, 100, 250)


def ranking_backtest(lines: DataFrame, catalog: DataFrame, split: str, k: int = 6, seed: int = 0) -> DataFrame:
    """How often each ranking's lists, built from orders before ``split``, hold a
    product that later orders really combined: ``ranking, cases, answered, hits, hit_rate``.

    ``lines``: dated valid lines (``order_id, product_id, ordered_at``). A case is a
    product of a later order with at least two; it is answered if the product has a
    list, and a hit if the list holds another product of the order. Lists meet the orders one
    partner at a time, so neither a popular product nor a huge order is gathered."""
    moment = F.lit(split).cast("timestamp_ntz")
    older, later = lines.where(F.col("ordered_at") < moment), lines.where(F.col("ordered_at") >= moment)
    sellable = sellable_catalog(catalog).select("other_id")
    pairs = build_pairs(older, older.select("order_id", "ordered_at").distinct(), partners=sellable)
    lists = [top_k(pairs, k, name, seed).select("product_id", "other_id", F.lit(name).alias("ranking")) for name in RANKING_NAMES]

    bought = later.select("order_id", "product_id").distinct()
    several = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("order_id")
    cases = bought.join(several, "order_id", "left_semi")
    listed = lists[0].select("product_id", F.lit(1).alias("listed")).distinct()
    totals = cases.join(listed, "product_id", "left").agg(F.count(F.lit(1)).alias("cases"), F.count("listed").alias("answered"))
    offered = cases.join(lists[0].unionByName(lists[1]).unionByName(lists[2]), "product_id")
    hits = offered.join(bought.withColumnRenamed("product_id", "other_id"), ["order_id", "other_id"], "left_semi").select(
        "ranking", "order_id", "product_id"
    ).distinct().groupBy("ranking").agg(F.count(F.lit(1)).alias("hits"))
    rankings = totals.withColumn("ranking", F.explode(F.array(*map(F.lit, RANKING_NAMES))))
    found = F.coalesce("hits", F.lit(0))
    return rankings.join(hits, "ranking", "left").select(
        "ranking", "cases", "answered", found.cast("bigint").alias("hits"),
        F.when(F.col("cases") > 0, found / F.col("cases")).alias("hit_rate"),
    )


def prune_limit_impact(pairs: DataFrame, catalog: DataFrame, k: int = 6, limits: Iterable[int] = PAIR_LIMITS) -> DataFrame:
    """What a prune to each limit would leave and change: ``max_pairs, rows_after,
    products_pruned, affinity_changed, recency_changed``.

    One pass ranks every product's rows for the prune and for both lists. A list
    changes exactly when the prune removes one of its rows, so the worst prune rank
    among its rows says for all limits at once whether it does."""
    def place(*within: str, ranking: str = "affinity"):
        return F.row_number().over(Window.partitionBy("product_id", *within).orderBy(*rank_keys(ranking)))

    marked = pairs.join(sellable_catalog(catalog).select("other_id", F.lit(True).alias("sellable")), "other_id", "left")
    placed = marked.select(
        "product_id", "sellable", place().alias("kept_at"), place("sellable").alias("affinity"), place("sellable", ranking="recency").alias("recency")
    )
    products = placed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.max(F.when(F.col("sellable") & (F.col(ranking) <= k), F.col("kept_at"))).alias(ranking) for ranking in ("affinity", "recency")],
    )
    figures = []
    for limit in map(int, limits):
        kept = F.least("n", F.lit(limit)) if limit else F.col("n")
        over = [F.count_if(F.col(name) > limit) if limit else F.lit(0) for name in ("n", "affinity", "recency")]
        figures.append(F.struct(F.lit(limit).cast("bigint").alias("max_pairs"), *[
            value.cast("bigint").alias(name) for name, value in
            zip(("rows_after", "products_pruned", "affinity_changed", "recency_changed"), (F.coalesce(F.sum(kept), F.lit(0)), *over))
        ]))
    return products.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def capture_drift(captured: DataFrame, recorded: DataFrame) -> DataFrame:
    """Pairs whose number of orders differs between captured and recorded lines (both
    ``order_id, product_id``): ``product_id, other_id, captured_count, recorded_count, drift``.

    Each product of an order knows which sides have it, so pairs are made and counted
    once for both sides."""
    sides = captured.select("order_id", "product_id", F.lit(1).alias("side")).unionByName(
        recorded.select("order_id", "product_id", F.lit(2).alias("side"))
    )
    held = sides.groupBy("order_id", "product_id").agg(F.bit_or("side").alias("side"))
    pairs = pairs_in_cells(held.select("order_id", F.col("product_id").alias("first"), "side"),
                           held.select("order_id", F.col("product_id").alias("second"), F.col("side").alias("other_side")), BULK_BASKET)
    both = F.col("side").bitwiseAND(F.col("other_side"))
    counts = pairs.groupBy(F.col("first").alias("product_id"), F.col("second").alias("other_id")).agg(
        F.count_if(both.bitwiseAND(1) > 0).alias("captured_count"), F.count_if(both.bitwiseAND(2) > 0).alias("recorded_count"))
    return counts.where("captured_count <> recorded_count").withColumn("drift", F.col("captured_count") - F.col("recorded_count"))
