"""Reading ranked partner lists from a pair table.

Status is checked before the cut: a partner that is not sellable (missing
from the catalog, or status other than 1) never takes a slot, while the
anchor's own status does not matter. Per-anchor top-k is one
``row_number`` window filtered on rank; Spark turns that filter into a
partial per-partition limit before the shuffle (``WindowGroupLimit``), so
even an anchor with a huge partner list ships only k rows per map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.functions.ordering import rank_keys
from copurchase.operators.pairs import build_pairs

RANKED_COLUMNS = ["product_id", "rank", "other_id", "order_count", "last_ordered_at", "image"]


def sellable_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows that may be recommended (status 1) as ``other_id, image``."""
    return catalog.where(F.col("status") == 1).select(F.col("product_id").alias("other_id"), "image")


def sellable_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs whose recommended product exists with status 1, plus its image.

    The catalog side is small next to the pair table; Spark broadcasts it
    when its estimated size is under the broadcast threshold and otherwise
    uses a shuffle join (adaptive execution re-checks the real size)."""
    return pairs.join(sellable_catalog(catalog), "other_id").select(
        "product_id", "other_id", "order_count", "last_ordered_at", "image"
    )


def lookup_pairs(pairs: DataFrame, product_ids: DataFrame | Iterable[int]) -> DataFrame:
    """The pairs of a set of anchors: a DataFrame with ``product_id`` (semi
    join, repeats harmless) or a short Python list (pushed to the scan)."""
    if isinstance(product_ids, DataFrame):
        return pairs.join(product_ids.select("product_id"), "product_id", "left_semi")
    return pairs.where(F.col("product_id").isin([int(p) for p in product_ids]))


def top_k(pairs: DataFrame, k: int = 6, ranking: str = "affinity", seed: int = 0) -> DataFrame:
    """Each anchor's first k rows in ranking order, numbered ``rank`` 1..k.

    Extra columns of ``pairs`` (such as ``image``) are carried along.
    ``k = 0`` gives no rows.
    """
    if k <= 0:
        return pairs.limit(0).withColumn("rank", F.lit(1))
    window = Window.partitionBy("product_id").orderBy(*rank_keys(ranking, seed))
    return pairs.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def ranked_sellable(pairs: DataFrame, catalog: DataFrame, k: int = 6, ranking: str = "affinity",
                    seed: int = 0) -> DataFrame:
    """``top_k`` over ``sellable_pairs``: the stored recommendation lists."""
    return top_k(sellable_pairs(pairs, catalog), k, ranking, seed).select(*RANKED_COLUMNS)


def ranked_from_history(lines: DataFrame, headers: DataFrame, catalog: DataFrame, k: int = 6,
                        ranking: str = "affinity", seed: int = 0) -> DataFrame:
    """Stored-list ranking computed straight from order history: pairs with
    an unsellable partner are dropped before the pair aggregation, and the
    partner's image is attached after the top-k cut (k rows per anchor)."""
    sellable = sellable_catalog(catalog)
    pairs = build_pairs(lines, headers, partners=sellable.select("other_id"))
    return top_k(pairs, k, ranking, seed).join(sellable, "other_id").select(*RANKED_COLUMNS)


def recommend_one(pairs: DataFrame, catalog: DataFrame, product_id: int, k: int = 6,
                  ranking: str = "affinity") -> DataFrame:
    """The per-page read for one anchor: filter pushed to the pair scan, then
    a global top-k (``TakeOrderedAndProject``), no window or shuffle of the
    table."""
    rows = sellable_pairs(pairs.where(F.col("product_id") == int(product_id)), catalog)
    ordered = rows.orderBy(*rank_keys(ranking)).limit(max(int(k), 0))
    window = Window.partitionBy("product_id").orderBy(*rank_keys(ranking))
    return ordered.withColumn("rank", F.row_number().over(window)).select(
        "rank", "other_id", "order_count", "last_ordered_at", "image"
    )
