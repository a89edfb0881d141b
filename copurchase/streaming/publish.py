"""Recommendation lists that follow the capture stream.

A pair that gains an order can only change the lists of its two products. After each
batch the lists of the products it named are ranked anew and published; all others
stay. A list is one row, so it is replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copurchase.operators.ranking import RANKED_COLUMNS, lookup_pairs, ranked_sellable
from copurchase.sources.pair_table import PairTable
from copurchase.sources.pieces import PIECE, Pieces
from copurchase.streaming.capture import maintain_pairs

SERVED = "product_id long, items array<struct<rank: int, other_id: long, order_count: long, last_ordered_at: timestamp_ntz, image: string>>"


class ServedLists:
    """The published lists under ``root``: for each product, the row of the latest piece counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.pieces = Pieces(spark, root, SERVED)

    def publish(self, name: str, lists: DataFrame, products: DataFrame | None = None) -> bool:
        """Replace the lists of ``products`` by those in ``lists`` (ranked rows). A
        product without rows there gets an empty list. Later names win."""
        item = F.struct("rank", "other_id", "order_count", "last_ordered_at", "image")
        whole = lists.groupBy("product_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
        if products is not None:
            whole = products.select("product_id").distinct().join(whole, "product_id", "left")
        return self.pieces.add(name, whole.select("product_id", F.coalesce("items", F.array()).alias("items")))

    def read(self) -> DataFrame:
        """``product_id, rank, other_id, order_count, last_ordered_at, image``."""
        latest = self.pieces.read().groupBy("product_id").agg(F.max_by("items", PIECE).alias("items"))
        return latest.select("product_id", F.inline("items")).select(*RANKED_COLUMNS)


def maintain_lists(feed: DataFrame, table: PairTable, catalog: DataFrame, served: ServedLists, *, k: int = 6,
                   ranking: str = "affinity", **capture) -> StreamingQuery | None:
    """Start capture (see ``maintain_pairs`` for ``capture``) and keep the ``k`` best
    sellable partners of every product in ``served``.

    All lists of the stored table are published first, unless they were before. The
    products of a batch are read from its stored increments, so a batch that is repeated after
    a stop publishes the same lists. Call it again with ``served`` anew after a change of the catalog,
    since a product that can no longer be sold stays in lists that no order touches."""
    generation = table.bind()

    def publish(batch: str) -> None:
        changed = table.batch(batch).select("product_id").distinct()
        served.publish(f"{generation}-{batch}", ranked_sellable(lookup_pairs(table.read(), changed), catalog, k, ranking), changed)

    if capture.get("enabled", True) and not served.pieces.names():
        served.publish(f"{generation}-", ranked_sellable(table.read(), catalog, k, ranking))
    return maintain_pairs(feed, table, after_batch=publish, **capture)
