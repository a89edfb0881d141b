"""Ranking orders for a product's partners.

* ``affinity``: most often bought together first, then most recent, then
  lowest partner id. Also used for unknown ranking names.
* ``recency``: most recently bought together first, then most often, then
  lowest partner id.
* ``random``: a seeded, repeatable shuffle: the MD5 hex digest of
  ``"seed:product_id:other_id"`` ascending, then partner id. The same seed
  gives the same order under any partitioning; a new seed gives a new draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKINGS = ("affinity", "recency", "random")


def normalize_ranking(ranking: str | None) -> str:
    """Lower-case ranking name; anything unknown ranks by affinity."""
    name = (ranking or "affinity").strip().lower()
    return name if name in RANKINGS else "affinity"


def seeded_hash(seed: int, *columns: str) -> Column:
    """Lower-case hex MD5 of ``seed:c1:c2...`` with ids written in decimal."""
    return F.md5(F.concat_ws(":", F.lit(str(int(seed))), *[F.col(c).cast("string") for c in columns]))


def rank_keys(ranking: str | None, seed: int = 0, count: str = "order_count", last: str = "last_ordered_at",
              anchor: str = "product_id", partner: str = "other_id") -> list[Column]:
    """Sort expressions, best first, for one anchor's partners."""
    name = normalize_ranking(ranking)
    if name == "recency":
        return [F.col(last).desc(), F.col(count).desc(), F.col(partner).asc()]
    if name == "random":
        return [seeded_hash(seed, anchor, partner).asc(), F.col(partner).asc()]
    return [F.col(count).desc(), F.col(last).desc(), F.col(partner).asc()]
