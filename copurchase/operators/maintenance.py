"""Keeping a stored pair table bounded and honest: prune, purge and the
figures an operator looks at before and after.

Pruning keeps each anchor's best ``max_pairs`` rows (one ``row_number``
window with a rank filter, which Spark turns into a partial limit before the
shuffle). It is lossy by design: a pruned pair that is bought again comes
back with count 1, and since it works per anchor, (a, b) may stay while
(b, a) goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.functions.ordering import normalize_ranking
from copurchase.operators.pairs import PAIR_COLUMNS
from copurchase.operators.ranking import top_k

# Removing at least this many rows makes compaction worthwhile.
COMPACT_ADVICE_ROWS = 100_000


def prune_ranking(ranking: str | None) -> str:
    """Recency prunes by recency; affinity and random prune by affinity."""
    return "recency" if normalize_ranking(ranking) == "recency" else "affinity"


def prune_pairs(pairs: DataFrame, max_pairs: int = 50, ranking: str = "affinity") -> DataFrame:
    """Each anchor's first ``max_pairs`` rows in ranking order; 0 keeps all.
    Product status plays no part. Idempotent."""
    if max_pairs <= 0:
        return pairs.select(*PAIR_COLUMNS)
    return top_k(pairs.select(*PAIR_COLUMNS), max_pairs, prune_ranking(ranking)).select(*PAIR_COLUMNS)


def _catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def purge_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose two ends both exist in the catalog, whatever their status
    (two semi joins). Idempotent; never adds rows."""
    ids = _catalog_ids(catalog)
    return (
        pairs.join(ids, "product_id", "left_semi")
        .join(ids.withColumnRenamed("product_id", "other_id"), "other_id", "left_semi")
        .select(*PAIR_COLUMNS)
    )


def purged_rows(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows a purge removes, with the missing side: ``product``,
    ``other`` or ``both``. Together with ``purge_pairs`` they are exactly the
    input, without overlap."""
    ids = _catalog_ids(catalog)
    anchor_known = ids.select("product_id", F.lit(True).alias("_anchor_known"))
    partner_known = ids.select(F.col("product_id").alias("other_id"), F.lit(True).alias("_partner_known"))
    marked = pairs.join(anchor_known, "product_id", "left").join(partner_known, "other_id", "left")
    anchor_missing = F.col("_anchor_known").isNull()
    partner_missing = F.col("_partner_known").isNull()
    missing = (
        F.when(anchor_missing & partner_missing, F.lit("both"))
        .when(anchor_missing, F.lit("product"))
        .when(partner_missing, F.lit("other"))
    )
    return marked.where(anchor_missing | partner_missing).select(*PAIR_COLUMNS, missing.alias("missing"))


def degrees(pairs: DataFrame) -> DataFrame:
    """Rows per anchor: ``product_id, degree`` (map-side partial counts)."""
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("degree"))


def oversized_products(pairs: DataFrame, max_pairs: int = 50) -> DataFrame:
    """Anchors holding strictly more rows than ``max_pairs``; none when the
    limit is 0 (unlimited)."""
    found = degrees(pairs).where(F.col("degree") > int(max_pairs)).select("product_id", F.col("degree").alias("pair_count"))
    return found if max_pairs > 0 else found.limit(0)


def prune_report(pairs: DataFrame, max_pairs: int = 50) -> DataFrame:
    """One row of prune totals: rows before and after, removed, the limit,
    and whether compaction is advised. Computed from per-anchor counts, so
    it needs no window over the table."""
    limit = int(max_pairs)
    kept = F.least(F.col("degree"), F.lit(limit)) if limit > 0 else F.col("degree")
    totals = degrees(pairs).agg(
        F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(kept), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    removed = (F.col("rows_before") - F.col("rows_after")).cast("bigint")
    return totals.select(
        "rows_before", "rows_after", removed.alias("rows_removed"), F.lit(limit).cast("bigint").alias("max_pairs"),
        (removed >= COMPACT_ADVICE_ROWS).alias("suggest_compact"),
    )


def pair_degree_profile(pairs: DataFrame) -> DataFrame:
    """How many anchors hold each number of rows, to choose a pruning limit."""
    return (
        degrees(pairs).groupBy("degree")
        .agg(F.count(F.lit(1)).cast("bigint").alias("products"))
        .select("degree", "products", (F.col("products") * F.col("degree")).cast("bigint").alias("pair_rows"))
    )


def pair_symmetry_report(pairs: DataFrame) -> DataFrame:
    """Rows whose reverse is missing (``missing_reverse``) or holds a
    different count or time (``mismatch``; such pairs appear from both
    sides)."""
    reverse = pairs.select(
        F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"),
        F.col("order_count").alias("reverse_count"), F.col("last_ordered_at").alias("reverse_last"),
        F.lit(True).alias("_found"),
    )
    joined = pairs.join(reverse, ["product_id", "other_id"], "left")
    issue = F.when(F.col("_found").isNull(), F.lit("missing_reverse")).when(
        (F.col("order_count") != F.col("reverse_count")) | (F.col("last_ordered_at") != F.col("reverse_last")),
        F.lit("mismatch"),
    )
    return joined.select(
        "product_id", "other_id", "order_count", "reverse_count", "last_ordered_at", "reverse_last", issue.alias("issue")
    ).where(F.col("issue").isNotNull())
