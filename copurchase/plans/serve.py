"""The serving job: precomputed recommendation lists for a whole catalog."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.serving import REC_COLUMNS, display_gate, recommend_ungated, serving_audit
from copurchase.sources.audit import write_audit

SERVED_COLUMNS = REC_COLUMNS + ["grid_row", "grid_col"]


def serve_recommendations(pairs: DataFrame | None, catalog: DataFrame, lines: DataFrame, headers: DataFrame, out_path: str, *,
                          anchors: DataFrame | None = None, ranking: str = "Affinity", k: int = 6, min_display: int = 1,
                          columns: int = 3, enabled: bool = True, fallback: bool = True, seed: int = 0,
                          audit_path: str | None = None) -> DataFrame:
    """Rank every anchor (default: every catalog product, whatever its
    status), fall back to history for empty lists, apply the display gate,
    add grid positions, and write the result sorted by anchor to
    ``out_path`` for a serving store. With ``audit_path``, append one render
    event per anchor. Stored pairs are only read, and not at all when ``enabled`` is off."""
    if anchors is None:
        anchors = catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    ungated = recommend_ungated(pairs, catalog, anchors, lines, headers, ranking=ranking, k=k, enabled=enabled,
                                fallback=fallback, seed=seed)
    # Persisted once: the sorted write samples its input, and the audit
    # counts the same lists.
    ungated = ungated.persist(StorageLevel.MEMORY_AND_DISK)
    shown = display_gate(ungated, min_display, columns)
    width = max(int(columns), 1)
    served = shown.select(
        *REC_COLUMNS,
        ((F.col("rank") - 1) / F.lit(width)).cast("int").alias("grid_row"),
        F.pmod(F.col("rank") - 1, F.lit(width)).cast("int").alias("grid_col"),
    )
    served.repartitionByRange("product_id").sortWithinPartitions("product_id", "rank").write.parquet(out_path)
    if audit_path:
        write_audit(serving_audit(anchors, ungated, ranking=ranking, enabled=enabled, fallback=fallback), audit_path)
    ungated.unpersist()
    return served.sparkSession.read.parquet(out_path)
