"""Maintenance jobs on a stored pair table: fold newer history, purge
deleted products, prune, compact. Each writes a new snapshot (the old pieces
stay, counted as reclaimable) and records what it did."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from copurchase.operators.maintenance import prune_pairs, prune_report, purge_pairs, purged_rows
from copurchase.operators.pairs import build_pairs, pair_stats
from copurchase.sources.pair_table import PairTable


def purge_table(table: PairTable, catalog: DataFrame) -> dict:
    """Drop rows whose product or partner left the catalog (status does not
    matter); records and returns how many rows went."""
    state = table.state()
    current = table.read(state).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        removed = purged_rows(current, catalog).count()
        table.write_snapshot(purge_pairs(current, catalog), state)
    finally:
        current.unpersist()
    record = {"rows_removed": int(removed)}
    table.record("purge", record)
    return record


def compact_table(table: PairTable) -> dict:
    """Rewrite the live rows as one sorted snapshot absorbing every pending
    delta. Counts and times never change. Reports bytes after and bytes
    reclaimed (before minus after, floored at 0)."""
    state = table.state()
    before = table.live_bytes(state)
    folder = table.write_snapshot(table.read(state), state)
    after = table.live_bytes(table.state())
    record = {"bytes_after": after, "bytes_reclaimed": max(before - after, 0), "snapshot": folder}
    table.record("compact", record)
    return record


def fold_history(table: PairTable, lines: DataFrame, headers: DataFrame, batch_id: str,
                 start: int | None = None, end: int | None = None) -> bool:
    """Add the pairs of newer orders ([start, end]) as one delta batch.
    The orders must not be counted in the table already."""
    return table.upsert(build_pairs(lines, headers, start, end), batch_id)


def refresh_table(table: PairTable, lines: DataFrame, headers: DataFrame, catalog: DataFrame, *, batch_id: str,
                  start: int | None = None, end: int | None = None, max_pairs: int = 50,
                  ranking: str = "affinity") -> dict:
    """Periodic maintenance: fold newer history in, purge deleted products,
    then prune, written as one new snapshot (history is folded before
    pruning). Records the purge count and the prune totals."""
    folded = fold_history(table, lines, headers, batch_id, start, end)
    state = table.state()
    current = table.read(state).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        removed = purged_rows(current, catalog).count()
        kept = purge_pairs(current, catalog)
        totals = prune_report(kept, max_pairs).first().asDict()
        table.write_snapshot(prune_pairs(kept, max_pairs, ranking), state)
    finally:
        current.unpersist()
    purge = {"rows_removed": int(removed)}
    prune = {"rows_before": totals["rows_before"], "rows_after": totals["rows_after"], "max_pairs": int(max_pairs),
             "ranking": ranking}
    table.record("purge", purge)
    table.record("prune", prune)
    return {"folded": folded, "purge": purge, "prune": prune}


def table_stats(table: PairTable) -> DataFrame:
    """Row count and distinct anchors of the stored table."""
    return pair_stats(table.read())
