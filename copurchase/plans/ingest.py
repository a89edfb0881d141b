"""Ingesting the web servers' diagnostic log into tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from copurchase.operators.logs import parsed_log, rejected_lines, typed_events


def ingest_debug_log(log: DataFrame, events_path: str, quarantine_path: str) -> dict:
    """Write the valid events as a typed table and the invalid lines, with
    their line ids, to a quarantine table. The deduplicated, parsed lines
    are persisted once, so both tables come from one pass over the log."""
    parsed = parsed_log(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed_events(parsed).write.parquet(events_path)
        rejected_lines(parsed).write.parquet(quarantine_path)
    finally:
        parsed.unpersist()
    spark = log.sparkSession
    return {"events": spark.read.parquet(events_path).count(), "rejected": spark.read.parquet(quarantine_path).count()}
