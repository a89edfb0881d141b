"""Diagnostic audit lines: one JSON object per event, in a folder for each batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_audit(events: DataFrame, path: str, batch: str | None = None) -> bool:
    """Add ``events`` to ``path`` as JSON lines, each stamped with the write time
    (``ts``, an instant). Null fields are left out of a line.

    The lines of one ``batch`` are written whole and once: they appear by a rename, and
    a batch that is already there is left alone (returns False). Without a name,
    every call is a batch of its own. Readers of ``path`` see the name as a column.
    """
    context = events.sparkSession.sparkContext
    to_path = context._jvm.org.apache.hadoop.fs.Path
    attempt = uuid.uuid4().hex
    target = to_path(f"{path}/batch={batch or attempt}")
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    events.select(F.current_timestamp().alias("ts"), *events.columns).write.json(f"{path}/.{attempt}")
    if not files.rename(to_path(f"{path}/.{attempt}"), target):
        raise OSError(f"could not commit {target}")
    return True
