"""Resumable backfill of the pair table from order history.

History is cut at a pinned cutover order id C: the backfill counts orders
with ids in [1, C] and capture counts the rest, so no order is counted
twice. Order ids are split into chunks of ``chunk_orders`` ids; a run builds
a block of whole chunks in one distributed job and stores it as the delta
``range-<start>-<end>``. Progress is derived from the committed ranges only,
so data and progress cannot disagree: an interrupted run leaves no committed
range and is simply redone, and a finished range is never applied twice.
When the last chunk is in, the backfilled ranges are folded and pruned once. The
pruned snapshot itself records the end, so a stop leaves either both or neither,
and pairs that capture added meanwhile are not pruned with them.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.maintenance import prune_pairs, prune_report
from copurchase.operators.pairs import build_pairs
from copurchase.sources.pair_table import PairTable, TableState
from copurchase.sources.shop import empty_pairs

RANGE_BATCH = re.compile(r"^range-(\d+)-(\d+)$")

#: Counts as an applied batch once the backfill has ended.
END = "backfill-end"

STATE_NOT_STARTED = "not_started"
STATE_IN_PROGRESS = "in_progress"
STATE_DONE = "done"


def range_batch_id(start: int, end: int) -> str:
    return f"range-{start:012d}-{end:012d}"


def finished_through(batch_ids) -> int:
    """Highest order id covered without a gap from 1 by the range batches."""
    ranges = sorted((int(m.group(1)), int(m.group(2))) for m in map(RANGE_BATCH.match, batch_ids) if m)
    covered = 0
    for start, end in ranges:
        if start > covered + 1:
            break
        covered = max(covered, end)
    return covered


def max_order_id(headers: DataFrame) -> int:
    """Highest order id, 0 when there are no orders (one scalar aggregate)."""
    return int(headers.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("m")).first()["m"])


def backfill_state(finished: int, max_id: int) -> tuple[str, int | None]:
    if finished <= 0 or max_id <= 0:
        return STATE_NOT_STARTED, None
    if finished >= max_id:
        return STATE_DONE, None
    return STATE_IN_PROGRESS, finished + 1


def backfill_status(headers: DataFrame, finished: int = 0) -> DataFrame:
    """One row: ``state``, ``next_order_id`` and ``max_order_id`` for a
    backfill that has finished every order id up to ``finished``."""
    max_id = F.coalesce(F.max("order_id"), F.lit(0)).cast("bigint")
    done = F.lit(int(finished)).cast("bigint")
    state = (
        F.when((done <= 0) | (max_id <= 0), F.lit(STATE_NOT_STARTED))
        .when(done >= max_id, F.lit(STATE_DONE))
        .otherwise(F.lit(STATE_IN_PROGRESS))
    )
    next_id = F.when(state == STATE_IN_PROGRESS, done + 1).cast("bigint")
    return headers.agg(state.alias("state"), next_id.alias("next_order_id"), max_id.alias("max_order_id"))


def backfill(table: PairTable, lines: DataFrame, headers: DataFrame, *, chunk_orders: int = 500,
             max_chunks: int | None = None, chunks_per_job: int | None = None, max_pairs: int = 50,
             ranking: str = "affinity", cutover: int | None = None) -> dict:
    """Run (or resume) the backfill; returns its status.

    ``max_chunks`` bounds how many chunks this run may finish (``None``: all
    remaining); ``chunks_per_job`` bounds how many chunks one Spark job
    covers, trading commit frequency for per-job overhead (``None``: one
    job for the whole run). A run when the backfill is done, or when there
    are no orders, changes nothing. An imported table, or a populated one with
    neither a backfill record nor a pinned cutover, is of unknown origin: it is
    marked done, not counted again. Capture may start first once the cutover is
    pinned.
    """
    if chunk_orders <= 0:
        raise ValueError("chunk_orders must be positive")
    if is_done(table):
        return status(table)
    state = table.state()
    foreign = table.meta("origin") is not None or table.meta("cutover") is None
    if foreign and table.meta("backfill") is None and finished_through(state.applied) == 0 and _has_rows(table):
        table.set_meta("covered", str(cutover if cutover is not None else max_order_id(headers)))
        table.upsert(empty_pairs(table.spark), END)
        return status(table)
    pinned = table.meta("cutover")
    if pinned is None:
        table.set_meta("cutover", str(cutover if cutover is not None else max_order_id(headers)))
        pinned = table.meta("cutover")
    limit = int(pinned)
    if limit <= 0:
        return status(table)
    table.set_meta("backfill", STATE_IN_PROGRESS)

    done_through = finished_through(state.applied)
    first_chunk = done_through // chunk_orders
    last_chunk = (limit - 1) // chunk_orders
    todo = list(range(first_chunk, last_chunk + 1))
    if max_chunks is not None:
        todo = todo[: max(int(max_chunks), 0)]
    step = len(todo) if not chunks_per_job else int(chunks_per_job)
    for i in range(0, len(todo), max(step, 1)):
        block = todo[i: i + step]
        start = max(block[0] * chunk_orders + 1, done_through + 1)
        end = min((block[-1] + 1) * chunk_orders, limit)
        table.upsert(build_pairs(lines, headers, start, end), range_batch_id(start, end))

    if finished_through(table.state().applied) >= limit:
        finish(table, max_pairs, ranking)
    return status(table)


def is_done(table: PairTable) -> bool:
    return table.applied(END)


def _has_rows(table: PairTable) -> bool:
    return table.exists() and bool(table.read().limit(1).count())


def finish(table: PairTable, max_pairs: int = 50, ranking: str = "affinity") -> None:
    """End the backfill: with ``max_pairs > 0``, fold the backfilled ranges into one
    pruned snapshot. Pending batches of other jobs stay as they are."""
    if max_pairs <= 0:
        table.upsert(empty_pairs(table.spark), END)
        return
    state = table.state()
    ranges = tuple((batch, path) for batch, path in state.pending if RANGE_BATCH.match(batch))
    prune_table(table, max_pairs, ranking, replace(state, pending=ranges), frozenset({END}))


def prune_table(table: PairTable, max_pairs: int = 50, ranking: str = "affinity", state: TableState | None = None,
                marks: frozenset = frozenset()) -> dict:
    """Fold pending deltas (those of ``state``, default: all), keep each anchor's best
    ``max_pairs`` rows and write a new snapshot; records and returns the prune totals."""
    state = state or table.state()
    current = table.read(state).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = prune_report(current, max_pairs).first().asDict()
        table.write_snapshot(prune_pairs(current, max_pairs, ranking), state, marks=marks)
    finally:
        current.unpersist()
    record = {"rows_before": totals["rows_before"], "rows_after": totals["rows_after"], "max_pairs": int(max_pairs),
              "ranking": ranking}
    table.record("prune", record)
    return record


def status(table: PairTable) -> dict:
    """Backfill state of a stored table, from its committed ranges."""
    pinned = int(table.meta("cutover") or table.meta("covered") or 0)
    finished = pinned if is_done(table) else finished_through(table.state().applied)
    state, next_id = backfill_state(finished, pinned)
    return {"state": state, "next_order_id": next_id, "max_order_id": pinned, "finished_through": finished}


def rebuild(table: PairTable, lines: DataFrame, headers: DataFrame, *, max_pairs: int = 50, ranking: str = "affinity",
            chunk_orders: int = 500, cutover: int | None = None) -> dict:
    """Discard the stored table and its progress (a new generation; nothing
    is deleted) and backfill from full history. The only repair for drift.
    Capture must restart with fresh state against the new generation."""
    table.new_generation()
    return backfill(table, lines, headers, chunk_orders=chunk_orders, max_pairs=max_pairs, ranking=ranking,
                    cutover=cutover)
