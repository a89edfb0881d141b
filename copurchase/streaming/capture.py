"""Capture: line events in, exact pair increments out, applied exactly once.

An order's lines arrive spread over seconds (some days late) and over any number of
micro-batches. A record of the lines seen so far stands beside the stored pair table.
Each micro-batch (``foreachBatch``)

1. keeps its valid lines (leading-digit product id, ids of at least 1) that the
   record lacks, each once, and adds them to the record;
2. pairs the products that are new to their order with each other and with those the
   order had before (``operators.capture.pair_deltas``, which spreads large orders);
3. writes the increments to the stored table as the delta of that batch.

All three are written under the name of the batch, and a name is never written twice,
so a repeated batch finds what is done and adds what is missing. The record also lets
lines that capture missed be added later (``repair_missed_lines``).

The record keeps every line, like the shop's own order-lines table, and late lines
always pair correctly. A batch reads it only between its own lowest and highest order
id. With a watermark (on the order time) it reads recent orders only, and lines later
than the watermark are dropped; such losses are repaired as missed lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copurchase.functions.keys import id_at_least_one, product_key_id
from copurchase.operators.capture import RECORDED, SKIPPED, pair_deltas
from copurchase.operators.cleaning import dated_headers, valid_lines
from copurchase.sources.audit import write_audit
from copurchase.sources.pair_table import PairTable
from copurchase.sources.pieces import PIECE, Pieces

SEEN_LINES = "order_id long, line_id long, product_id long, ordered_at timestamp_ntz"


def valid_feed_lines(feed: DataFrame) -> DataFrame:
    """Valid lines of a conformed feed (redeliveries still included):
    ``order_id, line_id, product_id, ordered_at``."""
    product_id = product_key_id("raw_product")
    return (
        feed.where(id_at_least_one("order_id") & id_at_least_one("line_id") & id_at_least_one(product_id))
        .select("order_id", "line_id", product_id.alias("product_id"), "ordered_at")
    )


def seen_lines(table: PairTable, generation: str | None = None) -> Pieces:
    """The record of captured lines. A piece is named ``<batch>.<time>``: the latest
    order time up to that batch, in microseconds."""
    return Pieces(table.spark, table.folder("seen", generation), SEEN_LINES)


def apply_lines(table: PairTable, lines: DataFrame, batch: str, *, audit_path: str | None = None,
                watermark: str | None = None, generation: str | None = None) -> bool:
    """Count ``lines`` (``order_id, line_id, product_id, ordered_at``) in the stored table.

    Lines that the record holds already add nothing, and neither does a further line of
    a product in its order. Returns whether the increments were new; a repeated ``batch``
    only adds what an earlier attempt left out. With an audit path, each new line gives
    one event: recorded for the first line of a product in its order, else skipped.
    """
    generation = generation or table.bind()
    record = seen_lines(table, generation)
    names = record.names()
    mine = [name for name in names if name.rpartition(".")[0] == batch]
    others = [name for name in names if name not in mine]
    reached = max((int(name.rpartition(".")[2]) for name in others), default=0)
    micros = F.unix_micros(F.col("ordered_at").cast("timestamp"))
    low, high, latest = (record.read(mine) if mine else lines).agg(F.min("order_id"), F.max("order_id"), F.max(micros)).first()
    earlier = record.read(others).drop(PIECE).where(F.col("order_id").between(low or 0, high or 0))
    if watermark and reached:
        recent = micros >= F.lit(reached) - F.unix_micros(F.expr(f"timestamp_micros(0) + interval {watermark}"))
        lines, earlier = lines.where(recent), earlier.where(recent)
    if not mine:
        once = F.min(F.struct("order_id", "product_id", "ordered_at")).alias("line")
        arrived = lines.groupBy("line_id").agg(once).select("line.order_id", "line_id", "line.product_id", "line.ordered_at")
        mine = [f"{batch}.{max(reached, latest or 0)}"]
        record.add(mine[0], arrived.join(earlier.select("order_id", "line_id"), ["order_id", "line_id"], "left_anti").select(arrived.columns))
    new = record.read(mine).drop(PIECE)
    known = earlier.join(new.select("order_id"), "order_id", "left_semi")
    applied = table.upsert(pair_deltas(known, new), batch, generation)
    if audit_path:
        first = new.groupBy("order_id", "product_id").agg(F.min("line_id").alias("line_id")).join(
            known.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti"
        ).select("line_id", F.lit(RECORDED).alias("event"))
        events = new.join(first, "line_id", "left").select(F.coalesce("event", F.lit(SKIPPED)).alias("event"), "order_id", "product_id")
        write_audit(events, audit_path, f"{batch}-{zlib.crc32(table.root.encode()):08x}-{generation}")
    return applied


def maintain_pairs(feed: DataFrame, table: PairTable, *, cutover: int | None = None, name: str = "capture",
                   enabled: bool = True, watermark: str | None = None, audit_path: str | None = None,
                   checkpoint: str | None = None, available_now: bool = True, processing_time: str | None = None,
                   after_batch: Callable[[str], None] | None = None) -> StreamingQuery | None:
    """Start the capture query that keeps ``table`` current from ``feed`` (a
    streaming DataFrame in the ``conform_feed`` shape). Does nothing when
    disabled; never prunes.

    Only orders above the table's cutover are captured, since the backfill counts the
    rest. A table that has none yet needs ``cutover``: the highest order id that
    history covers (``plans.backfill.max_order_id``), or 0 if everything comes from the
    feed. It is pinned before the first line is read, and an earlier pin wins, so
    either side may start first. Imported tables take every line.

    ``after_batch`` is called with the name of each batch once it is applied, also when
    it is repeated. The checkpoint defaults to the table's own folder for ``name``, so a
    restart resumes where it stopped. The query fails with ``Superseded`` when the table is
    rebuilt; start it again then, with the new cutover and a fresh record."""
    if not enabled:
        return None
    generation = table.bind()
    if table.meta("cutover") is None and table.meta("origin") is None:
        if cutover is None:
            raise ValueError("give the cutover: the highest order id that history covers, or 0")
        table.pin_cutover(cutover)
    if (pinned := table.meta("cutover")) is not None:
        feed = feed.where(F.col("order_id") > F.lit(int(pinned)))

    def apply(lines: DataFrame, number: int) -> None:
        batch = f"{name}-{number:012d}"
        apply_lines(table, lines, batch, audit_path=audit_path, watermark=watermark, generation=generation)
        if after_batch:
            after_batch(batch)

    writer = (
        valid_feed_lines(feed).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint or table.checkpoint(name, generation))
        .foreachBatch(apply)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName(f"{name}-{generation}-{abs(hash(table.root)) % 10**8}").start()


def repair_missed_lines(table: PairTable, feed: DataFrame, lines: DataFrame, headers: DataFrame, *, since: str,
                        batch: str = "repair") -> bool:
    """Add the shop's order lines that never reached the feed to the stored table.

    Missed lines are valid, absent from ``feed``, and of orders dated ``since`` (shop
    time) or later; orders up to the cutover belong to the backfill. They go through the
    same record as captured lines: a line that was repaired before, or that arrives in
    the feed later, adds nothing. Each repair needs a ``batch`` name of its own; repeating
    one only finishes it. Run it while capture is stopped.
    """
    dated = dated_headers(headers).where(F.col("ordered_at") >= F.lit(since).cast("timestamp_ntz"))
    missed = valid_lines(lines).where(F.col("order_id") > int(table.meta("cutover") or 0)).join(
        feed.select("line_id"), "line_id", "left_anti"
    ).join(dated, "order_id")
    return apply_lines(table, missed.select("order_id", "line_id", "product_id", "ordered_at"), batch)
