"""Capture as a stream: any cut into micro-batches, any restart, gives the
batch build; a replayed batch adds nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from copurchase.operators import capture, pairs
from copurchase.operators.ranking import ranked_sellable
from copurchase.plans import backfill
from copurchase.sources.pair_table import PairTable, Superseded
from copurchase.sources.shop import LINE_FEED_SCHEMA, ShopTables, conform_feed
from copurchase.streaming import maintain_pairs
from copurchase.streaming.capture import apply_lines, repair_missed_lines
from copurchase.streaming.publish import ServedLists, maintain_lists
from tests import golden


LINES = "order_id long, line_id long, product_id long, ordered_at timestamp_ntz"


def land(feed, folder, part):
    """Write conformed feed rows back in the raw feed shape (one landing file)."""
    raw = feed.select(
        "event_id", F.col("order_id").alias("orders_id"), F.col("line_id").alias("orders_products_id"),
        F.col("raw_product").alias("products_id"), F.col("quantity").alias("products_quantity"), "ordered_at", "received_at",
    )
    raw.coalesce(1).write.mode("append").parquet(f"{folder}/part={part}")


def run(spark, landing, table, **options):
    stream = spark.readStream.schema(LINE_FEED_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    maintain_pairs(conform_feed(stream.parquet(landing)), table, **{"cutover": 0, **options}).awaitTermination()


def test_stream_in_three_batches_equals_batch_build(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = golden.feed(spark)
    position = F.row_number().over(Window.partitionBy("order_id").orderBy("line_id"))
    ranked = feed.withColumn("pos", position)
    for part in (1, 2, 3):
        land(ranked.where(F.col("pos") == part).drop("pos"), f"{root}/landing", part)
    table = PairTable(spark, f"{root}/table")
    run(spark, f"{root}/landing", table, audit_path=f"{root}/audit")
    assert golden.as_set(table.read()) == golden.expected_pairs()
    assert len(table.state().pending) == 3
    audit = spark.read.json(f"{root}/audit")
    skipped = audit.where("event = 'observer_skip_duplicate_product'").collect()
    assert [(r.order_id, r.product_id) for r in skipped] == [(2, 20)]


def test_restart_from_checkpoint_and_redelivery(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = golden.feed(spark)
    land(feed.where("order_id < 500"), f"{root}/landing", 1)
    table = PairTable(spark, f"{root}/table")
    run(spark, f"{root}/landing", table)
    # a redelivery of every event of order 1 plus the rest of the feed
    redelivered = feed.where("order_id = 1").withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR"))
    land(feed.where("order_id >= 500").unionByName(redelivered), f"{root}/landing", 2)
    run(spark, f"{root}/landing", table)
    assert golden.as_set(table.read()) == golden.expected_pairs()


def test_replayed_batch_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = PairTable(spark, f"{root}/table")
    rows = spark.createDataFrame([(1, 1, 10, golden.day(1)), (1, 2, 20, golden.day(1))], LINES)
    assert apply_lines(table, rows, "capture-0") is True
    assert apply_lines(table, rows, "capture-0") is False
    assert golden.as_set(table.read()) == {(10, 20, 1, golden.day(1)), (20, 10, 1, golden.day(1))}


def test_disabled_capture_starts_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = spark.readStream.schema(LINE_FEED_SCHEMA).parquet(f"{root}")
    assert maintain_pairs(conform_feed(stream), PairTable(spark, f"{root}/table"), enabled=False) is None


def test_batch_pair_deltas_merge_to_full(spark):
    lines = capture.feed_lines(golden.feed(spark))
    cut = lines.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)").alias("m")).first()["m"]
    earlier = F.unix_micros("received_at") < F.lit(cut)
    base = pairs.build_pairs(lines.where(earlier).select("order_id", "product_id"),
                             lines.select("order_id", "ordered_at").distinct())
    merged = pairs.merge_pairs(base, capture.pair_deltas(lines.where(earlier), lines.where(~earlier)))
    assert golden.as_set(merged) == golden.expected_pairs()


def test_watermark_drops_late_lines_only(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = golden.feed(spark)
    land(feed.where("order_id not in (3, 503)"), f"{root}/landing", 1)
    land(feed.where("order_id = 503"), f"{root}/landing", 2)
    # made-up late arrival: order 3 (dated 3 January) after orders dated up to 6 January; Spark
    # drops events older than the watermark of the previous micro-batch
    land(feed.where("order_id = 3"), f"{root}/landing", 3)
    table = PairTable(spark, f"{root}/table")
    run(spark, f"{root}/landing", table, watermark="1 day")
    got = golden.as_set(table.read())
    assert not any({a, b} == {10, 40} for a, b, _, _ in got)
    assert (10, 80, 1, golden.day(3)) in got
    assert (60, 90, 1, golden.day(6)) in got


def test_capture_after_pinned_cutover_counts_no_order_twice(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = PairTable(spark, f"{root}/table")
    assert table.pin_cutover(500) == 500
    backfill.backfill(table, golden.lines(spark), golden.headers(spark), max_pairs=0)
    land(golden.feed(spark), f"{root}/landing", 1)
    run(spark, f"{root}/landing", table)
    assert golden.as_set(table.read()) == golden.expected_pairs()


def test_feed_may_be_a_folder_of_parts(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/line_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/line_feed.parquet")
    for k, folder in enumerate((sf0001, str(tmp_path))):
        query = ShopTables(spark, folder).feed_stream().writeStream.format("memory").queryName(f"feed_{k}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"feed_{k}").count() == feed.count()


def test_replay_restores_audit_lines_lost_in_a_stop(spark, tmp_path):
    table = PairTable(spark, f"{tmp_path}/table")
    rows = spark.createDataFrame([(1, 5, 20, golden.day(1))], LINES)
    # the stop came after the increments and before the audit lines
    apply_lines(table, rows, "capture-0")
    for _ in range(2):
        assert apply_lines(table, rows, "capture-0", audit_path=f"{tmp_path}/audit") is False
        assert [r.order_id for r in spark.read.json(f"{tmp_path}/audit").collect()] == [1]


def test_stop_between_record_and_increments_loses_nothing(spark, tmp_path, monkeypatch):
    table = PairTable(spark, f"{tmp_path}/table")
    rows = spark.createDataFrame([(1, 1, 10, golden.day(1)), (1, 2, 20, golden.day(1))], LINES)
    with monkeypatch.context() as patch:
        patch.setattr(table, "upsert", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_lines(table, rows, "capture-0")
    assert apply_lines(table, rows, "capture-0")
    assert table.read().count() == 2


def test_capture_started_before_a_rebuild_cannot_write_after_it(spark, tmp_path):
    table = PairTable(spark, f"{tmp_path}/table")
    rows = spark.createDataFrame([(1, 1, 10, golden.day(1)), (1, 2, 20, golden.day(1))], LINES)
    bound = table.bind()
    assert apply_lines(table, rows, "capture-0", generation=bound)
    table.new_generation()
    with pytest.raises(Superseded):
        apply_lines(table, rows, "capture-1", generation=bound)
    assert table.read().count() == 0
    assert apply_lines(table, rows, "capture-0")


def test_capture_may_start_before_the_backfill(spark, tmp_path):
    """Two orders of history, then a third in the feed: three orders, whoever starts first."""
    table = PairTable(spark, f"{tmp_path}/table")
    lines, headers = golden.lines(spark).where("order_id <= 2"), golden.headers(spark).where("order_id <= 2")
    feed = golden.feed(spark)
    land(feed.where("order_id <= 2"), f"{tmp_path}/landing", 1)
    with pytest.raises(ValueError, match="cutover"):
        run(spark, f"{tmp_path}/landing", table, cutover=None)
    run(spark, f"{tmp_path}/landing", table, cutover=backfill.max_order_id(headers))
    backfill.backfill(table, lines, headers, max_pairs=0)
    land(feed.where("order_id = 501"), f"{tmp_path}/landing", 2)
    run(spark, f"{tmp_path}/landing", table, cutover=None)
    assert {(r.other_id, r.order_count) for r in table.read().where("product_id = 10").collect()} == {(20, 2), (30, 2)}


def test_published_lists_follow_the_stream(spark, tmp_path):
    """Lists equal those of the final table at every stop; a list that changes is replaced whole."""
    table, served = PairTable(spark, f"{tmp_path}/table"), ServedLists(spark, f"{tmp_path}/lists")
    table.import_table(pairs.build_pairs(golden.lines(spark), golden.headers(spark), 1, 3))
    stream = spark.readStream.schema(LINE_FEED_SCHEMA).option("recursiveFileLookup", "true")
    for part, orders in enumerate(("order_id in (4, 5)", "order_id > 5", "order_id = 503")):
        land(golden.feed(spark).where(orders), f"{tmp_path}/landing", part)
        feed = conform_feed(stream.parquet(f"{tmp_path}/landing"))
        maintain_lists(feed, table, golden.catalog(spark), served, k=2).awaitTermination()
        expected = ranked_sellable(table.read(), golden.catalog(spark), 2)
        assert sorted(map(tuple, served.read().collect())) == sorted(map(tuple, expected.collect()))
    assert len(served.pieces.names()) == 4
    latest = served.pieces.names()[-1]
    assert not served.pieces.add(latest, served.read())


def test_repair_adds_each_missed_line_once(spark, tmp_path):
    table = PairTable(spark, f"{tmp_path}/table")
    feed = golden.feed(spark)
    captured = feed.where("line_id % 3 <> 0")
    land(captured, f"{tmp_path}/landing", 1)
    run(spark, f"{tmp_path}/landing", table)
    for batch in ("repair-1", "repair-1", "repair-2"):
        repair_missed_lines(table, captured, golden.lines(spark), golden.headers(spark), since="2026-01-01 00:00:00", batch=batch)
        assert golden.as_set(table.read()) == golden.expected_pairs()
    # the missed lines reach the feed after all
    land(feed.where("line_id % 3 = 0"), f"{tmp_path}/landing", 2)
    run(spark, f"{tmp_path}/landing", table)
    assert golden.as_set(table.read()) == golden.expected_pairs()


@pytest.mark.parametrize("cell_size", [2, 500])
def test_large_orders_are_paired_in_cells(spark, cell_size):
    rows = [(order, line, 1 + line % 23, golden.day(order)) for order in (1, 2) for line in range(1, 60 // order)]
    lines = spark.createDataFrame(rows, LINES)
    earlier, new = lines.where("product_id < 9"), lines.where("product_id >= 5")
    merged = pairs.merge_pairs(pairs.build_pairs(earlier, lines.select("order_id", "ordered_at").distinct()), capture.pair_deltas(earlier, new, cell_size))
    assert golden.as_set(merged) == {(a, b, 2, golden.day(2)) for a in range(1, 24) for b in range(1, 24) if a != b}
