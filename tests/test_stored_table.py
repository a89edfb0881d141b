"""Stored-table jobs: replays, resumes, rebuilds and guards leave counts right."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from copurchase.operators import pairs
from copurchase.plans import backfill as plan
from copurchase.plans import maintenance as jobs
from copurchase.sources.pair_table import PairTable
from tests import golden


def fresh(spark) -> PairTable:
    return PairTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table")


def full(spark):
    return pairs.build_pairs(golden.lines(spark), golden.headers(spark))


def test_ensure_creates_once_and_keeps_rows(spark):
    table = fresh(spark)
    assert table.ensure() is True
    assert table.read().count() == 0
    assert table.ensure() is False
    other = fresh(spark)
    other.import_table(full(spark))
    assert other.ensure() is False
    assert golden.as_set(other.read()) == golden.expected_pairs()


def test_upsert_replay_is_ignored_also_after_compaction(spark):
    table = fresh(spark)
    delta = full(spark)
    assert table.upsert(delta, "batch-1") is True
    assert table.upsert(delta, "batch-1") is False
    report = jobs.compact_table(table)
    assert report["bytes_reclaimed"] >= 0
    assert table.upsert(delta, "batch-1") is False
    assert golden.as_set(table.read()) == golden.expected_pairs()
    assert table.upsert(delta, "batch-2") is True
    doubled = {(a, b, 2 * n, t) for a, b, n, t in golden.expected_pairs()}
    assert golden.as_set(table.read()) == doubled


def test_backfill_in_chunks_resumes_without_double_counting(spark):
    table = fresh(spark)
    lines, headers = golden.lines(spark), golden.headers(spark)
    status = plan.backfill(table, lines, headers, chunk_orders=2, max_chunks=2, max_pairs=0)
    assert status["state"] == "in_progress" and status["next_order_id"] == 5
    assert golden.as_set(table.read()) == golden.as_set(pairs.build_pairs(lines, headers, 1, 4))
    plan.backfill(table, lines, headers, chunk_orders=2, max_chunks=1, max_pairs=0)
    status = plan.backfill(table, lines, headers, chunk_orders=2, chunks_per_job=50, max_pairs=0)
    assert status["state"] == "done"
    assert golden.as_set(table.read()) == golden.expected_pairs()
    plan.backfill(table, lines, headers, chunk_orders=2, max_pairs=0)
    assert golden.as_set(table.read()) == golden.expected_pairs()


def test_backfill_prunes_only_at_the_end(spark):
    table = fresh(spark)
    lines, headers = golden.lines(spark), golden.headers(spark)
    plan.backfill(table, lines, headers, chunk_orders=250, max_chunks=1, max_pairs=2)
    assert table.read().where("product_id = 10").count() == 5
    plan.backfill(table, lines, headers, chunk_orders=250, max_pairs=2)
    assert table.read().count() == 12
    records = table.reports("prune").collect()
    assert [(r.rows_before, r.rows_after, r.max_pairs) for r in records] == [(16, 12, 2)]


def test_table_of_unknown_origin_is_not_reseeded(spark):
    table = fresh(spark)
    table.import_table(full(spark))
    status = plan.backfill(table, golden.lines(spark), golden.headers(spark))
    assert status["state"] == "done"
    assert golden.as_set(table.read()) == golden.expected_pairs()


def test_empty_history_changes_nothing(spark):
    table = fresh(spark)
    status = plan.backfill(table, golden.lines(spark).limit(0), golden.headers(spark).limit(0))
    assert status["state"] == "not_started"
    assert table.read().count() == 0


def test_rebuild_discards_old_rows(spark):
    table = fresh(spark)
    table.import_table(full(spark).withColumn("order_count", F.col("order_count") + 100))
    plan.rebuild(table, golden.lines(spark), golden.headers(spark), max_pairs=0)
    assert golden.as_set(table.read()) == golden.expected_pairs()
    plan.rebuild(table, golden.lines(spark), golden.headers(spark), max_pairs=0)
    assert golden.as_set(table.read()) == golden.expected_pairs()


def test_refresh_folds_purges_and_prunes(spark):
    table = fresh(spark)
    lines, headers = golden.lines(spark), golden.headers(spark)
    table.import_table(pairs.build_pairs(lines, headers, 1, 500))
    jobs.refresh_table(table, lines, headers, golden.catalog(spark), batch_id="newer", start=501, end=1000, max_pairs=0)
    expected = {r for r in golden.expected_pairs() if 70 not in r[:2]}
    assert golden.as_set(table.read()) == expected
    assert table.reports("purge").first().rows_removed == 2


def test_storage_stats_count_superseded_bytes(spark):
    table = fresh(spark)
    table.import_table(full(spark))
    before = table.storage_stats()
    assert before["live_bytes"] > 0 and before["reclaimable_bytes"] == 0
    plan.prune_table(table, 2)
    after = table.storage_stats()
    assert after["reclaimable_bytes"] >= before["live_bytes"]


def test_backfill_status_states(spark):
    headers = golden.headers(spark)
    def rows(finished):
        return plan.backfill_status(headers, finished).first()

    assert (rows(0).state, rows(0).next_order_id, rows(0).max_order_id) == ("not_started", None, 503)
    assert (rows(10).state, rows(10).next_order_id) == ("in_progress", 11)
    assert rows(503).state == "done"
    assert plan.backfill_status(headers.limit(0), 10).first().state == "not_started"
    assert plan.finished_through(["range-000000000001-000000000500", "range-000000000501-000000001000",
                                  "range-000000002001-000000002500"]) == 1000


def test_read_of_a_few_anchors_is_pushed_to_every_piece(spark):
    table = fresh(spark)
    table.import_table(full(spark))
    table.upsert(full(spark), "again")
    rows = table.read(product_ids=[10])
    assert {r.other_id for r in rows.collect()} == {20, 30, 40, 60, 70, 80}
    assert all(r.order_count >= 2 for r in rows.collect())
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert text.count("In(product_id, [10])") + text.count("EqualTo(product_id,10)") >= 2


def test_history_lists_each_job_record(spark):
    table = fresh(spark)
    table.import_table(full(spark))
    jobs.purge_table(table, golden.catalog(spark))
    plan.prune_table(table, 2)
    jobs.compact_table(table)
    rows = table.history().collect()
    assert [r.kind for r in rows] == ["purge", "prune", "compact"]
    assert rows[0].rows_removed == 2 and (rows[1].rows_before, rows[1].rows_after) == (14, 11)
    assert rows[2].bytes_after > 0 and rows[2].bytes_reclaimed >= 0


def test_finished_backfill_leaves_captured_pairs(spark):
    table = fresh(spark)
    plan.backfill(table, golden.lines(spark), golden.headers(spark), max_pairs=1)
    table.upsert(full(spark), "captured")
    before, records = golden.as_set(table.read()), table.history().count()
    assert plan.backfill(table, golden.lines(spark), golden.headers(spark), max_pairs=1)["state"] == "done"
    assert golden.as_set(table.read()) == before
    assert table.history().count() == records


def test_backfill_after_capture_counts_history(spark):
    table = fresh(spark)
    table.pin_cutover(plan.max_order_id(golden.headers(spark)))
    captured = full(spark).limit(1)
    first, second, *rest = captured.columns
    table.upsert(captured.select(F.lit(9001).cast("long").alias(first), F.lit(9002).cast("long").alias(second), *rest), "captured")
    plan.backfill(table, golden.lines(spark), golden.headers(spark), max_pairs=0)
    assert table.read().count() == len(golden.expected_pairs()) + 1


@pytest.mark.parametrize("stop", ["write_snapshot", "record"])
def test_stop_at_the_end_of_a_backfill_leaves_captured_pairs(spark, monkeypatch, stop):
    """A stop just before or just after the prune; then capture goes on, then the backfill runs again."""
    table, other = fresh(spark), fresh(spark)
    history = golden.lines(spark), golden.headers(spark)
    with monkeypatch.context() as patch:
        patch.setattr(table, stop, lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            plan.backfill(table, *history, max_pairs=1)
    captured = full(spark)
    table.upsert(captured, "captured")
    for _ in range(2):
        assert plan.backfill(table, *history, max_pairs=1)["state"] == "done"
    plan.backfill(other, *history, max_pairs=1)
    assert golden.as_set(table.read()) == golden.as_set(pairs.merge_pairs(other.read(), captured))
