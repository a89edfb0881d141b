"""Command-line jobs: ``python -m copurchase <job> --shop FOLDER --table PATH``.

``--shop`` is a folder of the shop's tables (``order_products.parquet``,
``shop_orders.parquet``, ``products.parquet``, ...); ``--table`` is the
stored pair table's folder on shared storage. Every job prints one JSON line
describing what it did. Under ``spark-submit`` the session comes from the
submit settings; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import json
import sys

from copurchase.plans import backfill as backfill_plan
from copurchase.plans import maintenance as maintenance_plan
from copurchase.plans.serve import serve_recommendations
from copurchase.session import build_session
from copurchase.sources.pair_table import PairTable
from copurchase.sources.shop import LINE_FEED_SCHEMA, ShopTables, conform_feed
from copurchase.streaming.capture import maintain_pairs, repair_missed_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="copurchase", description="Co-purchase pair table jobs")
    parser.add_argument("job", choices=["seed", "rebuild", "refresh", "prune", "purge", "compact", "serve", "capture",
                                        "repair", "status"])
    parser.add_argument("--shop", help="folder of the shop's tables")
    parser.add_argument("--table", required=True, help="folder of the stored pair table")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--max-pairs", type=int, default=50, help="pairs kept per product; 0 keeps all")
    parser.add_argument("--ranking", default="Affinity", help="Affinity, Recency or Random")
    parser.add_argument("--chunk-orders", type=int, default=500, help="order ids per backfill chunk")
    parser.add_argument("--max-chunks", type=int, help="chunks this backfill run may finish")
    parser.add_argument("--chunks-per-job", type=int,
                        help="chunks one Spark job covers (a restart point); default: the whole run in one job")
    parser.add_argument("--cutover", type=int, help="highest order id the backfill counts; capture takes the rest "
                        "(default: the highest one in --shop when either first starts)")
    parser.add_argument("--batch-id", help="name of the batch that refresh or repair adds")
    parser.add_argument("--since", help="start of capture in shop time, e.g. '2026-05-01 00:00:00' (repair)")
    parser.add_argument("--start", type=int, help="first order id of newer history (refresh)")
    parser.add_argument("--end", type=int, help="last order id of newer history (refresh)")
    parser.add_argument("--out", help="output folder (serve)")
    parser.add_argument("--audit", help="audit folder for JSON lines (serve, capture)")
    parser.add_argument("--k", type=int, default=6, help="list length (serve)")
    parser.add_argument("--seed", type=int, default=0, help="seed of the Random ranking (serve)")
    parser.add_argument("--min-display", type=int, default=1, help="shortest list shown (serve)")
    parser.add_argument("--columns", type=int, default=3, help="grid columns (serve)")
    parser.add_argument("--feed", help="landing folder of line-feed Parquet files (capture)")
    parser.add_argument("--watermark", help="bound capture state, e.g. '2 days' (capture)")
    parser.add_argument("--disabled", action="store_true", help="serve from history only / capture nothing")
    parser.add_argument("--no-fallback", action="store_true", help="serve stored lists only")
    return parser


def run(argv: list[str]) -> dict:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"copurchase-{args.job}")
    table = PairTable(spark, args.table)
    shop = ShopTables(spark, args.shop) if args.shop else None

    def need_shop() -> ShopTables:
        if shop is None:
            raise SystemExit(f"--shop is required for {args.job}")
        return shop

    if args.job == "seed":
        s = need_shop()
        return backfill_plan.backfill(table, s.lines(), s.headers(), chunk_orders=args.chunk_orders,
                                      max_chunks=args.max_chunks, chunks_per_job=args.chunks_per_job,
                                      max_pairs=args.max_pairs, ranking=args.ranking, cutover=args.cutover)
    if args.job == "rebuild":
        s = need_shop()
        return backfill_plan.rebuild(table, s.lines(), s.headers(), max_pairs=args.max_pairs, ranking=args.ranking,
                                     chunk_orders=args.chunk_orders, cutover=args.cutover)
    if args.job == "refresh":
        s = need_shop()
        if not args.batch_id:
            raise SystemExit("--batch-id is required for refresh")
        return maintenance_plan.refresh_table(table, s.lines(), s.headers(), s.catalog(), batch_id=args.batch_id,
                                              start=args.start, end=args.end, max_pairs=args.max_pairs,
                                              ranking=args.ranking)
    if args.job == "prune":
        return backfill_plan.prune_table(table, args.max_pairs, args.ranking)
    if args.job == "purge":
        return maintenance_plan.purge_table(table, need_shop().catalog())
    if args.job == "compact":
        return maintenance_plan.compact_table(table)
    if args.job == "serve":
        s = need_shop()
        if not args.out:
            raise SystemExit("--out is required for serve")
        served = serve_recommendations(table.read(), s.catalog(), s.lines(), s.headers(), args.out,
                                       ranking=args.ranking, k=args.k, min_display=args.min_display,
                                       columns=args.columns, enabled=not args.disabled,
                                       fallback=not args.no_fallback, seed=args.seed, audit_path=args.audit)
        return {"out": args.out, "rows": served.count()}
    if args.job == "capture":
        if not args.feed:
            raise SystemExit("--feed is required for capture")
        feed = conform_feed(spark.readStream.schema(LINE_FEED_SCHEMA).parquet(args.feed))
        cutover = args.cutover
        if cutover is None and shop is not None and table.meta("cutover") is None:
            cutover = backfill_plan.max_order_id(shop.headers())
        query = maintain_pairs(feed, table, cutover=cutover, enabled=not args.disabled, watermark=args.watermark,
                               audit_path=args.audit)
        if query is not None:
            query.awaitTermination()
        return {"started": query is not None, "pending_batches": len(table.state().pending)}
    if args.job == "repair":
        s = need_shop()
        if not args.batch_id or not args.since:
            raise SystemExit("--batch-id and --since are required for repair")
        added = repair_missed_lines(table, s.feed(), s.lines(), s.headers(), since=args.since, batch=args.batch_id)
        return {"added": added, "pair_rows": table.batch(args.batch_id).count()}
    stats = table.storage_stats()
    counts = maintenance_plan.table_stats(table).first().asDict()
    return {**backfill_plan.status(table), **counts, **stats}


def main() -> None:
    print(json.dumps(run(sys.argv[1:]), default=str))


if __name__ == "__main__":
    main()
