"""Command-line entry points, for ``spark-submit`` or ``python -m emporia.cli``.

    backfill  --job NAME --input BASE --output PATH [--format parquet|json]
        Run one batch job over the tables under BASE and write its result.
    warehouse --input BASE --work PATH [--once]
        Start the streaming warehouse (dimension sync and the six wide-row
        jobs); with --once, process what is available and stop.
    bootstrap --input BASE --store PATH
        Load the five dimension snapshots into a dimension store.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from emporia.plans import carts, changes, clicks, dimension_jobs, goods, iptable, order_detail, orders, reviews
from emporia.session import configure
from emporia.streaming import jobs

# Batch jobs that a backfill can run, by name.
BACKFILLS = {
    "orders_wide": orders.orders_wide,
    "order_detail_wide": order_detail.order_detail_wide,
    "order_detail_keyed_table": order_detail.order_detail_keyed_table,
    "order_detail_wide_current_dims": order_detail.order_detail_wide_current_dims,
    "goods_wide": goods.goods_wide,
    "cart_wide": carts.cart_wide,
    "comments_wide": reviews.comments_wide,
    "click_log_wide": clicks.click_log_wide,
    "change_feed": changes.change_feed,
    "change_rejects": changes.change_rejects,
    "dimension_bootstrap_then_sync": dimension_jobs.dimension_bootstrap_then_sync,
    "dimension_duplicate_ids": dimension_jobs.dimension_duplicate_ids,
    "ip_range_overlaps": iptable.ip_range_overlaps,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporia")
    commands = parser.add_subparsers(dest="command", required=True)
    backfill = commands.add_parser("backfill")
    backfill.add_argument("--job", required=True, choices=sorted(BACKFILLS))
    backfill.add_argument("--input", required=True)
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--format", default="parquet", choices=["parquet", "json"])
    warehouse = commands.add_parser("warehouse")
    warehouse.add_argument("--input", required=True)
    warehouse.add_argument("--work", required=True)
    warehouse.add_argument("--once", action="store_true")
    boot = commands.add_parser("bootstrap")
    boot.add_argument("--input", required=True)
    boot.add_argument("--store", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"emporia-{args.command}")).getOrCreate()
    if args.command == "backfill":
        result = BACKFILLS[args.job](spark, args.input)
        result.write.mode("overwrite").format(args.format).save(args.output)
    elif args.command == "warehouse":
        jobs.start_warehouse(spark, args.input, args.work, continuous=not args.once)
        if not args.once:
            spark.streams.awaitAnyTermination()
    else:
        from emporia.plans.common import Warehouse
        jobs.bootstrap_store(jobs.dimension_store(args.store), Warehouse(spark, args.input).snapshots())


if __name__ == "__main__":
    main()
