"""The warehouse's jobs run as streams over whole tables, returning what they wrote.

Each function reads its feed as a stream up to the newest file, appends JSON
messages (or binary envelopes, or keyed rows) and the rejects to a fresh folder
under the session's checkpoint directory, and returns the written output parsed
back.  The same jobs without a sink are the batch functions of
:mod:`emporia.plans`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.operators import dimensions
from emporia.operators.project import ORDER_COLUMNS
from emporia.plans import goods, order_detail, orders, reviews
from emporia.plans.common import Warehouse
from emporia.plans.dimension_jobs import RELOADED_AT
from emporia.plans.rejects import change_rejects_by_source
from emporia.schemas import DIMENSIONS, POSITION_COLUMNS
from emporia.sources import envelopes
from emporia.sources.tables import stream_table
from emporia.streaming import jobs, sinks
from emporia.streaming.work import new_work_dir


def orders_wide(spark: SparkSession, base: str) -> DataFrame:
    """The order messages: one typed 51-column row per readable orders change."""
    work = new_work_dir(spark, "orders")
    jobs.run_orders(stream_table(spark, base, "change_rows"), work)
    return sinks.read_appended_json(spark, f"{work}/json", orders.orders_wide(spark, base).schema)


def goods_wide(spark: SparkSession, base: str) -> DataFrame:
    """The goods messages: each goods change with shop, category path, city and region."""
    wh, work = Warehouse(spark, base), new_work_dir(spark, "goods")
    dims, shop_cats = wh.dimensions(), wh.table("shop_cat_snapshot")
    jobs.run_goods(stream_table(spark, base, "change_rows"), dims, shop_cats, work)
    rows = goods.enrich_goods(goods.goods_rows(wh.table("change_rows").limit(0)), dims, shop_cats)
    return sinks.read_appended_json(spark, f"{work}/json", rows.schema)


def cart_wide(spark: SparkSession, base: str) -> DataFrame:
    """The cart messages: each accepted cart with goods, shop location and client location."""
    wh, work = Warehouse(spark, base), new_work_dir(spark, "carts")
    jobs.run_carts(stream_table(spark, base, "cart_messages"), wh.dimensions(), wh.table("ip_ranges"), work)
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def comments_wide(spark: SparkSession, base: str) -> DataFrame:
    """The review messages: each accepted review with its creation time, goods name and shop."""
    wh, work = Warehouse(spark, base), new_work_dir(spark, "reviews")
    snapshot = wh.table("goods_snapshot")
    jobs.run_reviews(stream_table(spark, base, "review_messages"), snapshot, work)
    rows = reviews.enrich_reviews(reviews.review_events(wh.table("review_messages").limit(0)), snapshot)
    return sinks.read_appended_json(spark, f"{work}/json", rows.schema)


def click_log_wide(spark: SparkSession, base: str) -> DataFrame:
    """The click rows: each matching access-log line with client place and time."""
    work = new_work_dir(spark, "clicks")
    jobs.click_log_stream(spark, stream_table(spark, base, "access_log"), Warehouse(spark, base).table("ip_ranges"), work)
    return jobs.read_click_output(spark, work)


def _order_detail(spark: SparkSession, base: str) -> str:
    work = new_work_dir(spark, "order-detail")
    jobs.run_order_detail(stream_table(spark, base, "change_rows"), Warehouse(spark, base).dimensions(), work)
    return work


def order_detail_messages(spark: SparkSession, base: str) -> DataFrame:
    """The order-detail messages as they were written: one JSON object each, without null members."""
    return spark.read.text(f"{_order_detail(spark, base)}/json").select("value")


def order_detail_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """The keyed order-detail table: the enriched row of the latest change per order line."""
    return jobs.read_keyed_detail(spark, f"{_order_detail(spark, base)}/keyed")


def order_lines_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """A keyed table of order lines before any lookup, with the position of each line's latest change."""
    work = new_work_dir(spark, "order-lines")
    table = jobs.keyed_detail_table(f"{work}/keyed")

    def process(batch: DataFrame, batch_id: int) -> None:
        table.upsert(order_detail.order_lines(batch, positions=True).withColumn("position", log_position()))

    jobs.run(stream_table(spark, base, "change_rows"), process, f"{work}/checkpoint")
    return table.read(spark).select(*order_detail.LINE_COLUMNS, *POSITION_COLUMNS)


def change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The published change stream: captured entries of subscribed tables, decoded from their envelopes."""
    work = new_work_dir(spark, "change-feed")
    jobs.run_change_feed(stream_table(spark, base, "binlog_entries"), work)
    return envelopes.decoded(envelopes.decode_envelopes(spark.read.parquet(f"{work}/out").drop("batch_id")))


def change_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Captured entries that could not be published as changes, with the reason."""
    work = new_work_dir(spark, "capture")
    jobs.run_change_feed(stream_table(spark, base, "capture_log"), work, rejects=f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects").drop("batch_id")


def change_messages(spark: SparkSession, base: str) -> DataFrame:
    """The change table published as binary envelopes, one unkeyed message per row."""
    work = new_work_dir(spark, "change-messages")
    jobs.run(stream_table(spark, base, "change_rows"), jobs.change_message_batches(f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("value")


def orders_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """The keyed order table: the latest readable change of each order, with its event type."""
    table = jobs.run_keyed_orders(stream_table(spark, base, "change_rows"), new_work_dir(spark, "keyed-orders"))
    return table.read(spark).select(*ORDER_COLUMNS, "eventType")


def bad_records(spark: SparkSession, base: str) -> DataFrame:
    """The reject tables that the cart, review, click, order, order-line and goods jobs wrote beside their output."""
    wh, work = Warehouse(spark, base), new_work_dir(spark, "all-feeds")
    dims, feed = wh.dimensions(), lambda name: stream_table(spark, base, name)
    jobs.run_carts(feed("cart_messages"), dims, wh.table("ip_ranges"), f"{work}/cart")
    jobs.run_reviews(feed("review_messages"), wh.table("goods_snapshot"), f"{work}/review")
    jobs.click_log_stream(spark, feed("access_log"), wh.table("ip_ranges"), f"{work}/click")
    jobs.run_orders(feed("change_rows"), f"{work}/orders")
    jobs.run_order_detail(feed("change_rows"), dims, f"{work}/order_goods")
    jobs.run_goods(feed("change_rows"), dims, wh.table("shop_cat_snapshot"), f"{work}/goods")
    return spark.read.schema("source STRING, ref STRING, reason STRING").option("recursiveFileLookup", "true").parquet(
        *[f"{work}/{job}/rejects" for job in ("cart", "review", "click", "orders", "order_goods", "goods")])


def dimension_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """The dimension store after the five snapshots were loaded into it."""
    store = jobs.dimension_store(f"{new_work_dir(spark, 'dimensions')}/store")
    jobs.bootstrap_store(store, Warehouse(spark, base).snapshots())
    return jobs.store_rows(spark, store)


def dimension_bootstrap_then_sync(spark: SparkSession, base: str) -> DataFrame:
    """The dimension store after the snapshots and then every dimension change."""
    work = new_work_dir(spark, "dimensions")
    store = jobs.dimension_store(f"{work}/store")
    jobs.bootstrap_store(store, Warehouse(spark, base).snapshots())
    jobs.run(stream_table(spark, base, "change_rows"), jobs.dimension_sync_batches(store, f"{work}/rejects"),
             f"{work}/checkpoint")
    return jobs.store_rows(spark, store)


def dimension_reload(spark: SparkSession, base: str, reloaded_at: int = RELOADED_AT) -> DataFrame:
    """The dimension store after fresh snapshots were loaded at a time of the log and the whole log was replayed.

    A position starts with the number of loads that came before it.  Changes
    older than the load therefore cannot return, newer ones always win, and an id
    that the snapshots lack keeps what its older changes left.
    """
    work = new_work_dir(spark, "dimension-reload")
    store = jobs.dimension_store(f"{work}/store")
    changes = stream_table(spark, base, "change_rows")

    def loaded(versions: DataFrame, loads: Column) -> DataFrame:
        return versions.withColumn("position", F.struct(loads.cast("int").alias("loads"), "position.*")).drop("executeTime")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.upsert(loaded(dimensions.dimension_changes(batch, "executeTime"), F.col("executeTime") >= reloaded_at))
        rejects = change_rejects_by_source(batch.filter(F.col("tableName").isin(DIMENSIONS)), tuple(DIMENSIONS))
        sinks.append_parquet(rejects, f"{work}/rejects", batch_id)

    jobs.run(changes.filter(F.col("executeTime") < reloaded_at), apply, f"{work}/before")
    store.upsert(loaded(dimensions.as_versions(dimensions.bootstrap(Warehouse(spark, base).snapshots())), F.lit(1)))
    jobs.run(changes, apply, f"{work}/replay")
    return jobs.store_rows(spark, store)
