"""Long-running jobs: Structured Streaming queries with ``foreachBatch`` sinks.

Each job reads its feed as a stream, transforms every micro-batch with the
same DataFrame functions the batch jobs use, and writes through the
idempotent sinks of :mod:`emporia.streaming.sinks`.  Checkpoints keep the
source offsets, so a stopped job resumes where it stopped; a batch that was
written but not committed is replayed with the same id and overwrites itself.

The functions taking ``(spark, base)`` run a job over the whole of the given
tables (``availableNow``) into a fresh folder under the session's checkpoint
directory and return what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.operators import dimensions as dims_ops
from emporia.operators import ingest, iprange, lookups, project
from emporia.plans import carts, clicks, goods, order_detail, reviews
from emporia.plans.common import Warehouse
from emporia.plans.rejects import change_rejects_by_source, message_rejects, rejected_changes
from emporia.schemas import CLICK_WIDE_COLUMNS, DIMENSION_STORE_COLUMNS, ORDER_DETAIL_COLUMNS, POSITION_COLUMNS
from emporia.sources.tables import stream_table
from emporia.streaming import sinks
from emporia.streaming.work import new_work_dir

BatchFn = Callable[[DataFrame, int], None]


def run(stream: DataFrame, process: BatchFn, checkpoint: str, once: bool = True, name: str | None = None,
        interval: str = "5 seconds"):
    """Start ``process`` on every micro-batch of ``stream``.

    ``once`` processes what is available now and returns after it; otherwise
    the query keeps running and is returned.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist()


# ---------------------------------------------------------------- text topics


def text_topic_job(stream: DataFrame, out: str) -> BatchFn:
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.append_parquet(batch.select("topic_offset", "value"), out, batch_id)
    return process


def source_text_stream(spark: SparkSession, base: str, topic: str = "cart_messages") -> DataFrame:
    """A message topic read as a stream of (topic_offset, value), as delivered."""
    work = new_work_dir(spark, f"text-{topic}")
    stream = stream_table(spark, base, topic)
    run(stream, text_topic_job(stream, f"{work}/out"), f"{work}/checkpoint")
    return sinks.read_appended_parquet(spark, f"{work}/out", "topic_offset BIGINT, value STRING")


# ---------------------------------------------------------------- change feed, orders and goods


def change_feed_batches(out: str, patterns=None, rejects: str | None = None) -> BatchFn:
    """Per batch of captured log entries: flatten subscribed entries, encode, write.

    With a ``rejects`` folder, entries that cannot be flattened go there instead.
    """
    from emporia.operators import cdc
    from emporia.sources import envelopes

    def process(batch: DataFrame, batch_id: int) -> None:
        subscribed = patterns or cdc.DEFAULT_SUBSCRIPTION
        if rejects:
            sinks.append_parquet(cdc.entry_rejects(batch, subscribed), rejects, batch_id)
            batch = batch.filter(cdc.entry_fault().isNull())
        changes = cdc.change_feed(batch, subscribed)
        sinks.append_parquet(envelopes.encode_changes(changes), out, batch_id)
    return process


def run_change_feed(entries: DataFrame, work: str, once: bool = True, rejects: str | None = None):
    """Publish captured log entries as binary change envelopes under ``work/out``."""
    return run(entries, change_feed_batches(f"{work}/out", rejects=rejects), f"{work}/checkpoint", once)


def change_message_batches(out: str) -> BatchFn:
    """Per batch of change rows: encode and append them as binary envelopes."""
    from emporia.sources import envelopes

    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.append_parquet(envelopes.encode_changes(batch), out, batch_id)
    return process


def orders_batches(json_out: str, rejects: str) -> BatchFn:
    """Per batch: typed orders as JSON messages; unreadable orders to the rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        projected = _persisted(project.project_orders(batch))
        sinks.append_json(project.accepted(projected, project.ORDER_COLUMNS), json_out, batch_id)
        sinks.append_parquet(rejected_changes(project.rejected(projected)), rejects, batch_id)
        projected.unpersist()
    return process


def goods_batches(dims_for_batch: Callable[[DataFrame, int], tuple[lookups.Dimensions, DataFrame]],
                  json_out: str, rejects: str) -> BatchFn:
    """Per batch: enriched goods as JSON messages; goods without a readable id to the rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        dims, shop_cats = dims_for_batch(batch, batch_id)
        projected = _persisted(project.project_goods(batch))
        rows = project.accepted(projected, goods.GOODS_IMAGE_COLUMNS)
        sinks.append_json(goods.enrich_goods(rows, dims, shop_cats), json_out, batch_id)
        sinks.append_parquet(rejected_changes(project.rejected(projected)), rejects, batch_id)
        projected.unpersist()
    return process


def run_orders(changes: DataFrame, work: str, once: bool = True):
    """The order stream: JSON under ``work/json``, rejects under ``work/rejects``."""
    return run(changes, orders_batches(f"{work}/json", f"{work}/rejects"), f"{work}/checkpoint", once)


def run_keyed_orders(changes: DataFrame, work: str, once: bool = True) -> sinks.KeyedTable:
    """The latest row of each order in a keyed table under ``work/keyed``; rejects under ``work/rejects``."""
    table = sinks.KeyedTable(f"{work}/keyed", ["orderId"], "position")

    def process(batch: DataFrame, batch_id: int) -> None:
        projected = _persisted(project.project_orders(batch))
        rows = project.accepted(projected, project.ORDER_COLUMNS + POSITION_COLUMNS).withColumn("position", log_position())
        table.upsert(rows.drop("logfileName", "logfileOffset", "rowIndex"))
        sinks.append_parquet(rejected_changes(project.rejected(projected)), f"{work}/rejects", batch_id)
        projected.unpersist()

    run(changes, process, f"{work}/checkpoint", once)
    return table


def run_goods(changes: DataFrame, dims: lookups.Dimensions, shop_cats: DataFrame, work: str, once: bool = True):
    """The goods stream against fixed dimensions: JSON under ``work/json``, rejects under ``work/rejects``."""
    process = goods_batches(lambda batch, batch_id: (dims, shop_cats), f"{work}/json", f"{work}/rejects")
    return run(changes, process, f"{work}/checkpoint", once)


# ---------------------------------------------------------------- click log


def click_log_batches(tiles: DataFrame, out: str, rejects: str, broadcast_tiles: bool = True,
                      json_out: str | None = None) -> BatchFn:
    """Per batch: structure lines, enrich accepted ones, write them and the rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        structured = _persisted(ingest.ingest_access_log(batch))
        rows = clicks.enrich_clicks(ingest.accepted(structured, ingest.CLICK_COLUMNS), tiles, broadcast_tiles)
        sinks.append_parquet(rows, out, batch_id)
        if json_out:  # the rows as they were written, so that they are enriched once
            written = batch.sparkSession.read.schema(rows.schema).parquet(sinks.batch_folder(out, batch_id))
            sinks.append_json(written, json_out, batch_id)
        sinks.append_parquet(message_rejects(ingest.rejected(structured), "click"), rejects, batch_id)
        structured.unpersist()
    return process


def click_log_stream(spark: SparkSession, lines: DataFrame, ranges: DataFrame, work: str,
                     once: bool = True):
    """The click-log job over a stream of access-log lines; output under ``work``."""
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    process = click_log_batches(iprange.location_tiles(ranges, disjoint), f"{work}/out", f"{work}/rejects",
                                broadcastable, f"{work}/json")
    return run(lines, process, f"{work}/checkpoint", once)


CLICK_WIDE_SCHEMA = ", ".join(f"{c} STRING" for c in CLICK_WIDE_COLUMNS)


def read_click_output(spark: SparkSession, work: str) -> DataFrame:
    return sinks.read_appended_parquet(spark, f"{work}/out", CLICK_WIDE_SCHEMA)


# ---------------------------------------------------------------- order detail fan-out


def keyed_detail_table(path: str) -> sinks.KeyedTable:
    return sinks.KeyedTable(path, ["ogId"], "position")


def order_detail_batches(dims_for_batch: Callable[[DataFrame, int], lookups.Dimensions], json_out: str,
                         keyed: sinks.KeyedTable, rejects: str) -> BatchFn:
    """Per batch: enrich the order lines once, then append JSON and upsert the keyed table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        projected = _persisted(project.project_order_lines(batch))
        lines = project.accepted(projected, order_detail.LINE_COLUMNS + POSITION_COLUMNS)
        enriched = _persisted(order_detail.enrich_order_lines(lines, dims_for_batch(batch, batch_id)))
        sinks.append_json(enriched.select(*ORDER_DETAIL_COLUMNS), json_out, batch_id)
        keyed.upsert(enriched.withColumn("position", log_position()).drop(*POSITION_COLUMNS))
        sinks.append_parquet(rejected_changes(project.rejected(projected)), rejects, batch_id)
        enriched.unpersist()
        projected.unpersist()
    return process


ORDER_DETAIL_SCHEMA = (
    "ogId BIGINT, orderId BIGINT, goodsId BIGINT, goodsNum BIGINT, goodsPrice DOUBLE, goodsName STRING, "
    "shopId BIGINT, goodsThirdCatId INT, goodsThirdCatName STRING, goodsSecondCatId INT, "
    "goodsSecondCatName STRING, goodsFirstCatId INT, goodsFirstCatName STRING, areaId INT, "
    "shopName STRING, shopCompany STRING, cityId INT, cityName STRING, regionId INT, regionName STRING"
)


def run_order_detail(changes: DataFrame, dims: lookups.Dimensions, work: str, once: bool = True):
    """The order-detail job over a change stream: JSON messages under ``work/json``,
    the keyed table under ``work/keyed``, rejects under ``work/rejects``."""
    process = order_detail_batches(lambda batch, batch_id: dims, f"{work}/json",
                                   keyed_detail_table(f"{work}/keyed"), f"{work}/rejects")
    return run(changes, process, f"{work}/checkpoint", once)


def stream_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """The order-detail stream written to a JSON topic folder and a keyed table at once.

    Returns the parsed JSON messages; the keyed table is under the same run folder.
    """
    work = new_work_dir(spark, "order-detail")
    run_order_detail(stream_table(spark, base, "change_rows"), Warehouse(spark, base).dimensions(), work)
    return sinks.read_appended_json(spark, f"{work}/json", ORDER_DETAIL_SCHEMA)


def read_keyed_detail(spark: SparkSession, path: str) -> DataFrame:
    return keyed_detail_table(path).read(spark).select(*ORDER_DETAIL_COLUMNS)


# ---------------------------------------------------------------- dimension store


def dimension_store(path: str) -> sinks.KeyedTable:
    """All five dimensions with positions and tombstones, filed by dimension and id range."""
    return sinks.KeyedTable(path, ["dimension", "id"], "position")


def bootstrap_store(store: sinks.KeyedTable, snapshots: dict[str, DataFrame]) -> None:
    """Load snapshots into the store, overwriting by id; ids that they lack survive.

    A loaded row keeps the log position of the row it replaces and counts one
    load more, so it wins over that row and its replays, and loses to any later change.
    """
    rows = dims_ops.as_versions(dims_ops.bootstrap(snapshots))
    current = store.read(rows.sparkSession)
    if current is None:
        store.upsert(_with_load(rows, F.lit(1)))
        return
    held = current.select("dimension", "id", F.col("position").alias("_held"))
    rows = rows.join(held, ["dimension", "id"], "left")
    rows = rows.withColumn("position", F.coalesce(F.col("_held").dropFields("load"), "position"))
    store.upsert(_with_load(rows, F.coalesce("_held.load", F.lit(0)) + 1).drop("_held"))


def _with_load(versions: DataFrame, load: Column) -> DataFrame:
    """Versions whose position ends with the number of the load that wrote them (0: a change)."""
    return versions.withColumn("position", F.col("position").withField("load", load.cast("int")))


def apply_dimension_changes(store: sinks.KeyedTable, changes: DataFrame) -> None:
    store.upsert(_with_load(dims_ops.dimension_changes(changes), F.lit(0)))


def store_rows(spark: SparkSession, store: sinks.KeyedTable) -> DataFrame:
    current = store.read(spark)
    if current is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(DIMENSION_STORE_COLUMNS, ["string", "bigint", "bigint", "string",
                                                                   "bigint", "int", "double", "bigint",
                                                                   "string", "string"])))
    return dims_ops.live_rows(current)


def store_dimensions(spark: SparkSession, store: sinks.KeyedTable,
                     broadcast_rows: int | None = lookups.DEFAULT_BROADCAST_ROWS) -> lookups.Dimensions:
    rows = store_rows(spark, store)
    return lookups.Dimensions(
        spark, dims_ops.as_records(rows, "goods"), dims_ops.as_records(rows, "shops"),
        dims_ops.as_records(rows, "goods_cats"), dims_ops.as_records(rows, "org"), broadcast_rows,
    )


def dimension_sync_batches(store: sinks.KeyedTable, rejects: str) -> BatchFn:
    def process(batch: DataFrame, batch_id: int) -> None:
        apply_dimension_changes(store, batch)
        dims = batch.filter(F.col("tableName").isin(dims_ops.DIMENSIONS))
        sinks.append_parquet(
            change_rejects_by_source(dims, tuple(dims_ops.DIMENSIONS)), rejects, batch_id
        )
    return process


def dimension_sync(spark: SparkSession, base: str) -> DataFrame:
    """The dimension store kept by the change stream alone (starting empty)."""
    work = new_work_dir(spark, "dimension-sync")
    store = dimension_store(f"{work}/store")
    run(stream_table(spark, base, "change_rows"), dimension_sync_batches(store, f"{work}/rejects"),
        f"{work}/checkpoint")
    return store_rows(spark, store)


# ---------------------------------------------------------------- live enrichment


def live_order_detail_batches(store: sinks.KeyedTable, json_out: str, keyed: sinks.KeyedTable,
                              rejects: str) -> BatchFn:
    """Apply each batch's dimension changes first, then enrich its order lines."""
    def dims_for_batch(batch: DataFrame, batch_id: int) -> lookups.Dimensions:
        apply_dimension_changes(store, batch)
        return store_dimensions(batch.sparkSession, store)

    return order_detail_batches(dims_for_batch, json_out, keyed, rejects)


def order_detail_wide_live(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    work = new_work_dir(spark, "order-detail-live")
    store = dimension_store(f"{work}/store")
    bootstrap_store(store, wh.snapshots())
    process = live_order_detail_batches(store, f"{work}/json", keyed_detail_table(f"{work}/keyed"),
                                        f"{work}/rejects")
    run(stream_table(spark, base, "change_rows"), process, f"{work}/checkpoint")
    return sinks.read_appended_json(spark, f"{work}/json", ORDER_DETAIL_SCHEMA)


def goods_wide_live(spark: SparkSession, base: str) -> DataFrame:
    """Goods changes enriched against dimensions that the same batch's changes update first."""
    wh = Warehouse(spark, base)
    work = new_work_dir(spark, "goods-live")
    store = dimension_store(f"{work}/store")
    bootstrap_store(store, wh.snapshots())

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_dimension_changes(store, batch)
        rows = store_rows(batch.sparkSession, store)
        dims = store_dimensions(batch.sparkSession, store)
        shop_cats = dims_ops.as_records(rows, "shop_cats")
        enriched = goods.enrich_goods(goods.goods_rows(batch), dims, shop_cats)
        sinks.append_parquet(enriched, f"{work}/out", batch_id)

    run(stream_table(spark, base, "change_rows"), process, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def lookup_live_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Order lines joined to the goods dimension as it stands when each batch is processed."""
    wh = Warehouse(spark, base)
    work = new_work_dir(spark, "live-goods")
    store = dimension_store(f"{work}/store")
    bootstrap_store(store, {"goods": wh.table("goods_snapshot")})

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_dimension_changes(store, batch.filter(F.col("tableName") == "goods"))
        goods_now = dims_ops.as_records(store_rows(batch.sparkSession, store), "goods")
        lines = order_detail.order_lines(batch).select("ogId", "goodsId")
        d = lookups.GOODS_DEFAULT
        rows = lookups.attach_by_size(
            lines, goods_now, F.col("goodsId"), "goodsId",
            {"dimGoodsName": "goodsName", "dimShopId": "shopId", "dimGoodsCatId": "goodsCatId",
             "dimShopPrice": "shopPrice"},
            {"dimGoodsName": d["goodsName"], "dimShopId": d["shopId"], "dimGoodsCatId": d["goodsCatId"],
             "dimShopPrice": d["shopPrice"]},
        )
        sinks.append_parquet(rows.withColumn("batchId", F.lit(batch_id)), f"{work}/out", batch_id)

    run(stream_table(spark, base, "change_rows"), process, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def cart_batches(store_or_dims: Callable[[SparkSession], lookups.Dimensions], tiles: DataFrame,
                 broadcast_tiles: bool, out: str, rejects: str, tz: str = "UTC",
                 json_out: str | None = None) -> BatchFn:
    """Per batch: ingest carts, enrich accepted ones, write them (and JSON messages) and the rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        ingested = _persisted(ingest.ingest_cart_events(batch))
        rows = _persisted(carts.enrich_carts(ingest.accepted(ingested, ingest.CART_COLUMNS),
                                             store_or_dims(batch.sparkSession), tiles, broadcast_tiles, tz))
        sinks.append_parquet(rows, out, batch_id)
        if json_out:
            sinks.append_json(rows, json_out, batch_id)
        rows.unpersist()
        sinks.append_parquet(message_rejects(ingest.rejected(ingested), "cart"), rejects, batch_id)
        ingested.unpersist()
    return process


def run_carts(messages: DataFrame, dims: lookups.Dimensions, ranges: DataFrame, work: str, once: bool = True):
    """The cart stream against fixed dimensions: rows under ``work/out``, JSON under ``work/json``,
    rejects under ``work/rejects``."""
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    process = cart_batches(lambda session: dims, iprange.location_tiles(ranges, disjoint), broadcastable,
                           f"{work}/out", f"{work}/rejects", json_out=f"{work}/json")
    return run(messages, process, f"{work}/checkpoint", once)


def review_batches(goods_now: Callable[[SparkSession], DataFrame], json_out: str, rejects: str) -> BatchFn:
    """Per batch: ingest reviews, add goods name and shop, append JSON messages and the rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        ingested = _persisted(ingest.ingest_comment_events(batch))
        sinks.append_json(reviews.enrich_reviews(ingest.accepted(ingested, ingest.REVIEW_COLUMNS),
                                                 goods_now(batch.sparkSession)), json_out, batch_id)
        sinks.append_parquet(message_rejects(ingest.rejected(ingested), "review"), rejects, batch_id)
        ingested.unpersist()
    return process


def run_reviews(messages: DataFrame, goods_table: DataFrame, work: str, once: bool = True):
    """The review stream against a fixed goods table: JSON under ``work/json``, rejects under ``work/rejects``."""
    process = review_batches(lambda session: goods_table, f"{work}/json", f"{work}/rejects")
    return run(messages, process, f"{work}/checkpoint", once)


def cart_wide_live(spark: SparkSession, base: str) -> DataFrame:
    """Carts in their own stream, each batch reading the last completed dimension state.

    The dimension sync runs first here, so the carts see its final state.
    """
    wh = Warehouse(spark, base)
    work = new_work_dir(spark, "cart-live")
    store = dimension_store(f"{work}/store")
    bootstrap_store(store, wh.snapshots())
    run(stream_table(spark, base, "change_rows"), dimension_sync_batches(store, f"{work}/dim-rejects"),
        f"{work}/dim-checkpoint")
    ranges = wh.table("ip_ranges")
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    process = cart_batches(lambda s: store_dimensions(s, store), iprange.location_tiles(ranges, disjoint),
                           broadcastable, f"{work}/out", f"{work}/rejects")
    run(stream_table(spark, base, "cart_messages"), process, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").drop("batch_id")


# ---------------------------------------------------------------- debug tap


def debug_tap(stream: DataFrame, label: str, enabled: bool, checkpoint: str, sink: str = "console",
              path: str | None = None):
    """Opt-in tap: emit every row of ``stream`` behind ``label``; nothing when off.

    ``sink`` is 'console' (printed by Spark) or 'parquet' (written to
    ``path`` per batch).  The tapped stream's own output is untouched.
    """
    if not enabled:
        return None
    tapped = stream.select(F.lit(label).alias("label"), "*")
    if sink == "console":
        return (tapped.writeStream.format("console").option("truncate", "false")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.append_parquet(batch, path, batch_id)
    return run(tapped, process, checkpoint)


def sink_debug_tap(spark: SparkSession, base: str, label: str = "cart") -> DataFrame:
    work = new_work_dir(spark, "tap")
    stream = stream_table(spark, base, "cart_messages").select("topic_offset", "value")
    debug_tap(stream, label, True, f"{work}/checkpoint", sink="parquet", path=f"{work}/out")
    return sinks.read_appended_parquet(spark, f"{work}/out", "label STRING, topic_offset BIGINT, value STRING")


# ---------------------------------------------------------------- the whole warehouse


def start_warehouse(spark: SparkSession, base: str, work: str, continuous: bool = True,
                    feeds: dict[str, DataFrame] | None = None) -> list:
    """Start the dimension sync and the six wide-row jobs: one streaming query per input feed.

    The change feed is read by one query whose micro-batches feed the
    dimension sync, orders, order detail and goods in turn, each batch read
    once.  The dimension store under ``work/dimensions`` is bootstrapped from
    the snapshots and receives each batch's dimension changes before that
    batch's facts are enriched; the cart, review and click queries read the
    store as it stands when their micro-batch runs.  Outputs are JSON message folders under
    ``work/out/<job>`` with reject tables under ``work/rejects/<job>``.
    ``continuous=False`` processes what is available and returns when done.

    A feed is the table of its name under ``base`` unless ``feeds`` gives a
    streaming DataFrame for it, such as a topic.
    """
    wh = Warehouse(spark, base)
    feed = lambda name: (feeds or {}).get(name) or stream_table(spark, base, name)
    store = dimension_store(f"{work}/dimensions")
    if store.read(spark) is None:
        bootstrap_store(store, wh.snapshots())
    ranges = wh.table("ip_ranges")
    disjoint, bc = iprange.inspect_ranges(ranges)
    tiles = iprange.location_tiles(ranges, disjoint)
    once = not continuous

    def live(session: SparkSession) -> lookups.Dimensions:
        return store_dimensions(session, store)

    def goods_dims(batch: DataFrame, batch_id: int):
        return live(batch.sparkSession), dims_ops.as_records(store_rows(batch.sparkSession, store), "shop_cats")

    review_batch = review_batches(lambda session: dims_ops.as_records(store_rows(session, store), "goods"),
                                  f"{work}/out/comments", f"{work}/rejects/comments")
    detail = live_order_detail_batches(store, f"{work}/out/order_detail",
                                       keyed_detail_table(f"{work}/keyed/order_detail"),
                                       f"{work}/rejects/order_detail")
    orders_sink = orders_batches(f"{work}/out/orders", f"{work}/rejects/orders")
    goods_sink = goods_batches(goods_dims, f"{work}/out/goods", f"{work}/rejects/goods")
    dimension_rejects = f"{work}/rejects/dimensions"

    def change_batch(batch: DataFrame, batch_id: int) -> None:
        # One read of the change feed serves every consumer.  The order-detail
        # step applies the batch's dimension changes to the store first, so the
        # goods step that follows sees them too.
        batch = _persisted(batch)
        detail(batch, batch_id)
        dims = batch.filter(F.col("tableName").isin(dims_ops.DIMENSIONS))
        sinks.append_parquet(change_rejects_by_source(dims, tuple(dims_ops.DIMENSIONS)), dimension_rejects,
                             batch_id)
        orders_sink(batch, batch_id)
        goods_sink(batch, batch_id)
        batch.unpersist()

    return [
        run(feed("change_rows"), change_batch, f"{work}/checkpoints/changes", once,
            "changes"),
        run(feed("cart_messages"),
            cart_batches(live, tiles, bc, f"{work}/tables/cart", f"{work}/rejects/cart", json_out=f"{work}/out/cart"),
            f"{work}/checkpoints/cart", once, "cart"),
        run(feed("review_messages"), review_batch,
            f"{work}/checkpoints/comments", once, "comments"),
        run(feed("access_log"),
            click_log_batches(tiles, f"{work}/tables/click_log", f"{work}/rejects/click_log", bc,
                              f"{work}/out/click_log"),
            f"{work}/checkpoints/click_log", once, "click_log"),
    ]


WAREHOUSE_OUTPUTS = ["orders", "order_detail", "goods", "cart", "comments", "click_log"]


def warehouse_all(spark: SparkSession, base: str) -> DataFrame:
    """The whole warehouse over the available input; one row per output with its row count.

    The counts are computed by Spark over what the jobs wrote.
    """
    work = new_work_dir(spark, "warehouse")
    start_warehouse(spark, base, work, continuous=False)
    summary = None
    for name in WAREHOUSE_OUTPUTS:
        part = spark.read.text(f"{work}/out/{name}").groupBy().count().select(
            F.lit(name).alias("output"), F.col("count").alias("rows"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


# Every stored message of the cart topic, as delivered (DuckDB SQL).
SOURCE_TEXT_STREAM_SQL = "SELECT topic_offset, value FROM cart_messages"

# The tapped cart stream behind its label (DuckDB SQL).
SINK_DEBUG_TAP_SQL = "SELECT 'cart' AS label, topic_offset, value FROM cart_messages"
