"""What the streamed jobs wrote equals independently written SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from emporia.plans import carts, changes, clicks, dimension_jobs, goods, order_detail, orders, rejects, reviews
from emporia.schemas import CHANGE_ROWS, ORDER_FIELDS
from emporia.streaming import published, sinks, timeouts
from tests.helpers import duckdb_rows, spark_rows
from tests.test_against_sql import TABLES

CASES = [
    (published.orders_wide, orders.ORDERS_WIDE_SQL),
    (published.goods_wide, goods.GOODS_WIDE_SQL),
    (published.cart_wide, carts.CART_WIDE_SQL),
    (published.comments_wide, reviews.COMMENTS_WIDE_SQL),
    (published.click_log_wide, clicks.CLICK_LOG_WIDE_SQL),
    (published.order_detail_keyed_table, order_detail.ORDER_DETAIL_KEYED_TABLE_SQL),
    (published.order_lines_keyed_table, order_detail.SINK_KEYED_UPSERT_SQL),
    (published.orders_keyed_table, orders.ORDERS_KEYED_TABLE_SQL),
    (published.dimension_reload, dimension_jobs.DIMENSION_RELOAD_SQL),
    (timeouts.order_timeout, orders.ORDER_TIMEOUT_SQL),
    (published.dimension_bootstrap, dimension_jobs.DIMENSION_BOOTSTRAP_SQL),
    (published.dimension_bootstrap_then_sync, dimension_jobs.DIMENSION_BOOTSTRAP_THEN_SYNC_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_written_output_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert spark_rows(job(spark, folder)) == duckdb_rows(folder, sql, TABLES)


def test_order_detail_messages_equal_the_batch_job(spark, data_root):
    folder = f"{data_root}/odd"
    assert spark_rows(published.order_detail_messages(spark, folder)) == spark_rows(
        order_detail.sink_json_stream(spark, folder))


def test_change_feed_publishes_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    comparable = lambda df: df.withColumn("columns", F.array_sort(F.map_entries("columns")))
    written, batch = published.change_feed(spark, folder), changes.change_feed(spark, folder)
    assert written.columns == batch.columns
    assert spark_rows(comparable(written)) == spark_rows(comparable(batch))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_damaged_entries_are_rejected_beside_the_feed(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rejected = published.change_feed_rejects(spark, folder)
    assert rejected.filter("reason IS NULL OR reason = ''").isEmpty() and not rejected.isEmpty()
    assert spark_rows(rejected.drop("reason")) == duckdb_rows(folder, changes.CHANGE_FEED_REJECTS_SQL, TABLES)


def test_written_rejects_equal_the_batch_rejects(spark, data_root):
    folder = f"{data_root}/odd"
    assert spark_rows(published.bad_records(spark, folder)) == spark_rows(rejects.stream_bad_records(spark, folder))


def test_timeouts_are_announced_once_and_late_payments_count(spark, tmp_path):
    # Made-up orders: 1 is never paid, 2 is paid in time by a row that arrives late, 3 is too young at first.
    hour = 3600 * 1000
    numbers = {name: "0" for name, kind in ORDER_FIELDS if kind != "string"}
    row = lambda offset, time, order, event="insert", paid="0": (
        "mysql-bin.000001", offset, time * hour, "shop", "orders", event, numbers | {"orderId": order, "isPay": paid}, 0)
    told = lambda: sorted(r.orderId for r in sinks.read_appended_json(spark, f"{work}/json", timeouts.MESSAGE).collect())
    work, table = str(tmp_path), timeouts.times_table(f"{tmp_path}/times")
    batches = [[row(1, 0, "1"), row(2, 0, "2"), row(4, 20, "3"), row(5, 30, "4")], [row(3, 5, "2", "update", "1")]]
    for batch in batches:
        table.upsert(timeouts.order_times(spark.createDataFrame(batch, CHANGE_ROWS)))
    timeouts.announce(spark, work)
    assert told() == [1]
    timeouts.announce(spark, work)
    assert told() == [1]
    table.upsert(timeouts.order_times(spark.createDataFrame([row(6, 50, "5")], CHANGE_ROWS)))
    timeouts.announce(spark, work)
    assert told() == [1, 3]
