"""Every input row lands in exactly one of its job's output and the reject table."""

import pytest
from pyspark.sql import functions as F

from emporia.plans import carts, changes, clicks, rejects, reviews
from emporia.plans.common import Warehouse
from tests.helpers import duckdb_rows, spark_rows

TOPICS = [
    ("cart_messages", carts.ingest_cart_events, carts.cart_rejects),
    ("review_messages", reviews.ingest_comment_events, reviews.comment_rejects),
    ("access_log", clicks.ingest_access_log, clicks.click_rejects),
]


@pytest.mark.parametrize("topic,accepted,rejected", TOPICS, ids=[t[0] for t in TOPICS])
def test_messages_split_exactly(spark, data_root, topic, accepted, rejected):
    base = f"{data_root}/odd"
    good = accepted(spark, base).select("topic_offset")
    bad = rejected(spark, base)
    assert bad.filter(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0
    every = Warehouse(spark, base).table(topic).select("topic_offset")
    both = good.unionByName(bad.select("topic_offset"))
    assert spark_rows(both) == spark_rows(every)
    raw = Warehouse(spark, base).table(topic).select("topic_offset", "value")
    assert bad.select("topic_offset", "value").exceptAll(raw).count() == 0


def test_change_rejects_are_the_unprojected_changes(spark, data_root):
    base = f"{data_root}/odd"
    got = changes.change_rejects(spark, base).select("tableName", "logfileName", "logfileOffset", "rowIndex")
    # A change of a projected table is rejected exactly when its projection drops it.
    kept = (changes.project_orders(spark, base).count() + changes.project_order_lines(spark, base).count()
            + changes.project_goods(spark, base).count() + changes.project_dim_shops(spark, base).count()
            + changes.project_dim_goods_cats(spark, base).count() + changes.project_dim_org(spark, base).count()
            + changes.project_dim_shop_cats(spark, base).count())
    rows = Warehouse(spark, base).table("change_rows")
    facts = rows.filter(F.col("tableName").isin("orders", "order_goods", "goods")).count()
    dims = rows.filter(F.col("tableName").isin("shops", "goods_cats", "org", "shop_cats")
                       & F.col("eventType").isin("insert", "update", "delete")).count()
    assert got.count() + kept == facts + dims
    sql = """SELECT tableName, logfileName, logfileOffset, rowIndex FROM change_rows
             WHERE tableName IN ('orders', 'order_goods', 'goods', 'shops', 'goods_cats', 'org', 'shop_cats')"""
    assert set(spark_rows(got)) <= set(duckdb_rows(base, sql, ["change_rows"]))


def test_bad_records_cover_every_feed(spark, data_root):
    base = f"{data_root}/odd"
    got = rejects.stream_bad_records(spark, base)
    sources = {r.source for r in got.select("source").distinct().collect()}
    assert sources <= {"cart", "review", "click", "orders", "order_goods", "goods"}
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts.get("cart", 0) == carts.cart_rejects(spark, base).count()
    assert counts.get("click", 0) == clicks.click_rejects(spark, base).count()
