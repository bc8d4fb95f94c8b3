"""Reports that bring several feeds together: sales, goods, traffic, and what became of carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators import iprange, project
from emporia.operators.cdc import latest_per_key
from emporia.plans import carts, clicks, order_detail, orders, reviews
from emporia.plans.common import Warehouse
from emporia.plans.iptable import click_region_sql, ip_key_sql
from emporia.schemas import POSITION_COLUMNS

WEEK_MS = 7 * 24 * 3600 * 1000


def current_lines(changes: DataFrame) -> DataFrame:
    """Each order line as its latest change left it, without deleted lines."""
    lines = order_detail.latest_per_line(order_detail.order_lines(changes, positions=True))
    return lines.filter("eventType != 'delete'").drop(*POSITION_COLUMNS)


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, pieces and amount of paid orders per day, region and top-level goods category."""
    wh = Warehouse(spark, base)
    changes = wh.table("change_rows")
    states = orders.orders_rows(changes, positions=True).select("orderId", "isPay", "createTime", *POSITION_COLUMNS)
    paid = latest_per_key(states, "orderId").filter("isPay = 1 AND eventType != 'delete'").select(
        "orderId", F.substring("createTime", 1, 10).alias("day"))
    sold = order_detail.enrich_order_lines(current_lines(changes).join(paid, "orderId"), wh.dimensions())
    return sold.groupBy("day", "regionId", "goodsFirstCatId").agg(
        F.min("regionName").alias("regionName"), F.min("goodsFirstCatName").alias("goodsFirstCatName"),
        F.countDistinct("orderId").alias("orderCount"), F.sum("goodsNum").alias("goodsCount"),
        F.sum(F.col("goodsNum") * F.col("goodsPrice")).alias("amount"),
    ).select("day", "regionId", "regionName", "goodsFirstCatId", "goodsFirstCatName", "orderCount", "goodsCount", "amount")


def goods_performance(spark: SparkSession, base: str) -> DataFrame:
    """Page views, carts, pieces ordered, reviews and mean score of every goods item.

    Each feed is counted per goods id before the counts meet, so a goods item
    that everyone looks at costs no more than any other.
    """
    wh = Warehouse(spark, base)
    viewed = clicks.click_rows(wh.table("access_log")).filter("method = 'GET'")
    page = F.regexp_extract("resolution", r"^/goods/(-?[0-9]+)\.html\z", 1)
    counts = {
        "views": viewed.groupBy(page.alias("id")).agg(F.count("*").alias("n")),
        "cartAdds": carts.cart_events(wh.table("cart_messages")).groupBy(F.col("goodsId").alias("id")).agg(
            F.count("*").alias("n")),
        "orderedCount": current_lines(wh.table("change_rows")).groupBy(F.col("goodsId").cast("string").alias("id")).agg(
            F.sum("goodsNum").alias("n")),
    }
    scores = reviews.review_events(wh.table("review_messages")).groupBy(F.col("goodsId").alias("id")).agg(
        F.count("*").alias("reviews"), F.avg("starScore").alias("averageScore"))
    rows = wh.table("goods_snapshot").select("goodsId", "goodsName", F.col("goodsId").cast("string").alias("id"))
    for name, counted in counts.items():
        rows = rows.join(counted.withColumnRenamed("n", name), "id", "left")
    return rows.join(scores, "id", "left").select(
        "goodsId", "goodsName", *[F.coalesce(n, F.lit(0)).alias(n) for n in [*counts, "reviews"]], "averageScore")


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Page views and visitors per hour, province and city, places given by ranges that may overlap."""
    wh = Warehouse(spark, base)
    ranges = wh.table("ip_ranges_layered")
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    rows = clicks.enrich_clicks(clicks.click_rows(wh.table("access_log")), iprange.location_tiles(ranges, disjoint),
                                broadcastable)
    return rows.groupBy(F.substring("timestamp", 1, 13).alias("hour"), "province", "city").agg(
        F.count("*").alias("pageViews"), F.countDistinct("ip").alias("visitors"))


def purchases(changes: DataFrame) -> DataFrame:
    """Who bought which goods when: the first order of each (userId, goodsId, orderedAt), ids as text."""
    def created(projected: DataFrame, *columns: str) -> DataFrame:
        return project.accepted(projected, [*columns, "eventType"]).filter("eventType = 'insert'").select(*columns)

    buyers = created(project.project_orders(changes), "orderId", "userId").distinct()
    lines = created(project.project_order_lines(changes), "orderId", "goodsId", "executeTime")
    return lines.join(buyers, "orderId").groupBy(
        F.col("userId").cast("string").alias("userId"), F.col("goodsId").cast("string").alias("goodsId"),
        F.col("executeTime").alias("orderedAt"),
    ).agg(F.min("orderId").alias("orderId"))


def answer_carts(events: DataFrame, bought: DataFrame, window_ms: int = WEEK_MS) -> DataFrame:
    """Each cart event with the first purchase of its goods by its user within ``window_ms``, if any.

    Time is cut into periods of the window's length and a purchase is offered to
    its own period and the one before.  Within (user, goods, period) one sorted
    pass finds the next purchase, so carts and purchases are never paired up.
    """
    period = lambda time: F.floor(time / F.lit(window_ms)).cast("bigint")
    offers = bought.select(
        "userId", "goodsId", F.col("orderedAt").alias("time"), F.struct("orderedAt", "orderId").alias("purchase"),
        F.explode(F.array(period(F.col("orderedAt")), period(F.col("orderedAt")) - 1)).alias("period"))
    matchable = F.col("userId").isNotNull() & F.col("goodsId").isNotNull()
    asked = events.select("topic_offset", "userId", "goodsId", F.col("addTime").alias("time"),
                          # Carts without a user or goods match nothing; their own offsets spread them.
                          F.when(matchable, period(F.col("addTime"))).otherwise(F.col("topic_offset")).alias("period"))
    both = asked.unionByName(offers, allowMissingColumns=True)
    later = Window.partitionBy("userId", "goodsId", "period").orderBy(
        F.col("time").desc(), F.col("purchase").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    following = both.withColumn("answer", F.last("purchase", ignorenulls=True).over(later)).filter("purchase IS NULL")
    in_time = F.try_subtract(F.col("answer.orderedAt"), F.col("time")) <= window_ms
    return following.select("topic_offset", "userId", "goodsId", F.when(in_time, F.col("answer.orderId")).alias("orderId"),
                            F.when(in_time, F.col("answer.orderedAt")).alias("orderedAt"))


def cart_conversion(spark: SparkSession, base: str, window_ms: int = WEEK_MS) -> DataFrame:
    """For each cart event the order that bought the goods within a week; null when the cart was abandoned."""
    wh = Warehouse(spark, base)
    return answer_carts(carts.cart_events(wh.table("cart_messages")), purchases(wh.table("change_rows")), window_ms)


# Current order lines that were not deleted (DuckDB SQL).
_CURRENT_LINES_SQL = f"SELECT * FROM ({order_detail.LATEST_LINES_SQL}) c WHERE eventType <> 'delete'"

# Paid sales per day, region and top-level goods category (DuckDB SQL).
DAILY_SALES_SQL = f"""
SELECT left(o.createTime, 10) AS day, regionId, min(regionName), goodsFirstCatId, min(goodsFirstCatName),
       count(DISTINCT o.orderId), CAST(sum(goodsNum) AS BIGINT), sum(goodsNum * goodsPrice)
FROM ({order_detail.ORDER_DETAIL_KEYED_TABLE_SQL}) d
JOIN (SELECT ogId FROM ({_CURRENT_LINES_SQL}) l) k USING (ogId)
JOIN ({orders.ORDERS_KEYED_TABLE_SQL}) o ON o.orderId = d.orderId AND o.isPay = 1 AND o.eventType <> 'delete'
GROUP BY left(o.createTime, 10), regionId, goodsFirstCatId
"""

# Views, carts, pieces ordered and reviews of each goods item (DuckDB SQL).
GOODS_PERFORMANCE_SQL = f"""
SELECT g.goodsId, g.goodsName,
       (SELECT count(*) FROM ({clicks.INGEST_ACCESS_LOG_SQL}) c
        WHERE c.method = 'GET' AND c.resolution = '/goods/' || g.goodsId || '.html'),
       (SELECT count(*) FROM ({carts.INGEST_CART_EVENTS_SQL}) c WHERE c.goodsId = CAST(g.goodsId AS VARCHAR)),
       (SELECT CAST(COALESCE(sum(goodsNum), 0) AS BIGINT) FROM ({_CURRENT_LINES_SQL}) l WHERE l.goodsId = g.goodsId),
       (SELECT count(*) FROM ({reviews.INGEST_COMMENT_EVENTS_SQL}) r WHERE r.goodsId = CAST(g.goodsId AS VARCHAR)),
       (SELECT avg(starScore) FROM ({reviews.INGEST_COMMENT_EVENTS_SQL}) r WHERE r.goodsId = CAST(g.goodsId AS VARCHAR))
FROM goods_snapshot g
"""

_PROVINCE, _CITY = click_region_sql("country")
# Page views and visitors per hour and place; of overlapping ranges the one that begins last counts (DuckDB SQL).
HOURLY_TRAFFIC_SQL = f"""
WITH c AS (SELECT topic_offset, connectionClientHost AS ip, {ip_key_sql('connectionClientHost')} AS key
           FROM ({clicks.INGEST_ACCESS_LOG_SQL}) x),
p AS (SELECT c.topic_offset, arg_max(r.country, r.beginIp) AS country
      FROM c JOIN ip_ranges_layered r ON c.key BETWEEN r.beginIp AND r.endIp GROUP BY c.topic_offset),
l AS (SELECT c.*, COALESCE(p.country, '未知国家') AS country, left(t."timestamp", 13) AS hour
      FROM c JOIN ({clicks.NORMALIZE_LOG_TIME_SQL}) t USING (topic_offset) LEFT JOIN p USING (topic_offset))
SELECT hour, {_PROVINCE} AS province, {_CITY} AS city, count(*), count(DISTINCT ip) FROM l GROUP BY ALL
"""

# Each cart with the first purchase of the same goods by the same user within a week (DuckDB SQL).
CART_CONVERSION_SQL = f"""
WITH o AS (SELECT DISTINCT orderId, userId FROM ({orders.ORDERS_WIDE_POSITIONS_SQL}) x WHERE eventType = 'insert'),
l AS (SELECT x.orderId, x.goodsId, c.executeTime
      FROM ({order_detail.ORDER_LINES_WITH_POSITION_SQL}) x
      JOIN (SELECT DISTINCT logfileName, logfileOffset, rowIndex, executeTime FROM change_rows) c
        USING (logfileName, logfileOffset, rowIndex)
      WHERE eventType = 'insert'),
b AS (SELECT CAST(userId AS VARCHAR) AS userId, CAST(goodsId AS VARCHAR) AS goodsId, executeTime, orderId FROM l JOIN o USING (orderId))
SELECT c.topic_offset, c.userId, c.goodsId, arg_min(b.orderId, (b.executeTime, b.orderId)), min(b.executeTime)
FROM ({carts.INGEST_CART_EVENTS_SQL}) c
LEFT JOIN b ON b.userId = c.userId AND b.goodsId = c.goodsId AND b.executeTime BETWEEN c.addTime AND c.addTime + {WEEK_MS}
GROUP BY c.topic_offset, c.userId, c.goodsId
"""
