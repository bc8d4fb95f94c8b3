"""The cart stream: cart events with goods, categories, shop location and client location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.ip import ip_key
from emporia.functions.places import cart_region
from emporia.functions.times import epoch_text
from emporia.operators import ingest, iprange, lookups
from emporia.plans.common import Warehouse
from emporia.schemas import CART_WIDE_COLUMNS


def cart_events(messages: DataFrame) -> DataFrame:
    """Accepted cart messages as six typed columns and their offset."""
    return ingest.accepted(ingest.ingest_cart_events(messages), ingest.CART_COLUMNS)


def _tiles(wh: Warehouse) -> tuple[DataFrame, bool]:
    ranges = wh.table("ip_ranges")
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    return iprange.location_tiles(ranges, disjoint), broadcastable


def enrich_carts(carts: DataFrame, dims: lookups.Dimensions, tiles: DataFrame, broadcast_tiles: bool = True,
                 tz: str = "UTC") -> DataFrame:
    """The 19 wide cart columns; ids are text, '0' on a miss."""
    step = dims.lookup_goods_profile(carts, F.col("goodsId"), by_text=True)
    step = iprange.lookup_ip_location(step, F.col("ip"), tiles, country="_country", area="_area",
                                      broadcast=broadcast_tiles)
    province, city = cart_region(F.col("_country"))
    return step.select(
        "goodsId", "userId", "count", "guid", epoch_text("addTime", tz).alias("addTime"), "ip",
        F.col("pShopPrice").alias("goodsPrice"), F.col("pGoodsName").alias("goodsName"),
        F.col("l3Name").alias("goodsCat3"), F.col("l2Name").alias("goodsCat2"),
        F.col("l1Name").alias("goodsCat1"),
        F.col("pShopId").cast("string").alias("shopId"), "shopName",
        F.col("regionId").cast("string").alias("shopProvinceId"), F.col("regionName").alias("shopProvinceName"),
        F.col("cityId").cast("string").alias("shopCityId"), F.col("cityName").alias("shopCityName"),
        province.alias("clientProvince"), city.alias("clientCity"),
    ).select(*CART_WIDE_COLUMNS)


def cart_wide(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Each accepted cart with goods, categories, shop location and client location."""
    wh = Warehouse(spark, base)
    tiles, broadcast_tiles = _tiles(wh)
    return enrich_carts(cart_events(wh.table("cart_messages")), wh.dimensions(), tiles, broadcast_tiles, tz)


def ingest_cart_events(spark: SparkSession, base: str) -> DataFrame:
    """Cart JSON messages as typed columns; unreadable ones are left to the rejects."""
    return cart_events(Warehouse(spark, base).table("cart_messages"))


def cart_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Cart messages that are not one JSON object or lack a readable time or count."""
    return ingest.rejected(ingest.ingest_cart_events(Warehouse(spark, base).table("cart_messages")))


def normalize_epoch_time(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Each cart's epoch time shown as wall-clock text in ``tz``."""
    carts = cart_events(Warehouse(spark, base).table("cart_messages"))
    return carts.select("topic_offset", "addTime", epoch_text("addTime", tz).alias("addTimeText"))


def derive_ip_key(spark: SparkSession, base: str) -> DataFrame:
    """Each cart address with its unsigned 32-bit key (null when invalid)."""
    carts = cart_events(Warehouse(spark, base).table("cart_messages"))
    return carts.select("topic_offset", "ip", ip_key("ip").alias("ipKey"))


def lookup_ip_location(spark: SparkSession, base: str) -> DataFrame:
    """Each cart address with the place and label of the range holding it."""
    wh = Warehouse(spark, base)
    carts = cart_events(wh.table("cart_messages")).select("topic_offset", "ip")
    tiles, broadcast_tiles = _tiles(wh)
    return iprange.lookup_ip_location(carts, F.col("ip"), tiles, broadcast=broadcast_tiles)


def _json_text(field: str) -> str:
    return f"json_extract_string(value, '$.{field}')"


def _json_integer(field: str, dtype: str) -> str:
    text = _json_text(field)
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {dtype}) END"


# Cart messages that are one JSON object with a readable time and count, if any (DuckDB SQL).
INGEST_CART_EVENTS_SQL = f"""
SELECT topic_offset, goodsId, userId, count, guid, addTime, ip FROM (
  SELECT topic_offset, {_json_text('goodsId')} AS goodsId, {_json_text('userId')} AS userId,
         {_json_integer('count', 'INTEGER')} AS count, {_json_text('count')} AS countText,
         {_json_text('guid')} AS guid, {_json_integer('addTime', 'BIGINT')} AS addTime, {_json_text('ip')} AS ip
  FROM cart_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT') c
WHERE addTime IS NOT NULL AND (countText IS NULL OR count IS NOT NULL)
"""


def _cart_sql() -> str:
    from emporia.plans.iptable import cart_region_sql, ip_key_sql, ip_location_sql

    keyed = f"SELECT *, {ip_key_sql('ip')} AS ipKey FROM ({INGEST_CART_EVENTS_SQL}) i"
    located = ip_location_sql(keyed, "ipKey", "topic_offset")
    province, city = cart_region_sql("country")
    return f"""
WITH c AS ({located}),
g AS (SELECT c.*, CASE WHEN d.goodsId IS NULL THEN 0.0 ELSE d.shopPrice END AS gPrice,
             CASE WHEN d.goodsId IS NULL THEN '' ELSE d.goodsName END AS gName,
             CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.shopId END AS gShop,
             CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.goodsCatId END AS gCat
      FROM c LEFT JOIN goods_snapshot d ON CAST(d.goodsId AS VARCHAR) = c.goodsId),
c3 AS (SELECT g.*, CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS n3,
              CASE WHEN d.catId IS NULL THEN 0 ELSE d.parentId END AS p3
       FROM g LEFT JOIN goods_cat_snapshot d ON d.catId = g.gCat),
c2 AS (SELECT c3.*, CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS n2,
              CASE WHEN d.catId IS NULL THEN 0 ELSE d.parentId END AS p2
       FROM c3 LEFT JOIN goods_cat_snapshot d ON d.catId = c3.p3),
c1 AS (SELECT c2.*, CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS n1
       FROM c2 LEFT JOIN goods_cat_snapshot d ON d.catId = c2.p2),
s AS (SELECT c1.*, CASE WHEN d.shopId IS NULL THEN 0 ELSE d.shopId END AS sId,
             CASE WHEN d.shopId IS NULL THEN '' ELSE d.shopName END AS sName,
             CASE WHEN d.shopId IS NULL THEN 0 ELSE d.areaId END AS sArea
      FROM c1 LEFT JOIN shop_snapshot d ON d.shopId = c1.gShop),
o1 AS (SELECT s.*, CASE WHEN d.orgId IS NULL THEN 0 ELSE d.orgId END AS cityId,
              CASE WHEN d.orgId IS NULL THEN '' ELSE d.orgName END AS cityName,
              CASE WHEN d.orgId IS NULL THEN 0 ELSE d.parentId END AS cityParent
       FROM s LEFT JOIN org_snapshot d ON d.orgId = s.sArea),
o2 AS (SELECT o1.*, CASE WHEN d.orgId IS NULL THEN 0 ELSE d.orgId END AS provId,
              CASE WHEN d.orgId IS NULL THEN '' ELSE d.orgName END AS provName
       FROM o1 LEFT JOIN org_snapshot d ON d.orgId = o1.cityParent)
SELECT goodsId, userId, count, guid, strftime(make_timestamp(addTime * 1000), '%Y-%m-%d %H:%M:%S') AS addTime,
       ip, gPrice AS goodsPrice, gName AS goodsName, n3 AS goodsCat3, n2 AS goodsCat2, n1 AS goodsCat1,
       CAST(sId AS VARCHAR) AS shopId, sName AS shopName, CAST(provId AS VARCHAR) AS shopProvinceId,
       provName AS shopProvinceName, CAST(cityId AS VARCHAR) AS shopCityId, cityName AS shopCityName,
       {province} AS clientProvince, {city} AS clientCity
FROM o2
"""


# Each accepted cart with goods, categories, shop location and client location (DuckDB SQL).
CART_WIDE_SQL = _cart_sql()

# Epoch times of accepted carts as UTC text (DuckDB SQL).
NORMALIZE_EPOCH_TIME_SQL = f"""
SELECT topic_offset, addTime, strftime(make_timestamp(addTime * 1000), '%Y-%m-%d %H:%M:%S') AS addTimeText
FROM ({INGEST_CART_EVENTS_SQL}) i
"""


def _derive_ip_key_sql() -> str:
    from emporia.plans.iptable import ip_key_sql
    return f"SELECT topic_offset, ip, {ip_key_sql('ip')} AS ipKey FROM ({INGEST_CART_EVENTS_SQL}) i"


def _lookup_ip_location_sql() -> str:
    from emporia.plans.iptable import ip_key_sql, ip_location_sql
    keyed = f"SELECT topic_offset, ip, {ip_key_sql('ip')} AS ipKey FROM ({INGEST_CART_EVENTS_SQL}) i"
    return f"SELECT topic_offset, ip, country, area FROM ({ip_location_sql(keyed, 'ipKey', 'topic_offset')}) l"


# The IP key of each accepted cart's address (DuckDB SQL).
DERIVE_IP_KEY_SQL = _derive_ip_key_sql()

# The location range of each accepted cart's address (DuckDB SQL).
LOOKUP_IP_LOCATION_SQL = _lookup_ip_location_sql()
