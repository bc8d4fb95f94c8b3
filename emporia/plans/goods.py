"""The goods stream, and the lookups that feed the goods chain.

A goods change is enriched with shop name, category path, two shop
categories, city and region.  Its keys are the change image's text, so each
matches only the id whose decimal text is identical ('0100' misses 100).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import lookups, project
from emporia.plans.common import Warehouse
from emporia.schemas import GOODS_WIDE_COLUMNS

GOODS_IMAGE_COLUMNS = [n for n, _ in project.GOODS_IMAGE_FIELDS]


def goods_rows(changes: DataFrame) -> DataFrame:
    """Goods changes with a readable id, as their 38 image fields."""
    return project.accepted(project.project_goods(changes), GOODS_IMAGE_COLUMNS)


def enrich_goods(goods: DataFrame, dims: lookups.Dimensions, shop_cats: DataFrame) -> DataFrame:
    """The 50 wide goods columns of each goods change."""
    step = goods.withColumnRenamed("shopId", "rawShopId")
    step = dims.lookup_shop_profile(step, F.col("rawShopId"), by_text=True)
    step = dims.lookup_category_path(step, F.col("goodsCatId"), by_text=True)
    step = lookups.lookup_shop_category(step.withColumnRenamed("shopCatId1", "rawCat1")
                                        .withColumnRenamed("shopCatId2", "rawCat2"),
                                        shop_cats, F.col("rawCat1"), 1, dims.broadcast_rows)
    step = lookups.lookup_shop_category(step, shop_cats, F.col("rawCat2"), 2, dims.broadcast_rows)
    renamed = {
        "shopId": F.col("rawShopId"),
        "goodsThirdCatId": F.col("l3Id").try_cast("int"), "goodsThirdCatName": F.col("l3Name"),
        "goodsSecondCatId": F.col("l2Id").try_cast("int"), "goodsSecondCatName": F.col("l2Name"),
        "goodsFirstCatId": F.col("l1Id").try_cast("int"), "goodsFirstCatName": F.col("l1Name"),
        "cityId": F.col("cityId").try_cast("int"), "regionId": F.col("regionId").try_cast("int"),
    }
    return step.select(*[renamed.get(c, F.col(c)).alias(c) for c in GOODS_WIDE_COLUMNS])


def goods_wide(spark: SparkSession, base: str) -> DataFrame:
    """Each goods change with shop, category path, shop categories, city and region."""
    wh = Warehouse(spark, base)
    return enrich_goods(goods_rows(wh.table("change_rows")), wh.dimensions(), wh.table("shop_cat_snapshot"))


def lookup_shop_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each goods change's two shop categories, looked up by exact text."""
    wh = Warehouse(spark, base)
    goods = goods_rows(wh.table("change_rows")).select("goodsId", "shopCatId1", "shopCatId2")
    shop_cats = wh.table("shop_cat_snapshot")
    step = goods.withColumnRenamed("shopCatId1", "rawCat1").withColumnRenamed("shopCatId2", "rawCat2")
    step = lookups.lookup_shop_category(step, shop_cats, F.col("rawCat1"), 1, wh.broadcast_rows)
    step = lookups.lookup_shop_category(step, shop_cats, F.col("rawCat2"), 2, wh.broadcast_rows)
    return step.select("goodsId", "shopCatId1", "shopCatName1", "shopCatId2", "shopCatName2")


def lookup_shop(spark: SparkSession, base: str) -> DataFrame:
    """Each goods row with its shop's area, name and company."""
    wh = Warehouse(spark, base)
    d = lookups.SHOP_DEFAULT
    goods = wh.table("goods_snapshot").select("goodsId", "shopId")
    return lookups.attach_by_size(
        goods, wh.table("shop_snapshot").withColumnRenamed("shopId", "dimShopId"), F.col("shopId"), "dimShopId",
        {"dimShopId": "dimShopId", "areaId": "areaId", "shopName": "shopName", "shopCompany": "shopCompany"},
        {"dimShopId": d["shopId"], "areaId": d["areaId"], "shopName": d["shopName"],
         "shopCompany": d["shopCompany"]},
        wh.broadcast_rows,
    )


def lookup_category_path(spark: SparkSession, base: str) -> DataFrame:
    """Each goods row's category levels three, two and one."""
    wh = Warehouse(spark, base)
    goods = wh.table("goods_snapshot").select("goodsId", "goodsCatId")
    step = wh.dimensions().lookup_category_path(goods, F.col("goodsCatId").cast("bigint"))
    return step.select(
        "goodsId",
        F.col("l3Id").try_cast("int").alias("goodsThirdCatId"), F.col("l3Name").alias("goodsThirdCatName"),
        F.col("l2Id").try_cast("int").alias("goodsSecondCatId"), F.col("l2Name").alias("goodsSecondCatName"),
        F.col("l1Id").try_cast("int").alias("goodsFirstCatId"), F.col("l1Name").alias("goodsFirstCatName"),
    )


def lookup_org_path(spark: SparkSession, base: str) -> DataFrame:
    """Each shop's city (its area) and region (the city's parent)."""
    wh = Warehouse(spark, base)
    org = lookups.broadcast_if_small(wh.table("org_snapshot").select("orgId", "parentId", "orgName"),
                                     wh.broadcast_rows)
    shops = wh.table("shop_snapshot").select("shopId", "areaId")
    step = lookups.org_path(shops, org, F.col("areaId"))
    return step.select(
        "shopId", "areaId", F.col("cityId").try_cast("int").alias("cityId"), "cityName",
        F.col("regionId").try_cast("int").alias("regionId"), "regionName",
    )


# Each shop's city and region, misses giving the default record (DuckDB SQL).
LOOKUP_ORG_PATH_SQL = """
WITH c AS (
  SELECT s.shopId, s.areaId,
         CASE WHEN o.orgId IS NULL THEN 0 ELSE o.orgId END AS cityId,
         CASE WHEN o.orgId IS NULL THEN '' ELSE o.orgName END AS cityName,
         CASE WHEN o.orgId IS NULL THEN 0 ELSE o.parentId END AS cityParent
  FROM shop_snapshot s LEFT JOIN org_snapshot o ON o.orgId = s.areaId)
SELECT c.shopId, c.areaId, CAST(c.cityId AS INTEGER) AS cityId, c.cityName,
       CAST(CASE WHEN o.orgId IS NULL THEN 0 ELSE o.orgId END AS INTEGER) AS regionId,
       CASE WHEN o.orgId IS NULL THEN '' ELSE o.orgName END AS regionName
FROM c LEFT JOIN org_snapshot o ON o.orgId = c.cityParent
"""

# Each goods row's shop, the default record on a miss (DuckDB SQL).
LOOKUP_SHOP_SQL = """
SELECT g.goodsId, g.shopId,
       CASE WHEN s.shopId IS NULL THEN 0 ELSE s.shopId END AS dimShopId,
       CASE WHEN s.shopId IS NULL THEN 0 ELSE s.areaId END AS areaId,
       CASE WHEN s.shopId IS NULL THEN '' ELSE s.shopName END AS shopName,
       CASE WHEN s.shopId IS NULL THEN '' ELSE s.shopCompany END AS shopCompany
FROM goods_snapshot g LEFT JOIN shop_snapshot s ON s.shopId = g.shopId
"""

# Each goods row's category levels three, two and one (DuckDB SQL).
LOOKUP_CATEGORY_PATH_SQL = """
WITH c3 AS (
  SELECT g.goodsId, CASE WHEN c.catId IS NULL THEN 0 ELSE c.catId END AS id3,
         CASE WHEN c.catId IS NULL THEN '' ELSE c.catName END AS name3,
         CASE WHEN c.catId IS NULL THEN 0 ELSE c.parentId END AS p3
  FROM goods_snapshot g LEFT JOIN goods_cat_snapshot c ON c.catId = g.goodsCatId),
c2 AS (
  SELECT c3.*, CASE WHEN c.catId IS NULL THEN 0 ELSE c.catId END AS id2,
         CASE WHEN c.catId IS NULL THEN '' ELSE c.catName END AS name2,
         CASE WHEN c.catId IS NULL THEN 0 ELSE c.parentId END AS p2
  FROM c3 LEFT JOIN goods_cat_snapshot c ON c.catId = c3.p3)
SELECT goodsId, CAST(id3 AS INTEGER) AS goodsThirdCatId, name3 AS goodsThirdCatName,
       CAST(id2 AS INTEGER) AS goodsSecondCatId, name2 AS goodsSecondCatName,
       CAST(CASE WHEN c.catId IS NULL THEN 0 ELSE c.catId END AS INTEGER) AS goodsFirstCatId,
       CASE WHEN c.catId IS NULL THEN '' ELSE c.catName END AS goodsFirstCatName
FROM c2 LEFT JOIN goods_cat_snapshot c ON c.catId = c2.p2
"""


def _goods_wide_sql() -> str:
    from emporia.plans.changes import PROJECT_GOODS_SQL

    names = {
        "goodsThirdCatId": "CAST(c3Id AS INTEGER)", "goodsThirdCatName": "c3Name",
        "goodsSecondCatId": "CAST(c2Id AS INTEGER)", "goodsSecondCatName": "c2Name",
        "goodsFirstCatId": "CAST(c1Id AS INTEGER)", "goodsFirstCatName": "c1Name",
        "shopName": "sShopName", "shopCatId1": "k1Id", "shopCatName1": "k1Name",
        "shopCatId2": "k2Id", "shopCatName2": "k2Name",
        "cityId": "CAST(cityId AS INTEGER)", "cityName": "cityName",
        "regionId": "CAST(regionId AS INTEGER)", "regionName": "regionName",
    }
    select = ", ".join(f"{names[c]} AS {c}" if c in names else f"g.{c}" for c in GOODS_WIDE_COLUMNS)
    return f"""
WITH g0 AS ({PROJECT_GOODS_SQL}),
s AS (SELECT g0.*, CASE WHEN d.shopId IS NULL THEN '' ELSE d.shopName END AS sShopName,
             CASE WHEN d.shopId IS NULL THEN 0 ELSE d.areaId END AS sAreaId
      FROM g0 LEFT JOIN shop_snapshot d ON CAST(d.shopId AS VARCHAR) = g0.shopId),
c3 AS (SELECT s.*, CASE WHEN d.catId IS NULL THEN 0 ELSE d.catId END AS c3Id,
              CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS c3Name,
              CASE WHEN d.catId IS NULL THEN 0 ELSE d.parentId END AS c3Parent
       FROM s LEFT JOIN goods_cat_snapshot d ON CAST(d.catId AS VARCHAR) = s.goodsCatId),
c2 AS (SELECT c3.*, CASE WHEN d.catId IS NULL THEN 0 ELSE d.catId END AS c2Id,
              CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS c2Name,
              CASE WHEN d.catId IS NULL THEN 0 ELSE d.parentId END AS c2Parent
       FROM c3 LEFT JOIN goods_cat_snapshot d ON d.catId = c3.c3Parent),
c1 AS (SELECT c2.*, CASE WHEN d.catId IS NULL THEN 0 ELSE d.catId END AS c1Id,
              CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS c1Name
       FROM c2 LEFT JOIN goods_cat_snapshot d ON d.catId = c2.c2Parent),
k1 AS (SELECT c1.*, CASE WHEN d.catId IS NULL THEN '0' ELSE CAST(d.catId AS VARCHAR) END AS k1Id,
              CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS k1Name
       FROM c1 LEFT JOIN shop_cat_snapshot d ON CAST(d.catId AS VARCHAR) = c1.shopCatId1),
k2 AS (SELECT k1.*, CASE WHEN d.catId IS NULL THEN '0' ELSE CAST(d.catId AS VARCHAR) END AS k2Id,
              CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS k2Name
       FROM k1 LEFT JOIN shop_cat_snapshot d ON CAST(d.catId AS VARCHAR) = k1.shopCatId2),
o1 AS (SELECT k2.*, CASE WHEN d.orgId IS NULL THEN 0 ELSE d.orgId END AS cityId,
              CASE WHEN d.orgId IS NULL THEN '' ELSE d.orgName END AS cityName,
              CASE WHEN d.orgId IS NULL THEN 0 ELSE d.parentId END AS cityParent
       FROM k2 LEFT JOIN org_snapshot d ON d.orgId = k2.sAreaId),
g AS (SELECT o1.*, CASE WHEN d.orgId IS NULL THEN 0 ELSE d.orgId END AS regionId,
             CASE WHEN d.orgId IS NULL THEN '' ELSE d.orgName END AS regionName
      FROM o1 LEFT JOIN org_snapshot d ON d.orgId = o1.cityParent)
SELECT {select} FROM g
"""


# Each goods change with shop, category path, shop categories, city and region (DuckDB SQL).
GOODS_WIDE_SQL = _goods_wide_sql()

# Each goods change's two shop categories by exact text key (DuckDB SQL).
LOOKUP_SHOP_CATEGORIES_SQL = f"""
SELECT goodsId, shopCatId1, shopCatName1, shopCatId2, shopCatName2 FROM ({GOODS_WIDE_SQL}) w
"""
