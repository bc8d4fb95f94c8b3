"""The flagship order-detail stream and its keyed table.

Each order-line change is enriched with its goods' shop, three category
levels, city and region.  The goods -> shop -> org and category chains are
resolved once per goods row (see :mod:`emporia.operators.lookups`), so each
order line is joined exactly once.  Name and price come from the order line;
``shopId`` comes from the shop row, so it is 0 when the shop is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import dimensions as dims_ops
from emporia.operators import lookups, project
from emporia.operators.cdc import latest_per_key
from emporia.plans.common import Warehouse
from emporia.schemas import ORDER_DETAIL_COLUMNS, POSITION_COLUMNS

LINE_COLUMNS = project.ORDER_LINE_COLUMNS


def order_lines(changes: DataFrame, positions: bool = False) -> DataFrame:
    """Accepted order lines of a change feed, optionally with event type and position."""
    columns = LINE_COLUMNS + (POSITION_COLUMNS if positions else [])
    return project.accepted(project.project_order_lines(changes), columns)


def enrich_order_lines(lines: DataFrame, dims: lookups.Dimensions) -> DataFrame:
    """The 20 order-detail columns of each line; extra input columns are kept after them."""
    extra = [c for c in lines.columns if c not in LINE_COLUMNS]
    joined = dims.lookup_goods_profile(lines, F.col("goodsId"))
    return joined.select(
        *LINE_COLUMNS,
        F.col("pShopId").cast("bigint").alias("shopId"),
        F.col("l3Id").try_cast("int").alias("goodsThirdCatId"), F.col("l3Name").alias("goodsThirdCatName"),
        F.col("l2Id").try_cast("int").alias("goodsSecondCatId"), F.col("l2Name").alias("goodsSecondCatName"),
        F.col("l1Id").try_cast("int").alias("goodsFirstCatId"), F.col("l1Name").alias("goodsFirstCatName"),
        F.col("areaId").try_cast("int").alias("areaId"), "shopName", "shopCompany",
        F.col("cityId").try_cast("int").alias("cityId"), "cityName",
        F.col("regionId").try_cast("int").alias("regionId"), "regionName",
        *extra,
    )


def latest_per_line(lines: DataFrame) -> DataFrame:
    """Per ogId, the line with the greatest log position, whatever its event type."""
    return latest_per_key(lines, "ogId")


def order_detail_wide(spark: SparkSession, base: str) -> DataFrame:
    """Each readable order-line change enriched with shop, categories, city and region."""
    wh = Warehouse(spark, base)
    return enrich_order_lines(order_lines(wh.table("change_rows")), wh.dimensions())


def order_detail_wide_positions(spark: SparkSession, base: str) -> DataFrame:
    """The order-detail rows with each change's event type and log position."""
    wh = Warehouse(spark, base)
    return enrich_order_lines(order_lines(wh.table("change_rows"), positions=True), wh.dimensions())


def order_detail_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """The enriched row of the latest change per order line (reduced before the lookups)."""
    wh = Warehouse(spark, base)
    latest = latest_per_line(order_lines(wh.table("change_rows"), positions=True))
    return enrich_order_lines(latest, wh.dimensions()).select(*ORDER_DETAIL_COLUMNS)


def sink_keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table's rows before enrichment: latest line per ogId with its position."""
    wh = Warehouse(spark, base)
    return latest_per_line(order_lines(wh.table("change_rows"), positions=True)).select(
        *LINE_COLUMNS, *POSITION_COLUMNS
    )


def wide_column_cells(rows: DataFrame, key: str = "ogId", family: str = "detail") -> DataFrame:
    """One (rowkey, family, qualifier, value) cell per non-null column of each row."""
    as_text = rows.select(F.col(key).alias("rowkey"), *[F.col(c).cast("string").alias(c) for c in rows.columns])
    cells = as_text.unpivot("rowkey", rows.columns, "qualifier", "value")
    return cells.filter(F.col("value").isNotNull()).select(
        "rowkey", F.lit(family).alias("family"), "qualifier", "value"
    )


def sink_wide_column_cells(spark: SparkSession, base: str) -> DataFrame:
    """The keyed order-detail rows laid out as (rowkey, family, qualifier, value) cells."""
    return wide_column_cells(order_detail_keyed_table(spark, base))


def json_messages(rows: DataFrame) -> DataFrame:
    """Each row as one JSON object; null columns are omitted."""
    return rows.select(F.to_json(F.struct(*rows.columns)).alias("value"))


def sink_json_stream(spark: SparkSession, base: str) -> DataFrame:
    """The order-detail rows as JSON messages without null members."""
    return json_messages(order_detail_wide(spark, base))


def current_dimensions(wh: Warehouse) -> lookups.Dimensions:
    """Lookups against the final dimension state: snapshots, then every dimension change."""
    store = dims_ops.bootstrap_then_sync(wh.snapshots(), wh.table("change_rows"))
    return lookups.Dimensions(
        wh.spark,
        dims_ops.as_records(store, "goods"), dims_ops.as_records(store, "shops"),
        dims_ops.as_records(store, "goods_cats"), dims_ops.as_records(store, "org"),
        wh.broadcast_rows,
    )


def order_detail_wide_current_dims(spark: SparkSession, base: str) -> DataFrame:
    """Order lines enriched against the final dimension state (backfill)."""
    wh = Warehouse(spark, base)
    return enrich_order_lines(order_lines(wh.table("change_rows")), current_dimensions(wh))


def lookup_goods(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its goods record, the default record on a miss."""
    wh = Warehouse(spark, base)
    d = lookups.GOODS_DEFAULT
    fields = {"dimGoodsId": "goodsId", "dimGoodsName": "goodsName", "dimShopId": "shopId",
              "dimGoodsCatId": "goodsCatId", "dimShopPrice": "shopPrice"}
    defaults = {"dimGoodsId": d["goodsId"], "dimGoodsName": d["goodsName"], "dimShopId": d["shopId"],
                "dimGoodsCatId": d["goodsCatId"], "dimShopPrice": d["shopPrice"]}
    lines = order_lines(wh.table("change_rows")).select("ogId", "goodsId")
    return lookups.attach_by_size(lines, wh.table("goods_snapshot"), F.col("goodsId"), "goodsId", fields, defaults,
                                  wh.broadcast_rows)


def _number(key: str, dtype: str) -> str:
    """SQL reading ``columns[key]`` as a number by the strict text rule."""
    pattern = "[+-]?[0-9]+" if dtype in ("BIGINT", "INTEGER") else "[+-]?[0-9]+([.][0-9]+)?"
    text = f"trim(columns['{key}'], ' ')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {dtype}) END"


# Order lines of the change feed, read by the strict number rule (DuckDB SQL).
ORDER_LINES_SQL = f"""
SELECT {_number('ogId', 'BIGINT')} AS ogId, {_number('orderId', 'BIGINT')} AS orderId,
       {_number('goodsId', 'BIGINT')} AS goodsId, {_number('goodsNum', 'BIGINT')} AS goodsNum,
       {_number('goodsPrice', 'DOUBLE')} AS goodsPrice, columns['goodsName'] AS goodsName
FROM change_rows WHERE tableName = 'order_goods'
"""

PROJECT_ORDER_LINES_SQL = f"""
SELECT * FROM ({ORDER_LINES_SQL}) l
WHERE ogId IS NOT NULL AND orderId IS NOT NULL AND goodsId IS NOT NULL AND goodsNum IS NOT NULL
  AND goodsPrice IS NOT NULL
"""

# The flagship as seven chained left joins, each miss giving the default record
# (ids 0, text '') whose ids key the next lookup (DuckDB SQL).
_SNAPSHOT_TABLES = {"goods": "goods_snapshot", "shops": "shop_snapshot", "cats": "goods_cat_snapshot",
                    "org": "org_snapshot"}


def _enriched_sql(lines: str, extra: str = "", tables: dict[str, str] | None = None) -> str:
    t = tables or _SNAPSHOT_TABLES
    return f"""
WITH l AS ({lines}),
g AS (
  SELECT l.*, CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.shopId END AS gShopId,
         CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.goodsCatId END AS gCatId
  FROM l LEFT JOIN {t['goods']} d ON d.goodsId = l.goodsId),
s AS (
  SELECT g.*, CASE WHEN d.shopId IS NULL THEN 0 ELSE d.shopId END AS sShopId,
         CASE WHEN d.shopId IS NULL THEN 0 ELSE d.areaId END AS sAreaId,
         CASE WHEN d.shopId IS NULL THEN '' ELSE d.shopName END AS sShopName,
         CASE WHEN d.shopId IS NULL THEN '' ELSE d.shopCompany END AS sShopCompany
  FROM g LEFT JOIN {t['shops']} d ON d.shopId = g.gShopId),
c3 AS (
  SELECT s.*, CASE WHEN d.catId IS NULL THEN 0 ELSE d.catId END AS c3Id,
         CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS c3Name,
         CASE WHEN d.catId IS NULL THEN 0 ELSE d.parentId END AS c3Parent
  FROM s LEFT JOIN {t['cats']} d ON d.catId = s.gCatId),
c2 AS (
  SELECT c3.*, CASE WHEN d.catId IS NULL THEN 0 ELSE d.catId END AS c2Id,
         CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS c2Name,
         CASE WHEN d.catId IS NULL THEN 0 ELSE d.parentId END AS c2Parent
  FROM c3 LEFT JOIN {t['cats']} d ON d.catId = c3.c3Parent),
c1 AS (
  SELECT c2.*, CASE WHEN d.catId IS NULL THEN 0 ELSE d.catId END AS c1Id,
         CASE WHEN d.catId IS NULL THEN '' ELSE d.catName END AS c1Name
  FROM c2 LEFT JOIN {t['cats']} d ON d.catId = c2.c2Parent),
o1 AS (
  SELECT c1.*, CASE WHEN d.orgId IS NULL THEN 0 ELSE d.orgId END AS cityId,
         CASE WHEN d.orgId IS NULL THEN '' ELSE d.orgName END AS cityName,
         CASE WHEN d.orgId IS NULL THEN 0 ELSE d.parentId END AS cityParent
  FROM c1 LEFT JOIN {t['org']} d ON d.orgId = c1.sAreaId),
o2 AS (
  SELECT o1.*, CASE WHEN d.orgId IS NULL THEN 0 ELSE d.orgId END AS regionId,
         CASE WHEN d.orgId IS NULL THEN '' ELSE d.orgName END AS regionName
  FROM o1 LEFT JOIN {t['org']} d ON d.orgId = o1.cityParent)
SELECT ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName, CAST(sShopId AS BIGINT) AS shopId,
       CAST(c3Id AS INTEGER) AS goodsThirdCatId, c3Name AS goodsThirdCatName,
       CAST(c2Id AS INTEGER) AS goodsSecondCatId, c2Name AS goodsSecondCatName,
       CAST(c1Id AS INTEGER) AS goodsFirstCatId, c1Name AS goodsFirstCatName,
       CAST(sAreaId AS INTEGER) AS areaId, sShopName AS shopName, sShopCompany AS shopCompany,
       CAST(cityId AS INTEGER) AS cityId, cityName, CAST(regionId AS INTEGER) AS regionId, regionName{extra}
FROM o2
"""


ORDER_DETAIL_WIDE_SQL = _enriched_sql(PROJECT_ORDER_LINES_SQL)

# Readable order lines with their event type and log position (DuckDB SQL).
ORDER_LINES_WITH_POSITION_SQL = f"""
SELECT * FROM (SELECT {_number('ogId', 'BIGINT')} AS ogId, {_number('orderId', 'BIGINT')} AS orderId,
       {_number('goodsId', 'BIGINT')} AS goodsId, {_number('goodsNum', 'BIGINT')} AS goodsNum,
       {_number('goodsPrice', 'DOUBLE')} AS goodsPrice, columns['goodsName'] AS goodsName,
       eventType, logfileName, logfileOffset, rowIndex
FROM change_rows WHERE tableName = 'order_goods') c
WHERE ogId IS NOT NULL AND orderId IS NOT NULL AND goodsId IS NOT NULL AND goodsNum IS NOT NULL
  AND goodsPrice IS NOT NULL
"""

# Lines with their log position, keeping each ogId's latest line (DuckDB SQL).
LATEST_LINES_SQL = f"""
SELECT ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName, eventType, logfileName, logfileOffset, rowIndex
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY ogId
      ORDER BY CAST(string_split(logfileName, '.')[-1] AS BIGINT) DESC, logfileOffset DESC, rowIndex DESC) AS rn
  FROM (SELECT {_number('ogId', 'BIGINT')} AS ogId, {_number('orderId', 'BIGINT')} AS orderId,
               {_number('goodsId', 'BIGINT')} AS goodsId, {_number('goodsNum', 'BIGINT')} AS goodsNum,
               {_number('goodsPrice', 'DOUBLE')} AS goodsPrice, columns['goodsName'] AS goodsName,
               eventType, logfileName, logfileOffset, rowIndex
        FROM change_rows WHERE tableName = 'order_goods') c
  WHERE ogId IS NOT NULL AND orderId IS NOT NULL AND goodsId IS NOT NULL AND goodsNum IS NOT NULL
    AND goodsPrice IS NOT NULL)
WHERE rn = 1
"""

SINK_KEYED_UPSERT_SQL = LATEST_LINES_SQL

ORDER_DETAIL_KEYED_TABLE_SQL = _enriched_sql(
    "SELECT ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName FROM (" + LATEST_LINES_SQL + ") k"
)


# Each order line with its goods record, the default record on a miss (DuckDB SQL).
LOOKUP_GOODS_SQL = f"""
SELECT l.ogId, l.goodsId,
       CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.goodsId END AS dimGoodsId,
       CASE WHEN d.goodsId IS NULL THEN '' ELSE d.goodsName END AS dimGoodsName,
       CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.shopId END AS dimShopId,
       CASE WHEN d.goodsId IS NULL THEN 0 ELSE d.goodsCatId END AS dimGoodsCatId,
       CASE WHEN d.goodsId IS NULL THEN 0.0 ELSE d.shopPrice END AS dimShopPrice
FROM ({PROJECT_ORDER_LINES_SQL}) l LEFT JOIN goods_snapshot d ON d.goodsId = l.goodsId
"""


def _positions_sql() -> str:
    return _enriched_sql(ORDER_LINES_WITH_POSITION_SQL, ", eventType, logfileName, logfileOffset, rowIndex")


def _current_dims_sql(lines: str = PROJECT_ORDER_LINES_SQL) -> str:
    from emporia.plans.dimension_jobs import DIMENSION_BOOTSTRAP_THEN_SYNC_SQL as store
    tables = {
        "goods": f"(SELECT id AS goodsId, name AS goodsName, shopId, goodsCatId, shopPrice FROM ({store}) s "
                 f"WHERE dimension = 'goods')",
        "shops": f"(SELECT id AS shopId, areaId, name AS shopName, shopCompany FROM ({store}) s "
                 f"WHERE dimension = 'shops')",
        "cats": f"(SELECT id AS catId, parentId, name AS catName FROM ({store}) s WHERE dimension = 'goods_cats')",
        "org": f"(SELECT id AS orgId, parentId, name AS orgName FROM ({store}) s WHERE dimension = 'org')",
    }
    return _enriched_sql(lines, tables=tables)


# The flagship with each line's event type and log position (DuckDB SQL).
ORDER_DETAIL_WIDE_POSITIONS_SQL = _positions_sql()

# The flagship against the final dimension state: snapshots then all changes (DuckDB SQL).
ORDER_DETAIL_WIDE_CURRENT_DIMS_SQL = _current_dims_sql()

# The latest change of each order line against the final dimension state (DuckDB SQL).
DETAIL_CORRECTIONS_SQL = _current_dims_sql("SELECT ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName FROM (" + LATEST_LINES_SQL + ") k")

# The keyed table's rows as (rowkey, family, qualifier, text value) cells (DuckDB SQL).
SINK_WIDE_COLUMN_CELLS_SQL = f"""
SELECT rowkey, 'detail' AS family, qualifier, value
FROM (SELECT ogId AS rowkey, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in ORDER_DETAIL_COLUMNS)}
      FROM ({ORDER_DETAIL_KEYED_TABLE_SQL}) k)
UNPIVOT (value FOR qualifier IN ({", ".join(ORDER_DETAIL_COLUMNS)}))
"""
