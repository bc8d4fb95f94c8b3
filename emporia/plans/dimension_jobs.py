"""Jobs over the dimension store: bootstrap, change application, documents, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import dimensions
from emporia.plans.common import Warehouse


def dimension_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """The five snapshots loaded into an empty store."""
    return dimensions.bootstrap(Warehouse(spark, base).snapshots())


def dimension_sync(spark: SparkSession, base: str) -> DataFrame:
    """The store built from the change feed alone, starting empty."""
    state = dimensions.sync(Warehouse(spark, base).table("change_rows"))
    return dimensions.live_rows(state)


def dimension_bootstrap_then_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current dimension rows: the snapshots, then every dimension change in log order."""
    wh = Warehouse(spark, base)
    return dimensions.bootstrap_then_sync(wh.snapshots(), wh.table("change_rows"))


def dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version that each dimension record has had, so that old facts can be read with the values of their time."""
    wh = Warehouse(spark, base)
    return dimensions.history(wh.snapshots(), wh.table("change_rows"))


def dimension_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Goods records after the goods upserts alone, last write winning."""
    state = dimensions.apply_upserts(Warehouse(spark, base).table("change_rows"), "goods")
    return dimensions.as_records(state, "goods")


def dimension_delete(spark: SparkSession, base: str) -> DataFrame:
    """The goods snapshot without the ids that goods deletes name."""
    wh = Warehouse(spark, base)
    store = dimensions.snapshot_rows("goods", wh.table("goods_snapshot"))
    return dimensions.as_records(dimensions.apply_deletes(store, wh.table("change_rows"), "goods"), "goods")


def dimension_documents(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document per current dimension row, with each dimension's member names."""
    return dimensions.documents(dimension_bootstrap_then_sync(spark, base))


def dimension_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot ids held by more than one row, which would multiply joined rows."""
    return dimensions.duplicate_ids(Warehouse(spark, base).snapshots())


def export_json_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every shop-category row as a JSON message without null members."""
    rows = Warehouse(spark, base).table("shop_cat_snapshot")
    return rows.select("catId", F.to_json(F.struct(*rows.columns)).alias("value"))


# Ids held by two or more rows of a snapshot (DuckDB SQL).
DUPLICATE_IDS_SQL = """
SELECT 'goods' AS dimension, goodsId AS id, count(*) AS copies FROM goods_snapshot GROUP BY goodsId HAVING count(*) > 1
UNION ALL SELECT 'shops', shopId, count(*) FROM shop_snapshot GROUP BY shopId HAVING count(*) > 1
UNION ALL SELECT 'goods_cats', catId, count(*) FROM goods_cat_snapshot GROUP BY catId HAVING count(*) > 1
UNION ALL SELECT 'org', orgId, count(*) FROM org_snapshot GROUP BY orgId HAVING count(*) > 1
UNION ALL SELECT 'shop_cats', catId, count(*) FROM shop_cat_snapshot GROUP BY catId HAVING count(*) > 1
"""


def _store_rows_sql() -> str:
    """Snapshot rows of all five dimensions in the store layout (DuckDB SQL)."""
    return """
SELECT 'goods' AS dimension, goodsId AS id, CAST(NULL AS BIGINT) AS parentId, goodsName AS name,
       shopId, goodsCatId, shopPrice, CAST(NULL AS BIGINT) AS areaId, CAST(NULL AS VARCHAR) AS shopCompany,
       CAST(NULL AS VARCHAR) AS level FROM goods_snapshot
UNION ALL SELECT 'shops', shopId, NULL, shopName, NULL, NULL, NULL, areaId, shopCompany, NULL FROM shop_snapshot
UNION ALL SELECT 'goods_cats', catId, parentId, catName, NULL, NULL, NULL, NULL, NULL, CAST(cat_level AS VARCHAR)
  FROM goods_cat_snapshot
UNION ALL SELECT 'org', orgId, parentId, orgName, NULL, NULL, NULL, NULL, NULL, CAST(orgLevel AS VARCHAR)
  FROM org_snapshot
UNION ALL SELECT 'shop_cats', catId, parentId, catName, NULL, NULL, NULL, NULL, NULL, CAST(catSort AS VARCHAR)
  FROM shop_cat_snapshot
"""


def _change_versions_sql() -> str:
    """Applicable dimension changes in the store layout, with action and position (DuckDB SQL)."""
    from emporia.plans.changes import _value_sql

    position = ("CAST(string_split(logfileName, '.')[-1] AS BIGINT) AS fileNo, logfileOffset, rowIndex, "
                "CASE WHEN eventType = 'delete' THEN 'delete' ELSE 'upsert' END AS action, executeTime")
    where = "eventType IN ('insert', 'update', 'delete')"
    v = _value_sql
    parts = [
        f"SELECT 'goods' AS dimension, {v('goodsId', 'bigint')} AS id, CAST(NULL AS BIGINT) AS parentId, "
        f"{v('goodsName', 'string')} AS name, {v('shopId', 'bigint')} AS shopId, "
        f"{v('goodsCatId', 'int')} AS goodsCatId, {v('shopPrice', 'double')} AS shopPrice, "
        f"CAST(NULL AS BIGINT) AS areaId, CAST(NULL AS VARCHAR) AS shopCompany, CAST(NULL AS VARCHAR) AS level, "
        f"{position} FROM change_rows WHERE tableName = 'goods' AND {where}",
        f"SELECT 'shops', {v('shopId', 'bigint')}, NULL, {v('shopName', 'string')}, NULL, NULL, NULL, "
        f"{v('areaId', 'bigint')}, {v('shopCompany', 'string')}, NULL, {position} "
        f"FROM change_rows WHERE tableName = 'shops' AND {where}",
        f"SELECT 'goods_cats', {v('catId', 'bigint')}, {v('parentId', 'bigint')}, {v('catName', 'string')}, "
        f"NULL, NULL, NULL, NULL, NULL, {v('cat_level', 'string')}, {position} "
        f"FROM change_rows WHERE tableName = 'goods_cats' AND {where}",
        f"SELECT 'org', {v('orgId', 'bigint')}, {v('parentId', 'bigint')}, {v('orgName', 'string')}, "
        f"NULL, NULL, NULL, NULL, NULL, {v('orgLevel', 'string')}, {position} "
        f"FROM change_rows WHERE tableName = 'org' AND {where}",
        f"SELECT 'shop_cats', {v('catId', 'bigint')}, {v('parentId', 'bigint')}, {v('catName', 'string')}, "
        f"NULL, NULL, NULL, NULL, NULL, {v('catSort', 'string')}, {position} "
        f"FROM change_rows WHERE tableName = 'shop_cats' AND {where}",
    ]
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") c WHERE id IS NOT NULL"


_STORE_COLUMNS = "dimension, id, parentId, name, shopId, goodsCatId, shopPrice, areaId, shopCompany, level"


def _latest_sql(versions: str, first: str = "") -> str:
    return f"""
SELECT {_STORE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, id
                               ORDER BY {first}fileNo DESC, logfileOffset DESC, rowIndex DESC) AS rn
  FROM ({versions}) v)
WHERE rn = 1 AND action = 'upsert'
"""


# The five snapshots loaded into an empty store (DuckDB SQL).
DIMENSION_BOOTSTRAP_SQL = _store_rows_sql()

# The store built from the change feed alone, latest position deciding (DuckDB SQL).
DIMENSION_SYNC_SQL = _latest_sql(_change_versions_sql())

_SNAPSHOT_VERSIONS_SQL = (
    "SELECT *, -1 AS fileNo, -1 AS logfileOffset, -1 AS rowIndex, 'upsert' AS action, CAST(NULL AS BIGINT) AS executeTime "
    f"FROM ({_store_rows_sql()}) s")

# Snapshots first (older than every change), then every dimension change (DuckDB SQL).
DIMENSION_BOOTSTRAP_THEN_SYNC_SQL = _latest_sql(
    f"{_SNAPSHOT_VERSIONS_SQL} UNION ALL {_change_versions_sql()}"
)

# The same after the snapshots were loaded once more at a time of the log: they replace what older changes left (DuckDB SQL).
RELOADED_AT = 1_773_619_200_000
DIMENSION_RELOAD_SQL = _latest_sql(
    f"{_SNAPSHOT_VERSIONS_SQL} UNION ALL {_change_versions_sql()}",
    f"(executeTime IS NULL OR executeTime >= {RELOADED_AT}) DESC, ")

# Every version of each dimension record with its period (DuckDB SQL).
DIMENSION_HISTORY_SQL = f"""
SELECT {_STORE_COLUMNS}, version, validFrom, validTo FROM (
  SELECT *, executeTime AS validFrom, lead(executeTime) OVER w AS validTo,
         CAST(count(*) FILTER (action = 'upsert' AND executeTime IS NOT NULL) OVER w AS INTEGER) AS version
  FROM ({_SNAPSHOT_VERSIONS_SQL}
        UNION ALL SELECT DISTINCT ON (dimension, id, fileNo, logfileOffset, rowIndex) * FROM ({_change_versions_sql()})) v
  WINDOW w AS (PARTITION BY dimension, id ORDER BY fileNo, logfileOffset, rowIndex))
WHERE action = 'upsert'
"""

# Goods records after the goods upserts alone (DuckDB SQL).
DIMENSION_UPSERT_SQL = f"""
SELECT id AS goodsId, name AS goodsName, shopId, goodsCatId, shopPrice
FROM ({_latest_sql(f"SELECT * FROM ({_change_versions_sql()}) c WHERE dimension = 'goods' AND action = 'upsert'")}) u
"""

# The goods snapshot without the ids that goods deletes name (DuckDB SQL).
DIMENSION_DELETE_SQL = f"""
SELECT goodsId, goodsName, shopId, goodsCatId, shopPrice FROM goods_snapshot
WHERE goodsId NOT IN (SELECT id FROM ({_change_versions_sql()}) c
                      WHERE dimension = 'goods' AND action = 'delete')
"""
