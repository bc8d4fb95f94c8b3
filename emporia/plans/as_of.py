"""Order lines with the dimension values of their own time, for reports that must not change afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import asof, dimensions, project
from emporia.operators.lookups import CATEGORY_DEFAULT, GOODS_DEFAULT, ORG_DEFAULT, SHOP_DEFAULT
from emporia.plans.common import Warehouse
from emporia.plans.dimension_jobs import DIMENSION_HISTORY_SQL
from emporia.plans.order_detail import LINE_COLUMNS, ORDER_LINES_SQL
from emporia.plans.rejects import change_rejects_by_source
from emporia.schemas import DIMENSION_STORE_COLUMNS
from emporia.streaming.work import new_work_dir


def dimension_versions(snapshots: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Snapshots and dimension changes as versions for as-of lookups."""
    loaded = dimensions.as_versions(dimensions.bootstrap(snapshots)).withColumn("executeTime", F.lit(None).cast("bigint"))
    every = loaded.unionByName(dimensions.dimension_changes(changes, "executeTime"))
    return every.select(*DIMENSION_STORE_COLUMNS, F.col("executeTime").alias("at"), "position", (F.col("action") == "upsert").alias("present"))


def enrich_as_of(lines: DataFrame, versions: DataFrame, slice_ms: int = asof.SLICE_MS) -> DataFrame:
    """Order lines (with ``executeTime``) and the shop, categories, city and region that held at that time.

    Every lookup of the chain, also of parents, reads the values of the line's time.
    """
    small = asof.few_versions(versions)

    def attach(rows: DataFrame, dimension: str, key: str, fields: dict[str, str], default: dict, names: dict[str, str]) -> DataFrame:
        return asof.attach_as_of(rows, versions.filter(F.col("dimension") == dimension), F.col(key), "executeTime", fields,
                                 {out: default[names[out]] for out in fields}, small.get(dimension, True), slice_ms)

    rows = attach(lines, "goods", "goodsId", {"_shop": "shopId", "_cat3": "goodsCatId"}, GOODS_DEFAULT,
                  {"_shop": "shopId", "_cat3": "goodsCatId"})
    shop = {"shopId": "shopId", "areaId": "areaId", "shopName": "shopName", "shopCompany": "shopCompany"}
    rows = attach(rows, "shops", "_shop", {"shopId": "id", "areaId": "areaId", "shopName": "name", "shopCompany": "shopCompany"},
                  SHOP_DEFAULT, shop)
    for level, key, parent in (("city", "areaId", "_area"), ("region", "_area", "_top")):
        rows = attach(rows, "org", key, {f"{level}Id": "id", f"{level}Name": "name", parent: "parentId"}, ORG_DEFAULT,
                      {f"{level}Id": "orgId", f"{level}Name": "orgName", parent: "parentId"})
    for level, key, parent in (("Third", "_cat3", "_cat2"), ("Second", "_cat2", "_cat1"), ("First", "_cat1", "_cat0")):
        found = {f"goods{level}CatId": "id", f"goods{level}CatName": "name", parent: "parentId"}
        rows = attach(rows, "goods_cats", key, found, CATEGORY_DEFAULT,
                      {f"goods{level}CatId": "catId", f"goods{level}CatName": "catName", parent: "parentId"})
    ids = [f"goods{level}Cat{part}" for level in ("Third", "Second", "First") for part in ("Id", "Name")]
    number = lambda c: F.col(c).try_cast("int").alias(c)
    return rows.select(*LINE_COLUMNS, F.col("shopId").cast("bigint").alias("shopId"), *[number(c) if c.endswith("Id") else c for c in ids],
                       number("areaId"), "shopName", "shopCompany", number("cityId"), "cityName", number("regionId"), "regionName", "executeTime")


def order_detail_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each readable order-line change with the dimension values that held when it was made.

    Unreadable lines go to a reject table in the run's folder.
    """
    wh, work = Warehouse(spark, base), new_work_dir(spark, "order-detail-as-of")
    change_rejects_by_source(wh.table("change_rows"), ("order_goods",)).write.parquet(f"{work}/rejects")
    snapshots = {name: table for name, table in wh.snapshots().items() if name != "shop_cats"}
    versions = dimension_versions(snapshots, wh.table("change_rows")).filter("dimension != 'shop_cats'").checkpoint()
    lines = project.accepted(project.project_order_lines(wh.table("change_rows")), [*LINE_COLUMNS, "executeTime"])
    return enrich_as_of(lines, versions)


def _as_of_sql() -> str:
    """Seven lookups in the dimension history, the newest version that holds at the line's time winning (DuckDB SQL)."""
    steps = ["h AS MATERIALIZED (" + DIMENSION_HISTORY_SQL + ")", "t0 AS (SELECT *, row_number() OVER () AS n FROM ("
             + ORDER_LINES_SQL.replace("SELECT ", "SELECT executeTime, ", 1) + ") l WHERE ogId IS NOT NULL AND orderId IS NOT NULL"
             " AND goodsId IS NOT NULL AND goodsNum IS NOT NULL AND goodsPrice IS NOT NULL)"]
    lookups = [
        ("goods", "goodsId", {"shop": "shopId", "cat3": "goodsCatId"}), ("shops", "shop", {"s": "id", "area": "areaId", "sn": "name", "sc": "shopCompany"}),
        ("org", "area", {"o2": "id", "o2n": "name", "o2p": "parentId"}), ("org", "o2p", {"o1": "id", "o1n": "name"}),
        ("goods_cats", "cat3", {"c3": "id", "c3n": "name", "c3p": "parentId"}), ("goods_cats", "c3p", {"c2": "id", "c2n": "name", "c2p": "parentId"}),
        ("goods_cats", "c2p", {"c1": "id", "c1n": "name"})]
    for i, (dimension, key, fields) in enumerate(lookups):
        values = ", ".join(f"CASE WHEN d.id IS NULL THEN {repr('') if field in ('name', 'shopCompany') else 0} ELSE d.{field} END AS {out}"
                           for out, field in fields.items())
        steps.append(f"t{i + 1} AS (SELECT p.*, {values} FROM t{i} p LEFT JOIN h d ON d.dimension = '{dimension}' AND d.id = p.{key}"
                     " AND (d.validFrom IS NULL OR d.validFrom <= p.executeTime) AND (d.validTo IS NULL OR d.validTo > p.executeTime)"
                     " QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY d.version DESC NULLS LAST) = 1)")
    return "WITH " + ",\n".join(steps) + """
SELECT ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName, s AS shopId, c3, c3n, c2, c2n, c1, c1n, area, sn, sc, o2, o2n, o1, o1n, executeTime
FROM t7"""


ORDER_DETAIL_AS_OF_SQL = _as_of_sql()
