"""Full scans of the shop database's five dimension tables over JDBC.

Each table is read as a partitioned parallel scan on its id column: Spark
splits ``[min(id), max(id)]`` into ``num_partitions`` ranges and runs one
query per range on the executors.  Only the columns each dimension keeps are
selected, and no predicate is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators.dimensions import STORE_MAPPING, bootstrap

# Source table and columns read for each dimension.
JDBC_TABLES = {
    "goods": ("goods", ["goodsId", "goodsName", "shopId", "goodsCatId", "shopPrice"]),
    "shops": ("shops", ["shopId", "areaId", "shopName", "shopCompany"]),
    "goods_cats": ("goods_cats", ["catId", "parentId", "catName", "cat_level"]),
    "org": ("org", ["orgId", "parentId", "orgName", "orgLevel"]),
    "shop_cats": ("shop_cats", ["catId", "parentId", "catName", "catSort"]),
}


def scan_table(spark: SparkSession, url: str, table: str, columns: list[str], id_column: str,
               properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """A partitioned parallel scan of ``table``, selecting ``columns``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties).select(*columns)
    return spark.read.jdbc(
        url, table, column=id_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=properties,
    ).select(*columns)


def read_jdbc_dimensions(spark: SparkSession, url: str, properties: dict[str, str],
                         prefix: str = "", num_partitions: int = 8) -> DataFrame:
    """The five dimension tables in the store layout (see :mod:`emporia.operators.dimensions`)."""
    snapshots = {}
    for dimension, (table, columns) in JDBC_TABLES.items():
        id_column = STORE_MAPPING[dimension]["id"]
        snapshots[dimension] = scan_table(spark, url, prefix + table, columns, id_column, properties,
                                          num_partitions)
    return bootstrap(snapshots)
