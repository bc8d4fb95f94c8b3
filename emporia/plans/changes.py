"""Jobs over the change feed: capture, routing, projections and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import cdc, project
from emporia.plans.common import Warehouse
from emporia.schemas import DIMENSION_FIELDS, ORDER_FIELDS


def cdc_flatten_row_images(spark: SparkSession, base: str) -> DataFrame:
    """Captured log entries as one change envelope per changed row."""
    return cdc.flatten_row_images(Warehouse(spark, base).table("binlog_entries"))


def cdc_drop_txn_markers(spark: SparkSession, base: str) -> DataFrame:
    """Captured log entries without transaction begin and end markers."""
    return cdc.drop_txn_markers(Warehouse(spark, base).table("binlog_entries"))


def change_feed(spark: SparkSession, base: str, patterns=cdc.DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Captured entries of subscribed tables as the published change stream."""
    return cdc.change_feed(Warehouse(spark, base).table("binlog_entries"), patterns)


def cdc_subscribe_filter(spark: SparkSession, base: str, patterns=cdc.DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Change rows of tables whose schema.table matches a subscription pattern."""
    return cdc.subscribe_filter(Warehouse(spark, base).table("change_rows"), patterns)


def cdc_route_by_table(spark: SparkSession, base: str, table: str = "order_goods") -> DataFrame:
    """Change rows of one table, by exact name."""
    return cdc.route_by_table(Warehouse(spark, base).table("change_rows"), table)


def cdc_filter_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Change rows of the five dimension tables."""
    return cdc.filter_dimensions(Warehouse(spark, base).table("change_rows"))


def cdc_classify_action(spark: SparkSession, base: str) -> DataFrame:
    """Dimension changes with their action (upsert or delete)."""
    return cdc.classify_action(Warehouse(spark, base).table("change_rows"))


def change_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One change row per log position."""
    return cdc.replay_dedup(Warehouse(spark, base).table("change_rows"))


def change_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Order, order-line, goods and dimension changes whose required numbers do not read."""
    return project.change_rejects(Warehouse(spark, base).table("change_rows"))


def project_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each readable orders change as the typed 51-column order."""
    projected = project.project_orders(Warehouse(spark, base).table("change_rows"))
    return project.accepted(projected, project.ORDER_COLUMNS)


def project_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each readable order_goods change as its six order-line fields."""
    projected = project.project_order_lines(Warehouse(spark, base).table("change_rows"))
    return project.accepted(projected, project.ORDER_LINE_COLUMNS)


def project_goods(spark: SparkSession, base: str) -> DataFrame:
    """Each goods change with a readable id as its 38 image fields."""
    projected = project.project_goods(Warehouse(spark, base).table("change_rows"))
    return project.accepted(projected, [n for n, _ in project.GOODS_IMAGE_FIELDS])


def _project_dimension(spark: SparkSession, base: str, table: str) -> DataFrame:
    projected = project.project_dimension(Warehouse(spark, base).table("change_rows"), table)
    return project.accepted(projected, project.dimension_columns(table))


def project_dim_goods(spark: SparkSession, base: str) -> DataFrame:
    """Goods upserts and deletes as typed goods records."""
    return _project_dimension(spark, base, "goods")


def project_dim_shops(spark: SparkSession, base: str) -> DataFrame:
    """Shop upserts and deletes as typed shop records."""
    return _project_dimension(spark, base, "shops")


def project_dim_goods_cats(spark: SparkSession, base: str) -> DataFrame:
    """Goods-category upserts and deletes as typed records."""
    return _project_dimension(spark, base, "goods_cats")


def project_dim_org(spark: SparkSession, base: str) -> DataFrame:
    """Organisation upserts and deletes as typed records."""
    return _project_dimension(spark, base, "org")


def project_dim_shop_cats(spark: SparkSession, base: str) -> DataFrame:
    """Shop-category upserts and deletes as typed records."""
    return _project_dimension(spark, base, "shop_cats")


# Dimension changes with their action (DuckDB SQL).
CLASSIFY_ACTION_SQL = """
SELECT logfileName, logfileOffset, rowIndex, tableName,
       CASE WHEN eventType IN ('insert', 'update') THEN 'upsert' ELSE 'delete' END AS action
FROM change_rows
WHERE tableName IN ('goods', 'shops', 'goods_cats', 'shop_cats', 'org')
  AND eventType IN ('insert', 'update', 'delete')
"""


_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _value_sql(name: str, dtype: str) -> str:
    """SQL for one image field: text copied, numbers read by the strict text rule."""
    if dtype == "string":
        return f"columns['{name}']"
    pattern = "[+-]?[0-9]+([.][0-9]+)?" if dtype == "double" else "[+-]?[0-9]+"
    text = f"trim(columns['{name}'], ' ')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {_SQL_TYPES[dtype]}) END"


def _projection_sql(table: str, fields: list[tuple[str, str]], required: list[str], extra: str = "",
                    where: str = "") -> str:
    columns = ",\n       ".join(f"{_value_sql(n, t)} AS {n}" for n, t in fields)
    checks = " AND ".join(f"{n} IS NOT NULL" for n in required)
    return (f"SELECT * FROM (SELECT {columns}{extra}\nFROM change_rows WHERE tableName = '{table}'{where}) p "
            f"WHERE {checks}")


# The 51-column order of every orders change with all numbers readable (DuckDB SQL).
PROJECT_ORDERS_SQL = _projection_sql("orders", ORDER_FIELDS, [n for n, t in ORDER_FIELDS if t != "string"])

# Goods-image fields as text, goodsId read as a number (DuckDB SQL).
PROJECT_GOODS_SQL = _projection_sql("goods", project.GOODS_IMAGE_FIELDS, ["goodsId"])

_ACTION_SQL = ",\n       CASE WHEN eventType IN ('insert', 'update') THEN 'upsert' ELSE 'delete' END AS action"
_APPLIED_SQL = " AND eventType IN ('insert', 'update', 'delete')"

# Typed dimension records of each dimension's inserts, updates and deletes (DuckDB SQL).
PROJECT_DIM_GOODS_SQL = _projection_sql("goods", DIMENSION_FIELDS["goods"], ["goodsId"], _ACTION_SQL, _APPLIED_SQL)
PROJECT_DIM_SHOPS_SQL = _projection_sql("shops", DIMENSION_FIELDS["shops"], ["shopId"], _ACTION_SQL, _APPLIED_SQL)
PROJECT_DIM_GOODS_CATS_SQL = _projection_sql("goods_cats", DIMENSION_FIELDS["goods_cats"], ["catId"],
                                             _ACTION_SQL, _APPLIED_SQL)
PROJECT_DIM_ORG_SQL = _projection_sql("org", DIMENSION_FIELDS["org"], ["orgId"], _ACTION_SQL, _APPLIED_SQL)
PROJECT_DIM_SHOP_CATS_SQL = _projection_sql("shop_cats", DIMENSION_FIELDS["shop_cats"], ["catId"],
                                            _ACTION_SQL, _APPLIED_SQL)

# Captured entries that cannot be flattened, without the wording of the reason (DuckDB SQL).
CHANGE_FEED_REJECTS_SQL = """
WITH e AS (
  SELECT *, coalesce(logfileName, '') = '' OR logfileOffset IS NULL OR executeTime IS NULL OR coalesce(schemaName, '') = ''
            OR coalesce(tableName, '') = '' OR coalesce(eventType, '') = '' AS unnamed,
         coalesce(lower(eventType), '') AS event
  FROM capture_log WHERE entryType NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')),
r AS (SELECT captureId, event, unnest(rows) AS changed, generate_subscripts(rows, 1) AS place FROM e),
i AS (SELECT captureId, CASE WHEN event = 'delete' THEN changed.before ELSE changed.after END AS image FROM r),
damaged AS (
  SELECT captureId FROM i WHERE coalesce(len(image), 0) = 0
  UNION SELECT captureId FROM (SELECT captureId, unnest(image) AS pair FROM i) p WHERE pair.name IS NULL)
SELECT captureId, logfileName, logfileOffset, executeTime, schemaName, tableName, eventType FROM e
WHERE (coalesce(schemaName, '') = '' OR coalesce(tableName, '') = '' OR starts_with(schemaName || '.' || tableName, 'shop.'))
  AND (unnamed OR (event IN ('insert', 'update', 'delete')
                   AND (coalesce(len(rows), 0) = 0 OR captureId IN (SELECT captureId FROM damaged))))
"""

# Change rows of one table, of the dimension tables, and of subscribed schemas (DuckDB SQL).
CDC_ROUTE_BY_TABLE_SQL = "SELECT * FROM change_rows WHERE tableName = 'order_goods'"
CDC_FILTER_DIMENSIONS_SQL = (
    "SELECT * FROM change_rows WHERE tableName IN ('goods', 'shops', 'goods_cats', 'shop_cats', 'org')"
)
CDC_SUBSCRIBE_FILTER_SQL = (
    "SELECT * FROM change_rows WHERE regexp_full_match(schemaName || '.' || tableName, 'shop\\..*')"
)
