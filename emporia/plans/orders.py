"""The order stream: one typed 51-column row per orders change, no lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import project
from emporia.operators.cdc import latest_per_key
from emporia.plans.common import Warehouse
from emporia.schemas import POSITION_COLUMNS


def orders_rows(changes: DataFrame, positions: bool = False) -> DataFrame:
    """Accepted order rows of a change feed (batch or stream), optionally with positions."""
    columns = project.ORDER_COLUMNS + (POSITION_COLUMNS if positions else [])
    return project.accepted(project.project_orders(changes), columns)


def orders_wide(spark: SparkSession, base: str) -> DataFrame:
    """Each readable orders change as a typed 51-column row."""
    return orders_rows(Warehouse(spark, base).table("change_rows"))


def orders_wide_positions(spark: SparkSession, base: str) -> DataFrame:
    """The order rows with each change's event type and log position."""
    return orders_rows(Warehouse(spark, base).table("change_rows"), positions=True)


def orders_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """The latest readable change of each order, with its event type, which shows a deleted order."""
    latest = latest_per_key(orders_rows(Warehouse(spark, base).table("change_rows"), positions=True), "orderId")
    return latest.select(*project.ORDER_COLUMNS, "eventType")


def orders_sql(*extra: str) -> str:
    """Readable orders changes with further columns of the feed (DuckDB SQL)."""
    from emporia.plans.changes import _projection_sql
    return _projection_sql("orders", project.ORDER_FIELDS_TYPED, [n for n, t in project.ORDER_FIELDS_TYPED
                                                                   if t != "string"], "".join(f", {c}" for c in extra))


# One typed row per readable orders change, without and with positions (DuckDB SQL).
ORDERS_WIDE_SQL = orders_sql()
ORDERS_WIDE_POSITIONS_SQL = orders_sql(*POSITION_COLUMNS)

# The latest order row per orderId by log position (DuckDB SQL).
ORDERS_KEYED_TABLE_SQL = f"""
SELECT {", ".join(project.ORDER_COLUMNS)}, eventType FROM (
  SELECT *, row_number() OVER (
      PARTITION BY orderId
      ORDER BY CAST(string_split(logfileName, '.')[-1] AS BIGINT) DESC, logfileOffset DESC, rowIndex DESC) AS rn
  FROM ({ORDERS_WIDE_POSITIONS_SQL}) o)
WHERE rn = 1
"""

# Orders that were not paid within 24 hours of their creation (DuckDB SQL).
ORDER_TIMEOUT_SQL = f"""
WITH o AS ({orders_sql("eventType", "executeTime")}),
c AS (SELECT orderId, min(executeTime) AS createdAt, min(executeTime) + 86400000 AS deadline
      FROM o WHERE eventType = 'insert' GROUP BY orderId)
SELECT * FROM c
WHERE deadline < (SELECT max(executeTime) FROM change_rows)
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.orderId = c.orderId AND o.isPay = 1 AND o.executeTime <= c.deadline)
"""
