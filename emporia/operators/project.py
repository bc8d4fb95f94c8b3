"""Casting change-row images to typed records, with a reason for every reject.

Each projection returns one DataFrame holding the typed record, the change's
position columns and ``reason``: null for an accepted change, short text for
a rejected one.  :func:`accepted` and :func:`rejected` split it, so a
micro-batch can persist it once and write both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import read_number, unreadable_names
from emporia.operators.cdc import action, route_by_table
from emporia.schemas import DIMENSION_FIELDS, GOODS_IMAGE_KEYS, ORDER_FIELDS, ORDER_LINE_FIELDS

CHANGE_REF = ["tableName", "eventType", "logfileName", "logfileOffset", "rowIndex", "executeTime"]


def image_value(name: str) -> Column:
    """Value under ``name`` in the row image; null when the key is missing."""
    return F.col("columns").getItem(name)


def typed_field(name: str, dtype: str) -> Column:
    if dtype == "string":
        return image_value(name)
    return read_number(image_value(name), dtype)


def _numeric(fields: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return [(n, t) for n, t in fields if t != "string"]


def reject_reason(fields: list[tuple[str, str]]) -> Column:
    """Reason text naming the required numeric fields that are missing or unreadable."""
    names = unreadable_names([(n, typed_field(n, t)) for n, t in _numeric(fields)])
    return F.when(names.isNotNull(), F.concat(F.lit("missing or unreadable number: "), names))


def _project(changes: DataFrame, fields: list[tuple[str, str]], required: list[tuple[str, str]],
             extra: list[Column] | None = None) -> DataFrame:
    return changes.select(
        *[typed_field(n, t).alias(n) for n, t in fields],
        *(extra or []),
        *CHANGE_REF,
        reject_reason(required).alias("reason"),
    )


def accepted(projected: DataFrame, columns: list[str]) -> DataFrame:
    """The accepted records' ``columns``.

    A plain filter on ``reason`` would be pushed below the projection and
    evaluate every cast twice; emitting the record from a generator keeps one
    evaluation per row.
    """
    record = F.when(F.col("reason").isNull(), F.array(F.struct(*columns)))
    return projected.select(F.inline(record))


def rejected(projected: DataFrame) -> DataFrame:
    return projected.filter(F.col("reason").isNotNull()).select(
        "tableName", "logfileName", "logfileOffset", "rowIndex", "reason"
    )


# ------------------------------------------------------------------ orders

ORDER_FIELDS_TYPED = ORDER_FIELDS
ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]
ORDER_LINE_COLUMNS = [n for n, _ in ORDER_LINE_FIELDS]


def project_orders(changes: DataFrame, table: str = "orders") -> DataFrame:
    """The 51-column order of every ``orders`` change; every number is required."""
    return _project(route_by_table(changes, table), ORDER_FIELDS, ORDER_FIELDS)


def project_order_lines(changes: DataFrame, table: str = "order_goods") -> DataFrame:
    """ogId, orderId, goodsId, goodsNum, goodsPrice and goodsName of every order-line change."""
    return _project(route_by_table(changes, table), ORDER_LINE_FIELDS, ORDER_LINE_FIELDS)


# ------------------------------------------------------------------ goods

GOODS_IMAGE_FIELDS = [("goodsId", "bigint")] + [(k, "string") for k in GOODS_IMAGE_KEYS[1:]]


def project_goods(changes: DataFrame, table: str = "goods") -> DataFrame:
    """The 38 goods-image fields as text, with goodsId read as a number (required)."""
    return _project(route_by_table(changes, table), GOODS_IMAGE_FIELDS, [("goodsId", "bigint")])


# ------------------------------------------------------------------ dimensions


def project_dimension(changes: DataFrame, table: str) -> DataFrame:
    """Typed dimension records of ``table``'s inserts, updates (upsert) and deletes.

    Other event types are dropped; a record without a readable id is rejected.
    """
    fields = DIMENSION_FIELDS[table]
    id_field = fields[0]
    routed = route_by_table(changes, table).withColumn("action", action()).filter(F.col("action").isNotNull())
    return _project(routed, fields, [id_field], extra=[F.col("action")])


def dimension_columns(table: str) -> list[str]:
    return [n for n, _ in DIMENSION_FIELDS[table]] + ["action"]


# ------------------------------------------------------------------ all rejects in one pass

# Tables whose changes are projected, and the numeric fields each requires.
_REQUIRED = {
    "orders": ORDER_FIELDS,
    "order_goods": ORDER_LINE_FIELDS,
    "goods": [("goodsId", "bigint")],
    **{t: [f[0]] for t, f in DIMENSION_FIELDS.items() if t != "goods"},
}


def change_rejects(changes: DataFrame) -> DataFrame:
    """Every order, order-line, goods and dimension change that cannot be projected.

    One pass over the change feed: the reason is chosen by table inside a
    single projection instead of a union of per-table scans.  Dimension
    changes count only for the event types the dimensions apply.
    """
    table = F.col("tableName")
    reason = None
    for name, required in _REQUIRED.items():
        condition = table == name
        if name in DIMENSION_FIELDS and name != "goods":
            condition = condition & action().isNotNull()
        reason = (F.when if reason is None else reason.when)(condition, reject_reason(required))
    return (
        changes.filter(table.isin(list(_REQUIRED)))
        .select("tableName", "logfileName", "logfileOffset", "rowIndex", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
