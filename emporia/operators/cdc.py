"""Change capture: from captured log entries to the change stream, and routing it.

A captured log entry holds a header (log file, offset, time, schema, table,
event type) and a list of changed rows with before- and after-images.  The
change stream has one envelope per changed row, with the row image that
matters for its event type and the row's place in the entry (``rowIndex``),
so every row of an entry is published and positions stay unique.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.schemas import DIMENSIONS

TRANSACTION_MARKERS = ["TRANSACTIONBEGIN", "TRANSACTIONEND"]
DEFAULT_SUBSCRIPTION = [r"shop\..*"]
CHANGE_COLUMNS = [
    "logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
    "columns", "rowIndex",
]
POSITION_KEY = ["logfileName", "logfileOffset", "rowIndex"]


def drop_txn_markers(entries: DataFrame) -> DataFrame:
    """Drop transaction begin and end markers; DDL entries without rows stay."""
    return entries.filter(~F.col("entryType").isin(TRANSACTION_MARKERS))


def _image_map(image: Column) -> Column:
    """Map of a row image given as (name, value) pairs; a repeated name keeps its last value.

    Pairs are sorted by (name, place) and the last of each name is kept, so the
    work per row is a sort of the image, not a pairwise scan.
    """
    pairs = F.filter(F.coalesce(image, F.array()), lambda p: p["name"].isNotNull())
    placed = F.array_sort(F.transform(
        pairs, lambda p, i: F.struct(p["name"].alias("name"), i.alias("place"), p["value"].alias("value"))))
    last = F.filter(placed, lambda p, i: (i == F.size(placed) - 1) | (F.get(placed, i + 1)["name"] != p["name"]))
    return F.map_from_arrays(F.transform(last, lambda p: p["name"]), F.transform(last, lambda p: p["value"]))


def flatten_row_images(entries: DataFrame) -> DataFrame:
    """One change envelope per changed row of every non-marker entry.

    The event type is lower-cased; the image is the after-image for inserts and
    updates, the before-image for deletes and empty otherwise.  An entry with
    no rows gives one envelope with an empty image and rowIndex 0.
    """
    event = F.lower(F.col("eventType"))
    exploded = drop_txn_markers(entries).select(
        "logfileName", "logfileOffset", "executeTime", "schemaName", "tableName",
        event.alias("eventType"),
        F.posexplode_outer("rows").alias("_pos", "_row"),
    )
    image = (
        F.when(F.col("eventType").isin("insert", "update"), _image_map(F.col("_row.after")))
        .when(F.col("eventType") == "delete", _image_map(F.col("_row.before")))
    )
    empty = F.create_map().cast("map<string,string>")
    return exploded.select(
        "logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
        F.when(F.col("_row").isNull(), empty).otherwise(F.coalesce(image, empty)).alias("columns"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("rowIndex"),
    )


def subscription_match(patterns: Iterable[str]) -> Column:
    """True when schemaName.tableName matches one of ``patterns`` in full."""
    qualified = F.concat(F.col("schemaName"), F.lit("."), F.col("tableName"))
    matched = F.lit(False)
    for pattern in patterns:
        matched = matched | qualified.rlike(f"^(?:{pattern})\\z")
    return matched


def subscribe_filter(changes: DataFrame, patterns: Iterable[str] = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Keep changes (or entries) of subscribed tables, matched over schema.table."""
    return changes.filter(subscription_match(patterns))


def change_feed(entries: DataFrame, patterns: Iterable[str] = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Captured log entries of subscribed tables as the published change stream.

    The subscription filter runs on the entries, before flattening, so it is
    pushed to the scan.
    """
    return flatten_row_images(subscribe_filter(entries, patterns))


_HEADER_FIELDS = ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType"]


def entry_fault() -> Column:
    """Why a captured entry cannot be flattened into change envelopes; null when it can.

    Every header field must be filled, and each changed row of an insert, update
    or delete needs the image that its event type publishes, with named values.
    """
    missing = F.concat_ws(", ", *[
        F.when(F.col(c).isNull() | (F.col(c).cast("string") == ""), F.lit(c)) for c in _HEADER_FIELDS])
    event = F.lower("eventType")

    def damaged(row: Column) -> Column:
        image = F.when(event == "delete", row["before"]).otherwise(row["after"])
        return (row.isNull() | image.isNull() | (F.size(image) == 0)
                | F.exists(image, lambda pair: pair.isNull() | pair["name"].isNull()))

    changes_rows = event.isin("insert", "update", "delete")
    return F.nullif(F.concat_ws(
        "; ",
        F.when(missing != "", F.concat(F.lit("missing: "), missing)),
        F.when(changes_rows & (F.col("rows").isNull() | (F.size("rows") == 0)), F.lit("no changed rows")),
        F.when(changes_rows & F.exists("rows", damaged), F.lit("a changed row without a readable image")),
    ), F.lit(""))


def entry_rejects(entries: DataFrame, patterns: Iterable[str] = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Entries that cannot be flattened: their header fields and the reason.

    Transaction markers and entries of tables outside the subscription are no
    rejects.  An entry that does not name its table may belong to the subscription.
    """
    named = (F.col("schemaName") != "") & (F.col("tableName") != "")
    ours = ~F.coalesce(named, F.lit(False)) | subscription_match(patterns)
    return (drop_txn_markers(entries).filter(ours).withColumn("reason", entry_fault())
            .filter(F.col("reason").isNotNull()).drop("entryType", "rows"))


def route_by_table(changes: DataFrame, table: str = "order_goods") -> DataFrame:
    """One table's changes by exact name, whatever the schema and event type."""
    return changes.filter(F.col("tableName") == table)


def filter_dimensions(changes: DataFrame) -> DataFrame:
    """Changes to the five dimension tables."""
    return changes.filter(F.col("tableName").isin(DIMENSIONS))


def action() -> Column:
    """'upsert' for inserts and updates, 'delete' for deletes, null otherwise."""
    event = F.col("eventType")
    return F.when(event.isin("insert", "update"), F.lit("upsert")).when(event == "delete", F.lit("delete"))


def classify_action(changes: DataFrame) -> DataFrame:
    """Dimension changes with their action; other event types are dropped."""
    return (
        filter_dimensions(changes)
        .select("logfileName", "logfileOffset", "rowIndex", "tableName", action().alias("action"))
        .filter(F.col("action").isNotNull())
    )


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the row with the greatest log position, whatever its event type.

    A ``max_by`` aggregate: combined map-side, so a key changed very often is
    never gathered whole on one task.
    """
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), log_position()).alias("r")).select(key, "r.*")


def replay_dedup(changes: DataFrame) -> DataFrame:
    """One row per log position.

    Rows sharing a position are replays of one change, so which copy stays
    does not matter.  The de-duplication is a hash aggregate with a map-side
    combine, so a heavily replayed position never lands whole on one task.
    """
    return changes.dropDuplicates(POSITION_KEY)
