"""One reject table for every feed: rows a job could not convert, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import ingest, project
from emporia.plans.common import Warehouse


def message_rejects(rejected: DataFrame, source: str) -> DataFrame:
    """Rejected messages in the shared reject layout (source, ref, reason)."""
    return rejected.select(F.lit(source).alias("source"), F.col("topic_offset").cast("string").alias("ref"),
                           "reason")


def rejected_changes(rejected: DataFrame) -> DataFrame:
    """Rejected changes in the shared reject layout, referenced as file:offset:rowIndex."""
    return rejected.select(
        F.col("tableName").alias("source"),
        F.concat_ws(":", "logfileName", F.col("logfileOffset").cast("string"),
                    F.col("rowIndex").cast("string")).alias("ref"),
        "reason",
    )


def change_rejects_by_source(changes: DataFrame, tables=("orders", "order_goods", "goods")) -> DataFrame:
    """The changes of some tables that cannot be projected."""
    return rejected_changes(project.change_rejects(changes.filter(F.col("tableName").isin(list(tables)))))


def stream_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Every feed's rejected rows in one table, with their source and reason."""
    wh = Warehouse(spark, base)
    return (
        message_rejects(ingest.rejected(ingest.ingest_cart_events(wh.table("cart_messages"))), "cart")
        .unionByName(message_rejects(ingest.rejected(ingest.ingest_comment_events(wh.table("review_messages"))),
                                     "review"))
        .unionByName(message_rejects(ingest.rejected(ingest.ingest_access_log(wh.table("access_log"))), "click"))
        .unionByName(change_rejects_by_source(wh.table("change_rows")))
    )
