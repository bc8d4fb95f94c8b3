"""Orders that were not paid in time, announced as messages.

A keyed table remembers when each order was first created and first paid, and
how far the log has come.  Both times are the smallest seen, so replays and late
rows leave the same state.  Announcing is a step of its own after the stream has
caught up: a payment that arrives late, but before the announcement, still counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import project
from emporia.plans.rejects import change_rejects_by_source
from emporia.sources.tables import stream_table
from emporia.streaming import jobs, sinks
from emporia.streaming.work import new_work_dir

DAY_MS = 24 * 3600 * 1000
MESSAGE = "orderId BIGINT, createdAt BIGINT, deadline BIGINT"


def times_table(path: str) -> sinks.KeyedTable:
    """Rows (kind, orderId, at): kind is created, paid, or clock for the latest time of the log."""
    return sinks.KeyedTable(path, ["kind", "orderId"], "position")


def order_times(changes: DataFrame) -> DataFrame:
    """What a batch of changes tells about creations, payments and the log's time.

    The greatest position wins in the table, so first times count backwards.
    """
    orders = project.accepted(project.project_orders(changes), ["orderId", "isPay", "eventType", "executeTime"])
    kinds = F.array_compact(F.array(F.when(F.col("eventType") == "insert", F.lit("created")),
                                    F.when(F.col("isPay") == 1, F.lit("paid"))))
    first = orders.select(F.explode(kinds).alias("kind"), "orderId", F.col("executeTime").alias("at"),
                          (-F.col("executeTime")).alias("position"))
    clock = changes.agg(F.max("executeTime").alias("at")).filter("at IS NOT NULL").select(
        F.lit("clock").alias("kind"), F.lit(0).cast("bigint").alias("orderId"), "at", F.col("at").alias("position"))
    return first.unionByName(clock)


def run_order_times(changes: DataFrame, work: str, once: bool = True):
    """Keeps the table of times under ``work/times`` current; unreadable orders go to ``work/rejects``."""
    table = times_table(f"{work}/times")

    def process(batch: DataFrame, batch_id: int) -> None:
        table.upsert(order_times(batch))
        sinks.append_parquet(change_rejects_by_source(batch.filter("tableName = 'orders'"), ("orders",)),
                             f"{work}/rejects", batch_id)

    return jobs.run(changes, process, f"{work}/checkpoint", once)


def overdue(times: DataFrame, now: int, timeout_ms: int = DAY_MS) -> DataFrame:
    """Orders whose deadline has passed by ``now`` without a payment up to it."""
    at = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("at")))
    orders = times.filter("kind != 'clock'").groupBy("orderId").agg(at("created").alias("createdAt"), at("paid").alias("paidAt"))
    deadline = F.col("createdAt") + timeout_ms
    return orders.withColumn("deadline", deadline).filter(
        (F.col("deadline") < now) & (F.col("paidAt").isNull() | (F.col("paidAt") > F.col("deadline")))
    ).select("orderId", "createdAt", "deadline")


def announce(spark: SparkSession, work: str, timeout_ms: int = DAY_MS) -> None:
    """Appends a JSON message under ``work/json`` for each overdue order that has none yet.

    Messages are filed by the log's time, so an announcement that died is written
    again as a whole when it is repeated.
    """
    times = times_table(f"{work}/times").read(spark)
    if times is None:
        return
    now = times.filter("kind = 'clock'").first()["at"]
    due = overdue(times, now, timeout_ms)
    try:
        told = spark.read.schema("value STRING, batch_id BIGINT").text(f"{work}/json").filter(F.col("batch_id") != now)
        due = due.join(told.select(F.from_json("value", MESSAGE)["orderId"].alias("orderId")), "orderId", "left_anti")
    except AnalysisException:  # nothing was announced before
        pass
    sinks.append_json(due, f"{work}/json", now)


def order_timeout(spark: SparkSession, base: str, timeout_ms: int = DAY_MS) -> DataFrame:
    """The messages about orders that were not paid within ``timeout_ms`` of their creation."""
    work = new_work_dir(spark, "order-timeout")
    run_order_times(stream_table(spark, base, "change_rows"), work)
    announce(spark, work, timeout_ms)
    return sinks.read_appended_json(spark, f"{work}/json", MESSAGE)
