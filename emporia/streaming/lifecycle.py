"""Orders whose status takes a step that it should not, or that got stuck after payment.

The stream keeps a narrow log of status changes.  Findings are reported in a
step of their own after the stream has caught up, so late changes still count;
each finding is told once, also when a run that died is repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.operators import cdc, project
from emporia.plans.orders import orders_sql
from emporia.plans.rejects import change_rejects_by_source
from emporia.sources.tables import stream_table
from emporia.streaming import jobs, sinks
from emporia.streaming.work import new_work_dir

STUCK_MS = 7 * 24 * 3600 * 1000
REFUSED, UNPAID, CANCELLED, PAID, SHIPPED, RECEIVED = range(-3, 3)
STEPS = ((UNPAID, CANCELLED), (UNPAID, PAID), (PAID, CANCELLED), (PAID, SHIPPED), (SHIPPED, RECEIVED), (SHIPPED, REFUSED))
WAITING = (PAID, SHIPPED)  # what an order must not stay in for long

FINDING_KEY = ["kind", *cdc.POSITION_KEY]
FINDINGS = ("kind STRING, orderId BIGINT, fromStatus INT, toStatus INT, foundAt BIGINT, logfileName STRING, logfileOffset BIGINT,"
            " rowIndex INT")


def status_changes(changes: DataFrame) -> DataFrame:
    """The status that each readable orders change leaves; null after a deletion."""
    fields = ["orderId", "orderStatus", "eventType", "executeTime", *cdc.POSITION_KEY]
    orders = project.accepted(project.project_orders(changes), fields)
    status = F.when(F.col("eventType") != "delete", F.col("orderStatus")).cast("int")
    return orders.select("orderId", status.alias("status"), F.col("executeTime").alias("at"), *cdc.POSITION_KEY)


def findings(steps: DataFrame, now: int, stuck_ms: int = STUCK_MS) -> DataFrame:
    """Illegal steps and orders that waited longer than ``stuck_ms`` by ``now``.

    Changes with the same status form one stay.  Replays and the order of the
    rows do not matter.
    """
    in_order = Window.partitionBy("orderId").orderBy(log_position())
    once = cdc.replay_dedup(steps).withColumns({"before": F.lag("status").over(in_order), "first": F.row_number().over(in_order) == 1})
    stays = once.filter("first OR NOT status <=> before").withColumn("until", F.lead("at").over(in_order)).filter("status IS NOT NULL")
    allowed = F.struct("before", "status").isin([F.struct(F.lit(a), F.lit(b)) for a, b in STEPS])
    illegal = F.when(F.col("before").isNotNull() & ~allowed, F.struct(
        F.lit("illegal").alias("kind"), F.col("before").alias("fromStatus"), F.col("status").alias("toStatus"), F.col("at").alias("foundAt")))
    due = F.col("at") + stuck_ms
    stalled = F.when(F.col("status").isin(*WAITING) & (due < now) & (F.col("until").isNull() | (F.col("until") > due)), F.struct(
        F.lit("stalled").alias("kind"), F.col("status").alias("fromStatus"), F.lit(None).cast("int").alias("toStatus"), due.alias("foundAt")))
    found = stays.select("orderId", *cdc.POSITION_KEY, F.explode(F.array_compact(F.array(illegal, stalled))).alias("f"))
    return found.select("f.kind", "orderId", "f.fromStatus", "f.toStatus", "f.foundAt", *cdc.POSITION_KEY)


def run_status_changes(changes: DataFrame, work: str, once: bool = True):
    """Keeps the log of status changes under ``work/steps`` and the log's time under ``work/clock``; unreadable orders are rejected."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.append_parquet(status_changes(batch), f"{work}/steps", batch_id)
        sinks.append_parquet(batch.agg(F.max("executeTime").alias("at")), f"{work}/clock", batch_id)
        sinks.append_parquet(change_rejects_by_source(batch.filter("tableName = 'orders'"), ("orders",)), f"{work}/rejects", batch_id)

    return jobs.run(changes, process, f"{work}/checkpoint", once)


def report(spark: SparkSession, work: str, stuck_ms: int = STUCK_MS) -> None:
    """Appends the findings that were not told before to ``work/findings``.

    They are filed by the log's time, so a report that died is written again as a whole.
    """
    try:
        now = sinks.read_appended_parquet(spark, f"{work}/clock").agg(F.max("at")).first()[0]
    except AnalysisException:  # no batch yet
        return
    if now is None:
        return
    found = findings(sinks.read_appended_parquet(spark, f"{work}/steps"), now, stuck_ms)
    try:
        told = spark.read.schema(f"{FINDINGS}, batch_id BIGINT").parquet(f"{work}/findings").filter(F.col("batch_id") != now)
        found = found.join(told, FINDING_KEY, "left_anti")
    except AnalysisException:  # nothing was reported before
        pass
    sinks.append_parquet(found, f"{work}/findings", now)


def order_lifecycle(spark: SparkSession, base: str, stuck_ms: int = STUCK_MS) -> DataFrame:
    """Status steps that should not happen, and paid or shipped orders that did not move for ``stuck_ms``."""
    work = new_work_dir(spark, "order-lifecycle")
    run_status_changes(stream_table(spark, base, "change_rows"), work)
    report(spark, work, stuck_ms)
    return sinks.read_appended_parquet(spark, f"{work}/findings", FINDINGS)


# Stays, their steps and their lengths (DuckDB SQL).
ORDER_LIFECYCLE_SQL = f"""
WITH o AS (SELECT DISTINCT ON (fileNo, logfileOffset, rowIndex) * FROM (
  SELECT orderId, orderStatus AS s, eventType = 'delete' AS gone, executeTime AS ms, logfileName, logfileOffset, rowIndex,
         CAST(string_split(logfileName, '.')[-1] AS BIGINT) AS fileNo
  FROM ({orders_sql("eventType", "executeTime", "logfileName", "logfileOffset", "rowIndex")}) p)),
b AS (SELECT *, lag(s) OVER w AS ps, lag(gone) OVER w AS pg FROM o WINDOW w AS (PARTITION BY orderId ORDER BY fileNo, logfileOffset, rowIndex)),
e AS (SELECT *, lead(ms) OVER w AS ended FROM b WHERE gone OR pg IS NULL OR pg OR ps <> s
      WINDOW w AS (PARTITION BY orderId ORDER BY fileNo, logfileOffset, rowIndex))
SELECT 'illegal' AS kind, orderId, ps AS fromStatus, s AS toStatus, ms AS foundAt, logfileName, logfileOffset, rowIndex FROM e
WHERE NOT gone AND NOT pg AND (ps, s) NOT IN ((-2, -1), (-2, 0), (0, -1), (0, 1), (1, 2), (1, -3))
UNION ALL
SELECT 'stalled', orderId, s, NULL, ms + {STUCK_MS}, logfileName, logfileOffset, rowIndex FROM e
WHERE NOT gone AND s IN (0, 1) AND (ended IS NULL OR ended > ms + {STUCK_MS}) AND ms + {STUCK_MS} < (SELECT max(executeTime) FROM change_rows)
"""
