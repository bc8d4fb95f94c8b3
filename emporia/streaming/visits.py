"""Visits to the shop and daily traffic, both from small tables that the click stream leaves behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.times import log_time_text
from emporia.operators import ingest, iprange
from emporia.plans.clicks import NORMALIZE_LOG_TIME_SQL, enrich_clicks
from emporia.plans.clicks import INGEST_ACCESS_LOG_SQL as _LINES_SQL
from emporia.plans.common import Warehouse
from emporia.plans.rejects import message_rejects
from emporia.sources.tables import stream_table
from emporia.streaming import jobs, sinks
from emporia.streaming.work import new_work_dir

GAP_SECONDS = 30 * 60
HITS = "ip STRING, time STRING, topic_offset BIGINT, page STRING"
# Registers of a visitor sketch, as a power of two: a standard error of about 0.8 %.
SKETCH_SIZE = 14
HOURLY = "hour STRING, province STRING, city STRING, pageViews BIGINT, visitors BINARY"


def _seconds(time: Column) -> Column:
    """Seconds of a wall-clock text on a time line without zones."""
    return F.unix_seconds(F.to_timestamp_ltz(F.concat(time, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssxxx")))


def _join_visits(parts: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Joins parts of visits (begin and end as (second, offset), views, pages) that follow each other within ``gap``."""
    in_order = Window.partitionBy(*by).orderBy("begin")
    new = F.coalesce((F.col("begin.second") - F.lag("end.second").over(in_order) > gap).cast("int"), F.lit(1))
    parts = parts.withColumn("_new", new)
    parts = parts.withColumn("_visit", F.sum("_new").over(in_order))
    return parts.groupBy(*by, "_visit").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("views").alias("views"),
        F.min_by("entry", "begin").alias("entry"), F.max_by("exit", "end").alias("exit")).drop("_visit")


def sessions(hits: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per visit: a client's lines without a pause of more than ``gap`` seconds.

    Lines become visits within each day first, so an address that never pauses is
    spread over as many tasks as it has days; the few parts are then joined.
    """
    place = F.struct(_seconds(F.col("time")).alias("second"), "topic_offset", "time")
    views = hits.select("ip", F.substring("time", 1, 10).alias("day"), place.alias("begin"), place.alias("end"),
                        F.lit(1).cast("bigint").alias("views"), F.struct("page").alias("entry"), F.struct("page").alias("exit"))
    found = _join_visits(_join_visits(views, ["ip", "day"], gap), ["ip"], gap)
    return found.select("ip", F.col("begin.time").alias("sessionStart"), F.col("end.time").alias("sessionEnd"),
                        (F.col("end.second") - F.col("begin.second")).alias("durationSeconds"), F.col("views").alias("pageViews"),
                        F.col("entry.page").alias("entryPage"), F.col("exit.page").alias("exitPage"))


def run_hits(lines: DataFrame, work: str, once: bool = True):
    """Keeps the readable page views under ``work/hits``; lines that do not match go to ``work/rejects``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        structured = ingest.ingest_access_log(batch).persist()
        hits = ingest.accepted(structured, ingest.CLICK_COLUMNS).select(
            F.col("connectionClientHost").alias("ip"), log_time_text("requestTime").alias("time"), "topic_offset", F.col("resolution").alias("page"))
        sinks.append_parquet(hits.filter("ip IS NOT NULL AND time != ''"), f"{work}/hits", batch_id)
        sinks.append_parquet(message_rejects(ingest.rejected(structured), "click"), f"{work}/rejects", batch_id)
        structured.unpersist()

    return jobs.run(lines, process, f"{work}/checkpoint", once)


def click_sessions(spark: SparkSession, base: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Where each client came in, where it left, how long it stayed and how much it viewed."""
    work = new_work_dir(spark, "click-sessions")
    run_hits(stream_table(spark, base, "access_log"), work)
    return sessions(sinks.read_appended_parquet(spark, f"{work}/hits", HITS), gap)


def hourly_figures(clicks: DataFrame) -> DataFrame:
    """Page views per hour and place, with a sketch of the visitors that can be merged."""
    return clicks.groupBy(F.substring("timestamp", 1, 13).alias("hour"), "province", "city").agg(
        F.count("*").alias("pageViews"), F.hll_sketch_agg("ip", F.lit(SKETCH_SIZE)).alias("visitors"))


def daily_figures(hourly: DataFrame) -> DataFrame:
    """Page views and visitors per day and city, per day and province, and per day, from hourly figures alone."""
    days = hourly.withColumn("day", F.substring("hour", 1, 10))
    day, province, city = F.col("day"), F.col("province"), F.col("city")
    return days.groupingSets([[day, province, city], [day, province], [day]], day, province, city).agg(
        F.sum("pageViews").alias("pageViews"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors")).select(
        "day", "province", "city", "pageViews", "visitors")


def run_hourly(lines: DataFrame, ranges: DataFrame, work: str, once: bool = True):
    """Keeps hourly figures under ``work/hourly``; an hour that arrives in several batches has several rows, which add up."""
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    tiles = iprange.location_tiles(ranges, disjoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        clicks = ingest.accepted(ingest.ingest_access_log(batch), ingest.CLICK_COLUMNS)
        sinks.append_parquet(hourly_figures(enrich_clicks(clicks, tiles, broadcastable)), f"{work}/hourly", batch_id)

    return jobs.run(lines, process, f"{work}/checkpoint", once)


def traffic_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily page views and visitors by place, rolled up from stored hourly figures."""
    work = new_work_dir(spark, "traffic")
    run_hourly(stream_table(spark, base, "access_log"), Warehouse(spark, base).table("ip_ranges"), work)
    return daily_figures(sinks.read_appended_parquet(spark, f"{work}/hourly", HOURLY))


# Visits by a running count of pauses (DuckDB SQL).
CLICK_SESSIONS_SQL = f"""
WITH h AS (SELECT l.connectionClientHost AS ip, strptime(t.timestamp, '%Y-%m-%d %H:%M:%S') AS ts, t.timestamp, l.topic_offset, l.resolution
           FROM ({_LINES_SQL}) l JOIN ({NORMALIZE_LOG_TIME_SQL}) t USING (topic_offset)
           WHERE t.timestamp <> '' AND l.connectionClientHost IS NOT NULL),
p AS (SELECT *, coalesce(date_diff('second', lag(ts) OVER w, ts) > {GAP_SECONDS}, true) AS new FROM h WINDOW w AS (PARTITION BY ip ORDER BY ts, topic_offset)),
s AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY ip ORDER BY ts, topic_offset) AS visit FROM p)
SELECT ip, min(timestamp), max(timestamp), date_diff('second', min(ts), max(ts)), count(*),
       first(resolution ORDER BY ts, topic_offset), last(resolution ORDER BY ts, topic_offset)
FROM s GROUP BY ip, visit
"""

# The exact figures that the sketches estimate (DuckDB SQL over the rows of the wide click log).
EXACT_TRAFFIC_SQL = """
SELECT substr(timestamp, 1, 10) AS day, province, city, count(*) AS pageViews, count(DISTINCT ip) AS visitors
FROM ({clicks}) c GROUP BY GROUPING SETS ((day, province, city), (day, province), (day))
"""
