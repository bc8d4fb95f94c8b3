"""The review stream: reviews with a formatted time and the goods' name and shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.times import epoch_text
from emporia.operators import ingest, lookups
from emporia.plans.common import Warehouse
from emporia.schemas import COMMENTS_WIDE_COLUMNS


def review_events(messages: DataFrame) -> DataFrame:
    """Accepted review messages as eight typed columns and their offset."""
    return ingest.accepted(ingest.ingest_comment_events(messages), ingest.REVIEW_COLUMNS)


def enrich_reviews(reviews: DataFrame, goods: DataFrame, tz: str = "UTC",
                   broadcast_rows: int | None = lookups.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One lookup: goods name and shop id by the exact text of goodsId ('' and 0 on a miss)."""
    table = goods.select(F.col("goodsId").cast("string").alias("goodsText"), "goodsName", "shopId")
    step = lookups.attach_by_size(
        reviews.withColumnRenamed("goodsName", "_unused"), table, F.col("goodsId"), "goodsText",
        {"goodsName": "goodsName", "dimShopId": "shopId"},
        {"goodsName": lookups.GOODS_DEFAULT["goodsName"], "dimShopId": lookups.GOODS_DEFAULT["shopId"]},
        broadcast_rows,
    )
    return step.select(
        "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
        epoch_text("timestamp", tz).alias("createTime"), "goodsId", "goodsName",
        F.col("dimShopId").cast("bigint").alias("shopId"),
    ).select(*COMMENTS_WIDE_COLUMNS)


def comments_wide(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Each accepted review with its creation time and the goods name and shop."""
    wh = Warehouse(spark, base)
    return enrich_reviews(review_events(wh.table("review_messages")), wh.table("goods_snapshot"), tz,
                          wh.broadcast_rows)


def ingest_comment_events(spark: SparkSession, base: str) -> DataFrame:
    """Review JSON messages as typed columns; unreadable ones are left to the rejects."""
    return review_events(Warehouse(spark, base).table("review_messages"))


def comment_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Review messages that are not one JSON object or lack a readable score or time."""
    return ingest.rejected(ingest.ingest_comment_events(Warehouse(spark, base).table("review_messages")))


def _json_text(field: str) -> str:
    return f"json_extract_string(value, '$.{field}')"


def _json_integer(field: str, dtype: str) -> str:
    text = _json_text(field)
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {dtype}) END"


# Review messages that are one JSON object with a readable score and time (DuckDB SQL).
INGEST_COMMENT_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT topic_offset, {_json_text('userId')} AS userId, {_json_text('userName')} AS userName,
         {_json_text('orderGoodsId')} AS orderGoodsId, {_json_integer('starScore', 'INTEGER')} AS starScore,
         {_json_text('comments')} AS comments, {_json_text('assetsViedoJSON')} AS assetsViedoJSON,
         {_json_text('goodsId')} AS goodsId, {_json_integer('timestamp', 'BIGINT')} AS timestamp
  FROM review_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT') r
WHERE starScore IS NOT NULL AND timestamp IS NOT NULL
"""

# Each accepted review with its creation time and the goods name and shop (DuckDB SQL).
COMMENTS_WIDE_SQL = f"""
SELECT r.userId, r.userName, r.orderGoodsId, r.starScore, r.comments, r.assetsViedoJSON,
       strftime(make_timestamp(r.timestamp * 1000), '%Y-%m-%d %H:%M:%S') AS createTime, r.goodsId,
       CASE WHEN g.goodsId IS NULL THEN '' ELSE g.goodsName END AS goodsName,
       CASE WHEN g.goodsId IS NULL THEN 0 ELSE g.shopId END AS shopId
FROM ({INGEST_COMMENT_EVENTS_SQL}) r LEFT JOIN goods_snapshot g ON CAST(g.goodsId AS VARCHAR) = r.goodsId
"""
