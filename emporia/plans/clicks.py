"""The click stream: access-log lines as 14 text columns with client place and time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.places import click_region
from emporia.functions.times import log_time_text
from emporia.operators import ingest, iprange
from emporia.plans.common import Warehouse
from emporia.schemas import CLICK_FIELDS, CLICK_WIDE_COLUMNS, CLICK_WIDE_FIELDS


def click_rows(lines: DataFrame, headers: bool = False) -> DataFrame:
    """Accepted access-log lines as the eleven click fields (and headers, if asked)."""
    structured = (ingest.ingest_access_log_headers if headers else ingest.ingest_access_log)(lines)
    return ingest.accepted(structured, ingest.CLICK_COLUMNS + (["extra_headers"] if headers else []))


def click_columns(clicks: DataFrame) -> DataFrame:
    """Rename the eleven structured fields to the wide names; place and time start empty."""
    extra = [c for c in clicks.columns if c not in CLICK_FIELDS]
    return clicks.select(
        *extra, *[F.col(a).alias(b) for a, b in zip(CLICK_FIELDS, CLICK_WIDE_FIELDS)],
        F.lit("").alias("province"), F.lit("").alias("city"), F.lit("").alias("timestamp"),
    )


def _tiles(wh: Warehouse) -> tuple[DataFrame, bool]:
    ranges = wh.table("ip_ranges")
    disjoint, broadcastable = iprange.inspect_ranges(ranges)
    return iprange.location_tiles(ranges, disjoint), broadcastable


def enrich_clicks(clicks: DataFrame, tiles: DataFrame, broadcast_tiles: bool = True) -> DataFrame:
    """The 14 wide click columns (extra input columns such as headers follow them)."""
    extra = [c for c in clicks.columns if c not in CLICK_FIELDS and c != "topic_offset"]
    # The time is read before the lookup, the place after it: all in one step, the generated code is too long to be compiled.
    wide = click_columns(clicks.drop("topic_offset")).withColumn("timestamp", log_time_text("requestTime"))
    located = iprange.lookup_ip_location(wide, F.col("ip"), tiles, country="_country", area="_area",
                                         broadcast=broadcast_tiles)
    province, city = click_region(F.col("_country"))
    return located.select(
        *CLICK_WIDE_FIELDS, province.alias("province"), city.alias("city"), "timestamp", *extra,
    )


def click_log_wide(spark: SparkSession, base: str) -> DataFrame:
    """Each matching access-log line as 14 text columns with client place and time."""
    wh = Warehouse(spark, base)
    return enrich_clicks(click_rows(wh.table("access_log")), *_tiles(wh))


def click_log_wide_headers(spark: SparkSession, base: str) -> DataFrame:
    """The wide click log for lines that may carry trailing quoted headers, keeping them."""
    wh = Warehouse(spark, base)
    rows = enrich_clicks(click_rows(wh.table("access_log"), headers=True),
                         *_tiles(wh))
    return rows.select(*CLICK_WIDE_COLUMNS, "extra_headers")


def click_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Access-log lines that do not match the log format."""
    return ingest.rejected(ingest.ingest_access_log(Warehouse(spark, base).table("access_log")))


def ingest_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Matching access-log lines as the eleven click fields."""
    return click_rows(Warehouse(spark, base).table("access_log"))


def ingest_access_log_headers(spark: SparkSession, base: str) -> DataFrame:
    """Access-log lines, trailing quoted headers allowed, as click fields and headers."""
    return click_rows(Warehouse(spark, base).table("access_log"), headers=True)


def project_click_columns(spark: SparkSession, base: str) -> DataFrame:
    """Click fields under their wide names, with empty place and time."""
    return click_columns(click_rows(Warehouse(spark, base).table("access_log")))


def normalize_log_time(spark: SparkSession, base: str) -> DataFrame:
    """Each click's logged time as wall-clock text ('' when unreadable)."""
    clicks = click_rows(Warehouse(spark, base).table("access_log"))
    return clicks.select("topic_offset", "requestTime", log_time_text("requestTime").alias("timestamp"))


def derive_referrer_domain(spark: SparkSession, base: str) -> DataFrame:
    """Each click's referrer with its host."""
    clicks = click_rows(Warehouse(spark, base).table("access_log"))
    return clicks.select("topic_offset", "referer", "refererDomain")


# The user-first access-log line, as RE2 reads it: user, host, logname, [time],
# "request", status, bytes, "referrer", "agent".
_LINE_RE2 = (r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" ([^ ]+) ([^ ]+) '
             r'"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"')
_TRAILING_RE2 = r'((?: "(?:[^"\\]|\\.)*")*)'
_HOST_RE2 = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def _structured_sql(headers: bool) -> str:
    pattern = _LINE_RE2 + (_TRAILING_RE2 if headers else "") + "$"
    g = {i: f"regexp_extract(value, '{pattern}', {i})" for i in range(1, 10)}
    if headers:
        # Group indexes stop at 9, so the trailing fields come from a pattern
        # whose leading groups do not capture.
        leading = re.sub(r"\((?!\?)", "(?:", _LINE_RE2)
        g[10] = f"regexp_extract(value, '{leading}{_TRAILING_RE2}$', 1)"
    req = f"NULLIF({g[5]}, '-')"
    part = lambda i: f"CASE WHEN len(string_split({req}, ' ')) = 3 THEN string_split({req}, ' ')[{i}] END"
    referer = f"NULLIF({g[8]}, '-')"
    extra = (f", regexp_extract_all({g[10]}, '\"((?:[^\"\\\\]|\\\\.)*)\"', 1) AS extra_headers" if headers else "")
    return f"""
SELECT topic_offset, NULLIF({g[1]}, '-') AS connectionClientUser, NULLIF({g[2]}, '-') AS connectionClientHost,
       {g[4]} AS requestTime, {part(1)} AS method, {part(2)} AS resolution, {part(3)} AS requestProtocol,
       NULLIF({g[6]}, '-') AS requestStatus, NULLIF({g[7]}, '-') AS responseBodyBytes, {referer} AS referer,
       NULLIF({g[9]}, '-') AS userAgent, NULLIF(regexp_extract({referer}, '{_HOST_RE2}', 1), '') AS refererDomain
       {extra}
FROM access_log WHERE regexp_full_match(value, '{pattern}')
"""


def _log_time_sql(column: str) -> str:
    return (f"COALESCE(strftime(try_strptime(substr({column}, 1, 20), '%d/%b/%Y:%H:%M:%S'), "
            f"'%Y-%m-%d %H:%M:%S'), '')")


# Access-log lines that match the format, as the eleven click fields (DuckDB SQL).
INGEST_ACCESS_LOG_SQL = _structured_sql(False)
INGEST_ACCESS_LOG_HEADERS_SQL = _structured_sql(True)

# Log times as wall-clock text, '' when unreadable (DuckDB SQL).
NORMALIZE_LOG_TIME_SQL = (f"SELECT topic_offset, requestTime, {_log_time_sql('requestTime')} AS timestamp "
                          f"FROM ({INGEST_ACCESS_LOG_SQL}) s")

# The referrer's host (DuckDB SQL).
DERIVE_REFERRER_DOMAIN_SQL = f"SELECT topic_offset, referer, refererDomain FROM ({INGEST_ACCESS_LOG_SQL}) s"

# The eleven fields under their wide names, with empty place and time (DuckDB SQL).
PROJECT_CLICK_COLUMNS_SQL = f"""
SELECT topic_offset, connectionClientUser AS uid, connectionClientHost AS ip, requestTime,
       method AS requestMethod, resolution AS requestUrl, requestProtocol, requestStatus AS responseStatus,
       responseBodyBytes, referer AS referrer, userAgent, refererDomain AS referDomain,
       '' AS province, '' AS city, '' AS timestamp
FROM ({INGEST_ACCESS_LOG_SQL}) s
"""


def _click_wide_sql(headers: bool) -> str:
    from emporia.plans.iptable import click_region_sql, ip_key_sql, ip_location_sql

    structured = INGEST_ACCESS_LOG_HEADERS_SQL if headers else INGEST_ACCESS_LOG_SQL
    keyed = f"SELECT *, {ip_key_sql('connectionClientHost')} AS ipKey FROM ({structured}) s"
    province, city = click_region_sql("country")
    return f"""
SELECT connectionClientUser AS uid, connectionClientHost AS ip, requestTime, method AS requestMethod,
       resolution AS requestUrl, requestProtocol, requestStatus AS responseStatus, responseBodyBytes,
       referer AS referrer, userAgent, refererDomain AS referDomain, {province} AS province, {city} AS city,
       {_log_time_sql('requestTime')} AS timestamp{', extra_headers' if headers else ''}
FROM ({ip_location_sql(keyed, 'ipKey', 'topic_offset')}) l
"""


# Each matching line as 14 text columns with client place and time (DuckDB SQL).
CLICK_LOG_WIDE_SQL = _click_wide_sql(False)
CLICK_LOG_WIDE_HEADERS_SQL = _click_wide_sql(True)
