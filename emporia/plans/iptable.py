"""Jobs over the IP location table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.functions.places import cart_region, click_region
from emporia.operators import iprange
from emporia.plans.common import Warehouse


def clean_ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The range table with cleaned network labels."""
    return iprange.clean_ip_ranges(Warehouse(spark, base).table("ip_ranges"))


def format_ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The range table's bounds as dotted text."""
    return iprange.format_ip_ranges(Warehouse(spark, base).table("ip_ranges"))


def ip_ranges_by_place(spark: SparkSession, base: str, s: str = "浙江") -> DataFrame:
    """Ranges whose place or label contains ``s``."""
    return iprange.ip_ranges_by_place(Warehouse(spark, base).table("ip_ranges"), s)


def ip_range_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Inverted ranges and pairs of ranges sharing an address."""
    return iprange.ip_range_overlaps(Warehouse(spark, base).table("ip_ranges"))


def derive_click_region(spark: SparkSession, base: str) -> DataFrame:
    """Each range's place split into province and city by the click-log rule."""
    province, city = click_region("country")
    return Warehouse(spark, base).table("ip_ranges").select(
        "beginIp", "country", province.alias("province"), city.alias("city")
    )


def derive_cart_region(spark: SparkSession, base: str) -> DataFrame:
    """Each range's place split into province and city by the cart rule."""
    province, city = cart_region("country")
    return Warehouse(spark, base).table("ip_ranges").select(
        "beginIp", "country", province.alias("clientProvince"), city.alias("clientCity")
    )


# Range bounds as dotted text (DuckDB SQL).
FORMAT_IP_RANGES_SQL = """
SELECT beginIp, endIp,
       concat_ws('.', (beginIp >> 24) & 255, (beginIp >> 16) & 255, (beginIp >> 8) & 255, beginIp & 255)
         AS beginText,
       concat_ws('.', (endIp >> 24) & 255, (endIp >> 16) & 255, (endIp >> 8) & 255, endIp & 255) AS endText
FROM ip_ranges
"""


_WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def clean_area_sql(area: str) -> str:
    """SQL of the cleaned network label of ``area``."""
    return (f"CASE WHEN {area} IS NULL THEN '未知地区' WHEN trim({area}, {_WHITE}) = 'CZ88.NET' "
            f"THEN '本机或本网络' ELSE {area} END")


def dotted_sql(key: str) -> str:
    """SQL of the dotted text of an unsigned 32-bit key."""
    return f"concat_ws('.', ({key} >> 24) & 255, ({key} >> 16) & 255, ({key} >> 8) & 255, {key} & 255)"


def _split_sql(text: str, sep: str) -> str:
    return f"string_split(regexp_replace({text}, '({sep})+$', ''), '{sep}')"


def click_region_sql(country: str) -> tuple[str, str]:
    """SQL of (province, city) by the click-log rule."""
    pp, pc = _split_sql(country, "省"), _split_sql(country, "市")
    rc = _split_sql(f"{pp}[2]", "市")
    province = (f"CASE WHEN len({pp}) >= 2 THEN {pp}[1] || '省' WHEN len({pc}) >= 2 THEN {pc}[1] || '市' "
                f"ELSE {pc}[1] END")
    city = (f"CASE WHEN len({pp}) >= 2 THEN (CASE WHEN len({rc}) >= 2 THEN {rc}[1] || '市' ELSE {rc}[1] END) "
            f"WHEN len({pc}) >= 2 THEN {pc}[2] ELSE {pc}[1] END")
    return province, city


def cart_region_sql(country: str) -> tuple[str, str]:
    """SQL of (clientProvince, clientCity) by the cart rule."""
    pp, pc = _split_sql(country, "省"), _split_sql(country, "市")
    province = (f"CASE WHEN len({pp}) >= 2 THEN {pp}[1] || '省' WHEN len({pc}) >= 2 THEN {pc}[1] || '市' "
                f"ELSE {pc}[1] END")
    city = f"CASE WHEN len({pp}) >= 2 THEN {pp}[2] WHEN len({pc}) >= 2 THEN {pc}[2] ELSE '' END"
    return province, city


def ip_key_sql(ip: str) -> str:
    """SQL of the unsigned 32-bit key of a dotted IPv4 address (null when invalid)."""
    octet = [f"TRY_CAST(string_split({ip}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    valid = (f"regexp_full_match({ip}, '[0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}') AND "
             + " AND ".join(f"{o} <= 255" for o in octet))
    return f"CASE WHEN {valid} THEN {octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END"


def ip_location_sql(rows: str, key_column: str, id_column: str) -> str:
    """``rows`` with country and area of the range containing ``key_column`` (greatest beginIp wins)."""
    return f"""
SELECT x.*, COALESCE(m.country, '未知国家') AS country, COALESCE(m.area, '未知地区') AS area
FROM ({rows}) x LEFT JOIN (
  SELECT {id_column} AS mid, country, area FROM (
    SELECT y.{id_column}, r.country, {clean_area_sql('r.area')} AS area,
           row_number() OVER (PARTITION BY y.{id_column} ORDER BY r.beginIp DESC) AS rn
    FROM ({rows}) y JOIN ip_ranges r ON y.{key_column} BETWEEN r.beginIp AND r.endIp) z WHERE rn = 1
) m ON m.mid = x.{id_column}
"""


# Ranges with cleaned network labels (DuckDB SQL).
CLEAN_IP_RANGES_SQL = f"SELECT beginIp, endIp, country, {clean_area_sql('area')} AS area FROM ip_ranges"

# Ranges whose place or label contains '浙江' (DuckDB SQL).
IP_RANGES_BY_PLACE_SQL = f"""
SELECT {dotted_sql('beginIp')} AS beginText, {dotted_sql('endIp')} AS endText, country, area FROM ip_ranges
WHERE contains(country, '浙江') OR COALESCE(contains(area, '浙江'), false)
"""

_CLICK = click_region_sql("country")
_CART = cart_region_sql("country")
# Place text split by the click rule and by the cart rule (DuckDB SQL).
DERIVE_CLICK_REGION_SQL = f"SELECT beginIp, country, {_CLICK[0]} AS province, {_CLICK[1]} AS city FROM ip_ranges"
DERIVE_CART_REGION_SQL = (
    f"SELECT beginIp, country, {_CART[0]} AS clientProvince, {_CART[1]} AS clientCity FROM ip_ranges"
)
