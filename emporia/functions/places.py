"""Splitting IP place text into province and city.

Place text is a province plus city ('浙江省杭州市'), a municipality plus
district ('北京市海淀区'), a province alone, or a foreign country.  Two rules
exist, one for the click log and one for carts; they differ in what they keep
of the city suffix and in what a text without a province gives.

A split cuts at every separator and then drops empty parts at the end only,
so trailing separators are stripped before splitting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the place text: province and city.
PROVINCE = "省"
CITY = "市"


def _parts(text: Column, sep: str) -> Column:
    """Split on every ``sep`` after dropping trailing separators."""
    return F.split(F.regexp_replace(text, f"({sep})+\\z", ""), sep)


def click_region(country: Column | str) -> tuple[Column, Column]:
    """(province, city) by the click-log rule."""
    text = F.col(country) if isinstance(country, str) else country
    by_province = _parts(text, PROVINCE)
    has_province = F.size(by_province) >= 2
    rest = _parts(F.get(by_province, 1), CITY)
    province_city = F.when(F.size(rest) >= 2, F.concat(F.get(rest, 0), F.lit(CITY))).otherwise(F.get(rest, 0))
    by_city = _parts(text, CITY)
    has_city = F.size(by_city) >= 2
    province = (
        F.when(has_province, F.concat(F.get(by_province, 0), F.lit(PROVINCE)))
        .when(has_city, F.concat(F.get(by_city, 0), F.lit(CITY)))
        .otherwise(F.get(by_city, 0))
    )
    city = F.when(has_province, province_city).when(has_city, F.get(by_city, 1)).otherwise(F.get(by_city, 0))
    return province, city


def cart_region(country: Column | str) -> tuple[Column, Column]:
    """(clientProvince, clientCity) by the cart rule."""
    text = F.col(country) if isinstance(country, str) else country
    by_province = _parts(text, PROVINCE)
    has_province = F.size(by_province) >= 2
    by_city = _parts(text, CITY)
    has_city = F.size(by_city) >= 2
    province = (
        F.when(has_province, F.concat(F.get(by_province, 0), F.lit(PROVINCE)))
        .when(has_city, F.concat(F.get(by_city, 0), F.lit(CITY)))
        .otherwise(F.get(by_city, 0))
    )
    city = (
        F.when(has_province, F.get(by_province, 1))
        .when(has_city, F.get(by_city, 1))
        .otherwise(F.lit(""))
    )
    return province, city
