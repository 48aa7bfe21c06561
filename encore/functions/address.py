"""Province and city inference from Chinese kiosk address text.

Rules are tried in a fixed order and use first occurrences of delimiter
characters in the whole address, with 0-based, end-exclusive bounds. Missing
or reversed bounds give '' instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Autonomous regions: full name in an address and the province short name.
AUTONOMOUS_REGIONS = [
    ("内蒙古自治区", "内蒙古"),
    ("宁夏回族自治区", "宁夏"),
    ("西藏自治区", "西藏"),
    ("广西壮族自治区", "广西"),
    ("新疆维吾尔自治区", "新疆"),
]
# Municipalities: full name in an address and the province short name.
MUNICIPALITIES = [("北京市", "北京"), ("上海市", "上海"), ("重庆市", "重庆"), ("天津市", "天津")]

PROVINCE = "省"
CITY = "市"
DISTRICT = "区"
COUNTY = "县"
PREFECTURE = "州"


def _index(a: Column, ch: str, from_index: Column | None = None) -> Column:
    """0-based first index of ``ch`` (at or after ``from_index``), -1 when absent."""
    if from_index is None:
        return F.instr(a, ch) - 1
    found = F.instr(a.substr(from_index + 1, F.length(a)), ch)
    return F.when((from_index >= 0) & (found > 0), from_index + found - 1).otherwise(F.lit(-1))


def _slice(a: Column, begin: Column, end: Column) -> Column:
    """a[begin:end] with Java bounds; '' when they are missing or reversed."""
    ok = (begin >= 0) & (end >= begin) & (end <= F.length(a))
    return F.when(ok, a.substr(begin + 1, end - begin)).otherwise(F.lit(""))


def _valid(begin: Column, end: Column, a: Column) -> Column:
    return (begin >= 0) & (end >= begin) & (end <= F.length(a))


def infer_province(addr: Column) -> Column:
    """Province short name from an address; '' when no rule applies or addr is NULL."""
    expr = None
    for full, short in AUTONOMOUS_REGIONS + MUNICIPALITIES:
        cond = addr.contains(full)
        expr = F.when(cond, F.lit(short)) if expr is None else expr.when(cond, F.lit(short))
    expr = expr.when(addr.contains(PROVINCE), F.substring_index(addr, PROVINCE, 1))
    return F.coalesce(expr.otherwise(F.lit("")), F.lit(""))


def infer_city(addr: Column) -> Column:
    """City or district from an address by region-specific delimiters; '' otherwise."""
    a = addr
    first_district = _index(a, DISTRICT)
    first_city = _index(a, CITY)
    first_county = _index(a, COUNTY)
    first_province = _index(a, PROVINCE)

    region_city = _slice(a, first_district + 1, first_city)
    region_ok = _valid(first_district + 1, first_city, a)
    # Xinjiang: failing the 市 rule, up to the next 区 after the first, else the next 州.
    next_district = _index(a, DISTRICT, first_district + 1)
    next_prefecture = _index(a, PREFECTURE, first_district + 1)
    xinjiang_city = (
        F.when(region_ok, region_city)
        .when(next_district >= 0, _slice(a, first_district + 1, next_district))
        .otherwise(_slice(a, first_district + 1, next_prefecture))
    )
    municipal_city = _slice(a, first_city + 1, first_district)
    after_city = a.substr(first_city + 2, F.length(a))
    chongqing_city = (
        F.when(after_city.contains(DISTRICT), municipal_city)
        .when(after_city.contains(COUNTY), _slice(a, first_city + 1, first_county))
        .otherwise(F.lit(""))
    )
    after_province = a.substr(first_province + 2, F.length(a))
    # The prefecture rule ends at the position of 州 within the text after 省,
    # used as an index into the whole address (so the name comes out short).
    province_city = (
        F.when(after_province.contains(CITY), _slice(a, first_province + 1, first_city))
        .when(after_province.contains(PREFECTURE), _slice(a, first_province + 1, F.instr(after_province, PREFECTURE) - 1))
        .otherwise(F.lit(""))
    )
    expr = (
        F.when(a.contains("内蒙古自治区") | a.contains("宁夏回族自治区") | a.contains("广西壮族自治区"), region_city)
        .when(a.contains("新疆维吾尔自治区"), xinjiang_city)
        .when(a.contains("北京市") | a.contains("上海市") | a.contains("天津市"), municipal_city)
        .when(a.contains("重庆市"), chongqing_city)
        .when(a.contains(PROVINCE), province_city)
        .otherwise(F.lit(""))
    )
    return F.coalesce(expr, F.lit(""))
