"""Companion songs, chart moves and province charts, by brute force or worked by hand."""

import random
import re

import pytest
from encore.operators.charts import province_song_chart, song_chart_moves
from encore.operators.machines import machine_provinces

PLAY = "songid string, uid long, mid long, songname string, datetimes string"
DAY = "2024-04-30 10:00:00"


def test_chart_moves(spark):
    schema = "nbr string, name string, rank int"
    now = spark.createDataFrame([("a", "A", 1), ("a", "A live", 5), ("b", "B", 2), ("c", "C", 3), ("d", None, 4)], schema)
    before = spark.createDataFrame([("a", "A", 1), ("b", "B", 3), ("c", "C", 2), ("e", "E", 4), ("e", "E", 2)], schema)
    moves = {r.nbr: tuple(r)[1:] for r in song_chart_moves(now, before).collect()}
    assert moves == {
        "a": ("A", 1, 1, "same"), "b": ("B", 2, 3, "up"), "c": ("C", 3, 2, "down"), "d": (None, 4, None, "new"), "e": ("E", None, 2, "out")
    }


def test_machines_have_one_province(spark):
    loc = spark.createDataFrame(
        [(1, "湖南", "长沙", "x", "x", "", ""), (1, "北京", "朝阳", "x", "x", "", ""), (2, None, "长沙", "x", "x", "", ""), (5, "", "x", "x", "x", "", "")],
        "mid long, prvc string, cty string, addr string, addr_fmt string, rev_tm string, sale_tm string",
    )
    admin = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 99), (4, None)], "mid long, scene_prvc_id long")
    geo = spark.createDataFrame([(10, "province", "广东"), (11, "province", "云南"), (99, "city", "广州")], "geo_id long, level string, geo_name string")
    found = {r.mid: r.province for r in machine_provinces(loc, admin, geo).collect()}
    assert found == {1: "北京", 2: "云南"}


def test_province_chart(spark):
    rows = [
        ("a", 1, 1, "A", DAY), ("a", 1, 1, "A", DAY), ("a", 2, 2, "A live", DAY), ("a", None, 2, None, DAY),
        ("b", 1, 1, "B2", DAY), ("b", 1, 1, "B1", DAY), ("c", 3, 1, None, DAY), ("c", 3, 1, None, "2024-04-23 00:00:00"),
        ("c", 3, 1, None, "2024-04-22 23:59:59"), ("a", 1, None, "A", DAY), ("a", 1, 77, "A", DAY), (None, 1, 1, "N", DAY),
    ]
    provinces = spark.createDataFrame([(1, "湖南"), (2, "湖南"), (3, "北京")], "mid long, province string")
    chart = province_song_chart(spark.createDataFrame(rows, PLAY), provinces, "2024-04-30", k=2)
    assert sorted(map(tuple, chart.collect()), key=str) == sorted(
        [("湖南", 1, "a", "A", 4, 2), ("湖南", 2, "b", "B1", 2, 1), (None, 1, "a", "A", 2, 1)], key=str
    )
