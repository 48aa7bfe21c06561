"""Reruns, replays and odd input: nothing is lost and nothing old comes back."""

import json

import pytest

from encore.functions.times import epoch_millis_text
from encore.operators.logs import payload_number
from encore.plans.catalog_feed import write_current_catalog
from encore.sinks.tables import replace_partition
from pyspark.sql import functions as F


def message(offset, key, op, song, image=True):
    body = {"op": op, "before": {"source_id": song}, "after": {"source_id": song, "name": f"n{offset}"} if image else None}
    return (offset, key, json.dumps(body))


SCHEMA = "msg_offset long, msg_key string, value string"


def test_messages_without_key_name_their_song(spark, tmp_path):
    feed = [message(1, None, "c", "a"), message(2, "b", "c", "b"), message(3, None, "d", "b", image=False), (4, "c", "null")]
    current = write_current_catalog(spark.createDataFrame(feed, SCHEMA), str(tmp_path / "catalog"))
    assert [(r.source_id, r.last_offset) for r in current.collect()] == [("a", 1)]


def test_older_message_does_not_bring_back_a_deleted_song(spark, tmp_path):
    first = spark.createDataFrame([message(1, "a", "c", "a"), message(5, "a", "d", "a", image=False)], SCHEMA)
    write_current_catalog(first, str(tmp_path / "one"))
    again = spark.createDataFrame([message(1, "a", "c", "a")], SCHEMA)
    stored = spark.read.parquet(str(tmp_path / "one"))
    assert write_current_catalog(again, str(tmp_path / "two"), stored).count() == 0


def test_empty_rerun_replaces_the_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "20240430"), (2, "20240430")], "n int, day string")
    assert replace_partition(rows, str(tmp_path / "t"), "day", "20240430").count() == 2
    assert replace_partition(rows.where("n > 5"), str(tmp_path / "t"), "day", "20240430").count() == 0


def test_whole_numbers_in_any_notation(spark):
    texts = ["30", "30.0", "2e2", "-7", "3.5", "x", "", None, "99999999999"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(payload_number(F.col("t"), "int")).collect()]
    assert got == [30, 30, 200, -7, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_event_time_text_is_utc_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(1710054000123,), (-1,), (253402300800000,)], "ms long")
        got = {r[0] for r in rows.select(epoch_millis_text(F.col("ms"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"2024-03-10 07:00:00", "1969-12-31 23:59:59", None}
