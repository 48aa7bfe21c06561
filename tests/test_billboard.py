"""Live billboard: late events per arrival, board upserts, and stream == batch."""

import pytest
from pyspark.sql import functions as F
from encore.operators.messages import play_message_key_value
from encore.sinks.topic import publish
from encore.sources.schemas import PLAY_EVENT
from encore.sources.topic import Topic
from encore.streaming import billboard
from encore.streaming.billboard import (
    read_board,
    read_late_events,
    read_rejects,
    read_window_counts,
    run_bounded,
)


def plays_df(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", "s", 1, 0, 1, 0, 0, 0, 0, name, 0, "o", f"2022-04-01 {t}") for i, (name, t) in rows], PLAY_EVENT
    )


def test_replay_in_batches(spark, tmp_path):
    batches = [
        [(1, ("a", "13:13:10")), (2, ("a", "13:13:50")), (3, ("b", "13:14:00"))],
        [(4, ("c", "13:16:30"))],
        [(5, ("b", "13:13:30")), (6, ("z", "13:05:00"))],
    ]
    topic = Topic("path", str(tmp_path / "topic"))
    for rows in batches:
        msgs = play_message_key_value(plays_df(spark, rows).withColumn("offset", F.substring("id", 2, 3).cast("bigint")), keep=["offset"])
        publish(msgs.coalesce(1), topic)
    # A message cut short, made up for this test.
    publish(spark.createDataFrame([(7, None, '{"id":')], "offset long, key string, value string").coalesce(1), topic)
    paths = str(tmp_path / "board")
    run_bounded(spark, topic, paths, finish=True, max_files_per_trigger=1)
    assert [(r["offset"], r["reason"]) for r in read_rejects(spark, paths).collect()] == [(7, "not_a_json_object")]
    assert sorted(r["late_events"] for r in read_late_events(spark, paths).collect()) == [0, 0, 0, 2]
    assert len(list((tmp_path / "board" / "board").iterdir())) == 2
    board = sorted(tuple(r) for r in read_board(spark, paths).collect())
    assert board == [(1, "c", 1, "2022-04-01 13:21:00"), (2, "c", 1, "2022-04-01 13:19:00"), (3, "c", 1, "2022-04-01 13:18:00")]
    counts = {(r["endTime"], r["songname"]): r["clickTime"] for r in read_window_counts(spark, paths).collect()}

    def end(hhmm):
        return int(spark.sql(f"select unix_seconds(timestamp'2022-04-01 {hhmm}:00')").first()[0]) * 1000

    assert counts[(end("13:14"), "a")] == 2 and (end("13:14"), "b") not in counts
    assert counts[(end("13:15"), "b")] == 1
    assert counts[(end("13:16"), "b")] == 2
    assert not any(name == "z" for _, name in counts)
