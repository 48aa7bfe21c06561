"""Live top-10 billboard over the play stream.

Every micro-batch of messages is stamped with arrivals (``encore.streaming.arrivals``)
and then counted:

1. Plays per (5-minute window sliding by 1 minute, song name) are added to the
   windows that the batch before left open. An event counts only in windows that
   were still open when it arrived, with a watermark of 1 minute on event time.
2. Windows that the watermark has passed are closed: their top 10 is written and
   upserted into the board by rank.

All state and output of a batch lies in folders named by its id, and the batch
is committed last. A restart therefore repeats an interrupted batch from the
state of the one before it, and no window is lost, counted twice or changed. The
board is kept in two places written in turn, so stored boards do not pile up.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import billboard as bb
from encore.sources.topic import Topic
from encore.streaming.arrivals import LOG_SCHEMA, log_path, start_arrivals
from encore.streaming.sinks import batch_folder, replace_batch

BOARD_SCHEMA = "rankId int, songname string, clickTimes int, end_ms bigint, version bigint"
WINDOWS_SCHEMA = "w_start bigint, songname string, plays bigint, closed boolean"
TOP_SCHEMA = "startTime bigint, endTime bigint, rank int, songname string, clickTime int"


def _windows(root: str) -> str:
    return os.path.join(root, "windows")


def _board_folder(root: str, version: int) -> str:
    return os.path.join(root, "board", f"turn={version % 2}")


def update_board(spark: SparkSession, root: str, batch_id: int, plays: DataFrame | None, latest: datetime | None, top_n: int) -> None:
    """Adds the window counts ``plays`` to the open windows, closes those before ``latest`` and upserts the board.

    Without ``plays`` the input has ended and every open window closes.
    """
    counts = plays
    if batch_id:
        before = spark.read.schema(WINDOWS_SCHEMA).parquet(batch_folder(_windows(root), batch_id - 1))
        left_open = before.filter("not closed").drop("closed")
        counts = left_open if plays is None else left_open.unionByName(plays).groupBy("w_start", "songname").agg(F.sum("plays").alias("plays"))
    passed = F.unix_seconds(F.lit(latest).cast("timestamp")) - bb.WATERMARK_SECONDS
    closed = F.lit(True) if plays is None else F.coalesce(F.col("w_start") + bb.WINDOW_SECONDS <= passed, F.lit(False))
    replace_batch(counts.withColumn("closed", closed), _windows(root), batch_id)

    windows = spark.read.schema(WINDOWS_SCHEMA).parquet(batch_folder(_windows(root), batch_id))
    top_path = os.path.join(root, "window_top_n")
    replace_batch(bb.window_top_n(closed_windows(windows), top_n), top_path, batch_id)
    top = spark.read.schema(TOP_SCHEMA).parquet(batch_folder(top_path, batch_id))
    previous = spark.read.schema(BOARD_SCHEMA).parquet(_board_folder(root, batch_id - 1)).drop("version") if batch_id else None
    board = bb.merge_board(previous, top).withColumn("version", F.lit(batch_id).cast("bigint"))
    board.write.mode("overwrite").parquet(_board_folder(root, batch_id))


def closed_windows(windows: DataFrame) -> DataFrame:
    """Plays per closed window and song name; bounds in epoch milliseconds."""
    return windows.filter("closed").select(
        "songname",
        (F.col("w_start") * 1000).alias("startTime"),
        ((F.col("w_start") + bb.WINDOW_SECONDS) * 1000).alias("endTime"),
        F.col("plays").cast("int").alias("clickTime"),
    )


def start_billboard(
    spark: SparkSession, topic: Topic, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None, top_n: int = bb.TOP_N
):
    """Runs the billboard over a topic, from its checkpoint if there is one; by default a batch every 60 seconds."""

    def count(stamped: DataFrame, carried: datetime | None, batch_id: int) -> None:
        latest = max((t for t in (carried, stamped.agg(F.max("ts")).first()[0]) if t), default=None)
        update_board(spark, root, batch_id, bb.open_window_counts(stamped), latest, top_n)

    return start_arrivals(spark, topic, root, trigger or {"processingTime": "60 seconds"}, max_files_per_trigger, count)


def close_input(spark: SparkSession, root: str, top_n: int = bb.TOP_N) -> None:
    """Closes all windows at the end of a bounded input.

    It takes the place of the next batch. Should more input come after all, that
    batch replaces it and the windows count on.
    """
    try:
        last = spark.read.schema(f"{LOG_SCHEMA}, batch_id bigint").parquet(log_path(root)).agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return
    update_board(spark, root, last + 1, None, None, top_n)


def run_bounded(spark: SparkSession, topic: Topic, root: str, finish: bool = True, max_files_per_trigger: int | None = None) -> None:
    """Processes everything now in the topic; with ``finish`` the input is complete and all windows close."""
    start_billboard(spark, topic, root, {"availableNow": True}, max_files_per_trigger).awaitTermination()
    if finish:
        close_input(spark, root)


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The newer of the two stored boards, as served."""
    try:
        boards = spark.read.schema(BOARD_SCHEMA).parquet(os.path.join(root, "board"))
    except AnalysisException:
        boards = spark.createDataFrame([], BOARD_SCHEMA)
    newest = boards.agg(F.max("version")).first()[0]
    return bb.board_view(boards.filter(F.col("version").eqNullSafe(newest)))


def read_window_top_n(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{TOP_SCHEMA}, batch_id bigint").parquet(os.path.join(root, "window_top_n")).drop("batch_id")


def read_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return closed_windows(spark.read.schema(f"{WINDOWS_SCHEMA}, batch_id bigint").parquet(_windows(root)))


def read_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, how many events were older than the watermark when they arrived."""
    return spark.read.schema("batch_id bigint, late_events bigint").parquet(log_path(root))


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that were no JSON object, with their reason."""
    return spark.read.schema("offset bigint, value string, reason string, batch_id bigint").parquet(os.path.join(root, "rejects"))
