"""Client-log ingestion jobs: logs to play events, rejects, the play index and the topic.

A day's lines are parsed once and the parse is written as a staging table;
rejects, numbered events, the play index and topic messages are all read
from it, so no step re-parses the logs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import charts as ch
from encore.operators import logs
from encore.operators.messages import play_message_key_value
from encore.plans.charts import write_chart, write_song_dimension, write_song_features
from encore.plans.common import DEFAULT_REPORT_DATE, output_root, sub, tables
from encore.sinks.tables import overwrite_partitions, overwrite_table, read_back, replace_partition
from encore.sinks.topic import publish
from encore.sources.schemas import PLAY_FIELDS
from encore.sources.text import scan_text_lines
from encore.sources.topic import Topic

DEFAULT_DAY = DEFAULT_REPORT_DATE.replace("-", "")


def parse_lines(lines: DataFrame, out_root: str, name: str) -> DataFrame:
    """Parses play lines once and stages the result."""
    parsed = logs.parse_play_payloads(logs.filter_log_by_type(lines))
    return overwrite_table(parsed, sub(out_root, f"parsed_{name}"))


def replace_days(rows: DataFrame, path: str, days: list[str]) -> DataFrame:
    """Replaces the ``day`` partitions of ``rows``; a stored day of ``days`` that has no rows any more is emptied."""

    def days_in(table: DataFrame) -> set[str]:
        return {r["day"] for r in table.select("day").distinct().collect()}

    try:
        stored = days_in(rows.sparkSession.read.schema(rows.schema).parquet(path))
    except AnalysisException:
        stored = set()
    emptied = stored & set(days) - days_in(rows) if stored else set()
    overwrite_partitions(rows, path, ["day"])
    for day in emptied:
        replace_partition(rows.limit(0), path, "day", day)
    return read_back(rows, path)


def days_of(files: DataFrame) -> list[str]:
    """The days with a log file, one per calendar day; ``files`` may hold a file in several rows."""
    return [r["day"] for r in files.select(logs.log_day(F.col("log_file")).alias("day")).distinct().collect() if r["day"]]


def write_rejects(parsed: DataFrame, out_root: str, days: list[str]) -> DataFrame:
    """Replaces the rejects of ``days``."""
    rejects = logs.play_log_rejects(parsed).withColumn("day", logs.log_day(F.col("log_file"))).filter("day != ''")
    return replace_days(rejects, sub(out_root, "play_log_rejects"), days)


def append_play_index(events: DataFrame, index_path: str, days: list[str]) -> DataFrame:
    """Adds the events of ``days`` to the play index, partitioned by day.

    The days' partitions are replaced, so rerunning a day or replaying a batch
    never stores an id twice, and a day that lost its events is emptied.
    """
    return replace_days(events.withColumn("day", F.regexp_extract("id", r"^mu_(\d{8})_", 1)), index_path, days)


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publishes events as unkeyed JSON messages, in id-number order."""
    offset = F.substring_index(F.col("id"), "_", -1).try_cast("bigint")
    publish(play_message_key_value(events.withColumn("offset", offset), keep=["offset"]), topic)


def play_log_ingest(lines: DataFrame, day: str, out_root: str, topic: Topic) -> DataFrame:
    """One day's logs to typed, numbered play events; rejects are written, events published."""
    parsed = parse_lines(logs.lines_of_day(lines, day), out_root, day)
    write_rejects(parsed, out_root, [day])
    index = append_play_index(logs.play_events(parsed, day), sub(out_root, "play_index"), [day])
    events = index.filter(F.col("day") == day).select(*PLAY_FIELDS)
    publish_events(events, topic)
    return events


def load_all_days(lines: DataFrame, days: list[str], out_root: str) -> tuple[DataFrame, DataFrame]:
    """The logs of all ``days`` into the play index and the rejects; returns the index and the parsed play lines."""
    parsed = parse_lines(lines, out_root, "all_days")
    write_rejects(parsed, out_root, days)
    return append_play_index(logs.play_events_all_days(parsed), sub(out_root, "play_index"), days), parsed


def play_log_backfill(spark: SparkSession, log_folder: str, out_root: str) -> DataFrame:
    """Loads all days of log text files into the play index and accounts for every line.

    One row per day with a log file: its files, and its lines in total, accepted
    into the index, rejected and skipped. A second run over the same files
    changes nothing.
    """
    lines = scan_text_lines(spark, log_folder)
    # Counted once: the days to load are those of the counted files.
    files = overwrite_table(logs.file_line_counts(lines), sub(out_root, "log_file_counts"))
    _, parsed = load_all_days(lines, days_of(files), out_root)
    read = logs.line_counts(files)
    played = parsed.groupBy(logs.log_day(F.col("log_file")).alias("day")).agg(
        F.count_if(F.col("status") == "ok").alias("accepted"), F.count_if(F.col("status") == "rejected").alias("rejected")
    )
    counts = read.filter("day != ''").join(played, "day", "left").na.fill(0)
    return overwrite_table(counts.select("day", "files", "lines", "accepted", "rejected", "skipped"), sub(out_root, "backfill_counts"))


def logs_to_charts(lines: DataFrame, docs: DataFrame, report_date, out_root: str) -> DataFrame:
    """Every day's logs to the play index, then features and the 7-day song chart for D."""
    plays = load_all_days(lines, days_of(lines), out_root)[0].select(*PLAY_FIELDS)
    dim = write_song_dimension(docs, out_root)
    feats = write_song_features(dim, plays, report_date, out_root)
    return write_chart(ch.song_chart_7d(feats, report_date), "song_7", report_date, out_root, None)


# ---------------------------------------------------------------- entry points


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "client_logs")[0]


def run_filter_log_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.filter_log_by_type(_lines(spark, data_dir)).select("log_file", "line_no", "payload")


def run_parse_play_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_play_payloads(logs.filter_log_by_type(_lines(spark, data_dir))).drop("line", "time_field")


def run_assign_event_ids(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    parsed = logs.parse_play_payloads(logs.filter_log_by_type(logs.lines_of_day(_lines(spark, data_dir), day)))
    return logs.assign_event_ids(parsed.filter(F.col("status") == "ok"), day).select("log_file", "line_no", "id")


def run_play_log_rejects(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    root = output_root(spark, "play_log_rejects")
    parsed = parse_lines(logs.lines_of_day(_lines(spark, data_dir), day), root, day)
    return write_rejects(parsed, root, [day]).filter(F.col("day") == day).drop("day")


def run_play_log_ingest(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    root = output_root(spark, "play_log_ingest")
    return play_log_ingest(_lines(spark, data_dir), day, root, Topic("path", sub(root, "play_topic")))


def run_play_index_append(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Ingests a day twice into one index; the second run replaces the first."""
    root = output_root(spark, "play_index_append")
    topic = Topic("path", sub(root, "play_topic"))
    play_log_ingest(_lines(spark, data_dir), day, root, topic)
    return play_log_ingest(_lines(spark, data_dir), day, root, topic)


def run_logs_to_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, docs = tables(spark, data_dir, "client_logs", "song_docs")
    return logs_to_charts(lines, docs, DEFAULT_REPORT_DATE, output_root(spark, "logs_to_charts"))
