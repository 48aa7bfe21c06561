"""Client-log ingestion: keep play lines, parse payloads, number events, quarantine rejects.

A log line is ``time_ms&host&message_type&json_payload[&...]``. Only the
song-play message type is ingested. Bad play lines are not fatal: each goes to
a rejects output with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.json_text import is_json_object
from encore.functions.times import epoch_millis_text
from encore.operators.ordering import dense_sequence
from encore.sources.schemas import PLAY_FIELDS, PLAY_NUMERIC_FIELDS, PLAY_TEXT_FIELDS

# Message type of a song-play request in the client log.
PLAY_MESSAGE_TYPE = "MINIK_CLIENT_SONG_PLAY_OPERATE_REQ"
FIELD_SEPARATOR = "&"
# Numeric payload fields in the order they are validated for the reject reason.
VALIDATION_ORDER = ["mid", "uid", "optrate_type", "consume_type", "play_time", "dur_time", "session_id", "pkg_id"]
INTEGER_TEXT = r"^-?\d+$"
PLAIN_DIGITS = r"^(0|[1-9]\d{0,17})\z"
JSON_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
PAYLOAD_SCHEMA = "struct<" + ",".join(f"`{n}`:string" for n in PLAY_TEXT_FIELDS + [n for n, _ in PLAY_NUMERIC_FIELDS]) + ">"


def log_fields(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR, -1)


def lines_of_day(lines: DataFrame, day: str) -> DataFrame:
    """Lines whose log file path holds the folder ``/<day>/``."""
    return lines.filter(F.col("log_file").contains(f"/{day}/"))


def filter_log_by_type(lines: DataFrame, message_type: str = PLAY_MESSAGE_TYPE) -> DataFrame:
    """Lines whose field 2 equals ``message_type``; ``payload`` is field 3 (NULL if absent)."""
    fields = log_fields(F.col("line"))
    return lines.filter(F.try_element_at(fields, F.lit(3)) == message_type).select(
        "log_file",
        "line_no",
        "line",
        F.try_element_at(fields, F.lit(1)).alias("time_field"),
        F.try_element_at(fields, F.lit(4)).alias("payload"),
    )


def typed_number(text: Column, sql_type: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("decimal(38,6)"))


def _whole_digits(value: Column) -> Column:
    return F.when(value == F.floor(value), value.cast("decimal(38,0)").cast("string"))


def payload_number(text: Column, sql_type: str) -> Column:
    """A whole JSON number in any notation (30, 30.0, 2e2), or quoted digits; else NULL."""
    return _whole_digits(_decimal(text)).try_cast(sql_type)


def payload_digits(texts: Column) -> Column:
    """For an array of texts, the digits of those that ``payload_number`` accepts, in plain notation; NULL for the others."""

    def digits(text: Column) -> Column:
        # Nearly all numbers are plain digits already; decimals are only for the others.
        other = F.transform(F.array(_decimal(text)), _whole_digits)[0]
        return F.when(text.rlike(PLAIN_DIGITS), text).otherwise(other)

    return F.transform(texts, digits)


def parse_play_payloads(typed: DataFrame) -> DataFrame:
    """Parses payloads into typed play fields with ``status`` and ``reason``.

    Numbers may be JSON numbers or quoted digits. A missing payload, a value
    that is not a JSON object, or a missing or non-numeric number rejects the
    line (typed fields NULL).
    """
    raw = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    staged = typed.withColumn("_raw", raw).withColumn("_is_object", is_json_object(F.col("payload")))
    numbers = {name: payload_number(F.col("_raw")[name], t) for name, t in PLAY_NUMERIC_FIELDS}
    reason = F.when(F.col("payload").isNull(), F.lit("no_payload")).when(~F.col("_is_object"), F.lit("bad_json"))
    for name in VALIDATION_ORDER:
        reason = reason.when(numbers[name].isNull(), F.lit(f"bad_number:{name}"))
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    typed_cols = []
    for name in ["songid", "mid", "optrate_type", "uid", "consume_type", "play_time", "dur_time", "session_id", "songname", "pkg_id", "order_id"]:
        value = numbers[name] if name in numbers else F.col("_raw")[name]
        typed_cols.append(F.when(ok, value).alias(name))
    return staged.select(
        "log_file",
        "line_no",
        "line",
        "time_field",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *typed_cols,
    )


def assign_event_ids(accepted: DataFrame, day: str) -> DataFrame:
    """Numbers accepted lines ``mu_<day>_<n>`` densely in (log_file, line_no) order."""
    numbered = dense_sequence(accepted, ["log_file", "line_no"], "_n")
    return numbered.withColumn("id", F.concat(F.lit(f"mu_{day}_"), F.col("_n").cast("string"))).drop("_n")


def play_events(parsed: DataFrame, day: str) -> DataFrame:
    """Accepted lines as 13-field play events with ids and event time from field 0."""
    numbered = assign_event_ids(parsed.filter(F.col("status") == "ok"), day)
    millis = typed_number(F.col("time_field"), "bigint")
    return numbered.withColumn("datetimes", epoch_millis_text(millis)).select(*PLAY_FIELDS)


def play_log_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "rejected").select("log_file", "line_no", "line", "reason")


def log_day(log_file: Column) -> Column:
    """The day folder (yyyyMMdd) in a log file's path, empty without one."""
    return F.regexp_extract(log_file, r"/(\d{8})/", 1)


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per log file: lines, and lines skipped as blank or of another message type."""
    is_play = F.coalesce(F.try_element_at(log_fields(F.col("line")), F.lit(3)) == PLAY_MESSAGE_TYPE, F.lit(False))
    return lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~is_play).alias("skipped"))


def line_counts(files: DataFrame) -> DataFrame:
    """Per day: log files, and their lines and skipped lines as counted by ``file_line_counts``."""
    return files.groupBy(log_day(F.col("log_file")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("skipped").alias("skipped")
    )


def play_events_all_days(parsed: DataFrame) -> DataFrame:
    """Accepted events of every day folder at once, each day numbered from 1."""
    ok = parsed.filter(F.col("status") == "ok").withColumn("_day", log_day(F.col("log_file")))
    ok = ok.filter(F.col("_day") != "")
    numbered = dense_sequence(ok, ["log_file", "line_no"], "_n", partition_cols=("_day",))
    millis = typed_number(F.col("time_field"), "bigint")
    return numbered.withColumn("id", F.concat(F.lit("mu_"), F.col("_day"), F.lit("_"), F.col("_n").cast("string"))).withColumn(
        "datetimes", epoch_millis_text(millis)
    ).select(*PLAY_FIELDS)
