"""Play-event messages: encode events as JSON, decode messages back, drop null values.

A message value is a UTF-8 JSON object with the 13 event fields; NULL fields
are omitted, numbers are JSON numbers and text is JSON strings. Decoding
accepts whole numbers in any JSON notation (30, 30.0, 3e1) or quoted; a missing
key or a non-numeric number gives NULL, and a value that is not, as a whole, one
JSON object is a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.json_text import is_json_object, parsed_json_object
from encore.operators.logs import payload_digits
from encore.sources.schemas import PLAY_FIELDS, PLAY_NUMERIC_FIELDS

NUMERIC_TYPES = dict(PLAY_NUMERIC_FIELDS)


def encode_play_messages(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One JSON ``value`` per event (NULL fields omitted)."""
    return events.select(*(keep or []), F.to_json(F.struct(*PLAY_FIELDS)).alias("value"))


def drop_null_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("value").isNotNull())


def _texts(messages: DataFrame) -> DataFrame:
    return drop_null_messages(messages).withColumn("value", F.col("value").cast("string"))


def parse_play_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The event fields of every non-null message, with ``is_object``; ``value`` holds the message if it is a reject."""
    # A row of its own from the parsed message: a filter on it is not moved before the parsing, which would then be done twice.
    staged = _texts(messages).select("*", F.explode(parsed_json_object(F.col("value"), PLAY_FIELDS)).alias("_parsed"))
    staged = staged.withColumns({"is_object": F.col("_parsed.is_object"), "_raw": F.col("_parsed.fields")})
    # One rule over an array: written out for each field, it makes code too long for the JVM to compile.
    texts = F.array(*(F.col("_raw")[n] for n in NUMERIC_TYPES))
    # Where all are digits, as in nearly every message, the casts below suffice.
    all_digits = ~F.array_join(texts, ",").rlike("[^0-9,]")
    staged = staged.withColumn("_digits", F.when(all_digits, texts).otherwise(payload_digits(texts)))
    numbers = {n: F.col("_digits")[k].try_cast(t) for k, (n, t) in enumerate(NUMERIC_TYPES.items())}
    fields = [numbers.get(n, F.col("_raw")[n]).alias(n) for n in PLAY_FIELDS]
    return staged.select(*(keep or []), "is_object", F.when(~F.col("is_object"), F.col("value")).alias("value"), *fields)


def rejected_messages(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return parsed.filter("not is_object").select(*(keep or []), "value", F.lit("not_a_json_object").alias("reason"))


def decode_play_messages(messages: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(decoded events, rejects) from non-null message values."""
    parsed = parse_play_messages(messages, keep)
    # Rejects need none of the fields, which take most of the time.
    checked = _texts(messages).withColumn("is_object", is_json_object(F.col("value")))
    return parsed.filter("is_object").select(*(keep or []), *PLAY_FIELDS), rejected_messages(checked, keep)


def play_message_key_value(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unkeyed topic messages: NULL ``key`` and the JSON ``value``."""
    return encode_play_messages(events, keep).select(*(keep or []), F.lit(None).cast("string").alias("key"), "value")
