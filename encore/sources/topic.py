"""Topic sources: a Kafka topic, or a folder of message files standing in for one.

Messages have ``key`` and ``value`` text and an ``offset`` giving their order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "offset bigint, key string, value string"


@dataclass
class Topic:
    """A message topic: ``kind="kafka"`` (servers and topic name) or ``kind="path"`` (a folder)."""

    kind: str
    location: str
    name: str | None = None
    options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    if topic.kind == "kafka":
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.location)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
        return df.selectExpr("offset", "cast(key as string) key", "cast(value as string) value")
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic.location)


def stream_topic(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest message."""
    if topic.kind == "kafka":
        df = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.location)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
        return df.selectExpr("offset", "cast(key as string) key", "cast(value as string) value")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.location)
