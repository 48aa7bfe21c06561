"""Topic sinks: publish (key, value) messages to Kafka or to a message folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.sources.topic import Topic

ROW_GROUP_BYTES = 4 << 20


def publish(messages: DataFrame, topic: Topic) -> None:
    """Appends messages (``offset``, ``key``, ``value``) to a topic.

    Kafka assigns its own offsets; a message folder keeps the given ones.
    """
    if topic.kind == "kafka":
        (
            messages.selectExpr("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.location)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    # Small row groups, so that several tasks can read one file of a batch.
    messages.select("offset", "key", "value").write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(topic.location)
