"""Play events appended to the analytic table, one batch write per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from encore.operators.messages import decode_play_messages
from encore.sources.schemas import PLAY_EVENT, PLAY_FIELDS
from encore.sources.topic import Topic, stream_topic
from encore.streaming.sinks import append_batch_jdbc, replace_batch


def olap_batch(table_path: str | None, jdbc: dict | None, rejects_path: str | None = None):
    """foreachBatch function; messages that cannot be decoded go to ``rejects_path`` if it is given."""

    def run(batch: DataFrame, batch_id: int) -> None:
        events, rejects = decode_play_messages(batch)
        if rejects_path:
            replace_batch(rejects, rejects_path, batch_id)
        events = events.select(*PLAY_FIELDS)
        if jdbc:
            append_batch_jdbc(events, jdbc["url"], jdbc["table"], batch_id, jdbc.get("properties"))
        else:
            replace_batch(events, table_path, batch_id)

    return run


def start_olap_append(
    spark: SparkSession, topic: Topic, checkpoint: str, table_path: str | None = None, jdbc: dict | None = None,
    trigger: dict | None = None, rejects_path: str | None = None,
):
    return (
        stream_topic(spark, topic)
        .writeStream.foreachBatch(olap_batch(table_path, jdbc, rejects_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


def read_olap_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(StructType(PLAY_EVENT.fields + [StructField("batch_id", LongType())])).parquet(table_path).select(*PLAY_FIELDS)
