"""Catalog sync: apply the song change feed to the song document index.

Every message with an after-image becomes one new document (updates append,
nothing is removed; op is not consulted). Per batch the job also counts
messages in, documents out and null messages, with in = out + null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.operators.changes import cdc_after_images
from encore.sources.topic import Topic, stream_topic
from encore.streaming.sinks import replace_batch

COUNTS_SCHEMA = "in_records bigint, out_records bigint, null_json bigint"


def sync_batch(index_path: str, metrics_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"), "value")
        # Counted while the documents are written, so the batch is read once.
        counts = Observation()
        replace_batch(cdc_after_images(changes, counts).select("msg_offset", "source_id", "after_json"), index_path, batch_id)
        found = batch.sparkSession.createDataFrame([counts.get], COUNTS_SCHEMA)
        replace_batch(found.coalesce(1), metrics_path, batch_id)

    return run


def start_catalog_sync(
    spark: SparkSession, feed: Topic, index_path: str, metrics_path: str, checkpoint: str, trigger: dict | None = None
):
    return (
        stream_topic(spark, feed)
        .writeStream.foreachBatch(sync_batch(index_path, metrics_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "120 seconds"}))
        .start()
    )


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    return spark.read.schema("msg_offset bigint, source_id string, after_json string, batch_id bigint").parquet(
        index_path
    ).drop("batch_id")


def read_sync_counts(spark: SparkSession, metrics_path: str) -> DataFrame:
    per_batch = spark.read.schema(f"{COUNTS_SCHEMA}, batch_id bigint").parquet(metrics_path)
    return per_batch.agg(*[F.sum(c).alias(c) for c in ["in_records", "out_records", "null_json"]])
