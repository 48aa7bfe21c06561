"""Text export split by key: one folder per key, holding only the value lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text_by_key(df: DataFrame, key: str, value: str, path: str) -> None:
    """Writes ``value`` lines under ``<path>/<key>=<k>/``; the key is not repeated in lines."""
    df.select(df[value].alias("value"), df[key].alias(key)).write.mode("overwrite").partitionBy(key).text(path)


def read_text_by_key(spark: SparkSession, key: str, path: str) -> DataFrame:
    """Reads a keyed text export back as (key, value) with the key kept as text."""
    return spark.read.schema(f"value string, {key} string").text(path).select(key, "value")
