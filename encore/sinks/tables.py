"""Warehouse and serving-table writers.

Every job replaces its output whole (or, for dated tables, the partition of
its date) and hands back a DataFrame that reads the written files, which also
cuts the lineage of the computation that produced them.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces a Parquet table whole and returns it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replaces only the partitions present in ``df`` (reruns for a date are idempotent)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_back(df, path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Replaces the partition ``column=value`` whole, also when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").parquet(os.path.join(path, f"{column}={value}"))
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Reads a written table with the writer's schema (partition values keep their type)."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


SERVED_SCHEMA = "number bigint, folder string"


def served_version(spark: SparkSession, location: str) -> tuple[int, str] | None:
    """(number, folder) of the version that readers of a serving table get; None before the first."""
    try:
        versions = spark.read.schema(SERVED_SCHEMA).parquet(os.path.join(location, "served"))
    except AnalysisException:
        return None
    newest = versions.agg(F.max(F.struct("number", "folder"))).first()[0]
    return newest and tuple(newest)


def swap_table(df: DataFrame, location: str) -> DataFrame:
    """Replaces a serving table whole: writes a new version beside the old one, then points readers to it.

    The pointer is a single small file that appears at once. Until then, and
    after a failed write, readers keep the old version. Old versions stay until
    the store's own retention removes them.
    """
    spark = df.sparkSession
    number, _ = served_version(spark, location) or (0, "")
    folder = f"version-{number + 1}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(os.path.join(location, folder))
    pointer = spark.range(0, 1, 1, 1).select(F.lit(number + 1).cast("bigint").alias("number"), F.lit(folder).alias("folder"))
    pointer.write.mode("append").parquet(os.path.join(location, "served"))
    return read_back(df, os.path.join(location, folder))


def read_serving_table(spark: SparkSession, location: str) -> DataFrame:
    """The served version of a table written by ``swap_table``."""
    current = served_version(spark, location)
    if current is None:
        raise FileNotFoundError(f"no table is served at {location}")
    return spark.read.parquet(os.path.join(location, current[1]))


@dataclass
class ServingTarget:
    """Where a serving copy of a result goes.

    ``kind="jdbc"`` replaces a relational table through Spark's JDBC writer;
    ``kind="path"`` swaps a Parquet table (used where no database exists).
    """

    kind: str
    location: str
    table: str | None = None
    properties: dict = field(default_factory=dict)


def publish_serving_table(df: DataFrame, target: ServingTarget, bounded: bool = False) -> DataFrame:
    """Replaces a serving table whole with ``df`` and returns it read back.

    For JDBC the table is truncated and refilled; a ``bounded`` result (a chart
    of at most a few dozen rows) is written from one task, so the refill is a
    single transaction. Larger results are written in parallel, one
    transaction per partition, with ``batchsize`` rows per round trip.
    """
    spark = df.sparkSession
    if target.kind == "jdbc":
        props = {"truncate": "true", "batchsize": "10000", **target.properties}
        out = df.coalesce(1) if bounded else df
        out.write.jdbc(target.location, target.table, mode="overwrite", properties=props)
        return spark.read.jdbc(target.location, target.table, properties=target.properties)
    if target.kind == "path":
        return swap_table(df.coalesce(1) if bounded else df, target.location)
    raise ValueError(f"unknown serving target kind: {target.kind}")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 10000) -> None:
    """Appends rows to a database table in batches of ``batchsize`` statements."""
    props = {"batchsize": str(batchsize), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
