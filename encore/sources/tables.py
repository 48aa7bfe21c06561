"""Table and document-index readers.

Inputs arrive as one Parquet dataset per table under a data folder
(``<data_dir>/<name>.parquet``), or as catalog tables by name. The document
index reader takes an explicit schema so that empty strings stay empty and no
column type depends on the data that happens to be present.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_catalog_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Reads a warehouse table registered in the session catalog."""
    return spark.table(f"{db}.{name}")


def scan_document_index(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Reads a document index as a table with an explicit schema.

    ``fmt`` is any Spark source (for example an Elasticsearch connector or
    ``json``); the schema is applied as given so empty strings stay ''.
    """
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(location)
