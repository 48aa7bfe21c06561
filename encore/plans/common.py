"""Shared pieces of the (spark, data_dir) entry points."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.session import run_dir
from encore.sources.schemas import SONG_DOC
from encore.sources.tables import read_table, scan_document_index, table_path

# Report date used when a job is run without one (the last day of play data).
DEFAULT_REPORT_DATE = "2024-04-30"


# Document indexes among the inputs; their columns must not depend on the documents at hand.
INDEX_SCHEMAS = {"song_docs": SONG_DOC}


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [
        scan_document_index(spark, table_path(data_dir, n), INDEX_SCHEMAS[n]) if n in INDEX_SCHEMAS else read_table(spark, data_dir, n)
        for n in names
    ]


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return run_dir(spark, job)


def sub(root: str, name: str) -> str:
    return os.path.join(root, name)
