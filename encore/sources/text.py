"""Text-line sources with file name and line position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ordering import dense_sequence


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads text files as (log_file, line_no, line), line_no 1-based within each file.

    A file in a folder named ``log_file=<name>`` goes by that name, any other by
    its path. Line numbers come from each split's start offset and the position
    of the line within the split, so numbering needs no single-task pass over a
    file.
    """
    lines = spark.read.text(path, lineSep="\n")
    raw = lines.select(
        F.col("log_file" if "log_file" in lines.columns else "_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    # Within a split, monotonically_increasing_id follows the line order; splits
    # of one file are ordered by their start offset.
    numbered = dense_sequence(raw, ["_block", "_pos"], "line_no", partition_cols=("log_file",), bucket_rows=1 << 62)
    return numbered.select("log_file", "line_no", "line")
