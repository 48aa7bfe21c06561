"""Order-dependent scans that stay distributed: dense numbering and running maxima.

A global ``row_number()`` or running ``max()`` over one unpartitioned window
runs in a single task. Both scans here split the ordered input into buckets
of bounded size (the leading order columns plus ``last // bucket_rows``),
compute one small summary per bucket, take the prefix over the few bucket
summaries, and finish inside each bucket. No task ever holds more than one
bucket, even when one file or source holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET_ROWS = 1 << 20


def _bucketed(df: DataFrame, order_cols: list[str], bucket_rows: int) -> tuple[DataFrame, list[str]]:
    *prefix, last = order_cols
    keys = prefix + ["_bucket"]
    return df.withColumn("_bucket", F.floor(F.col(last) / F.lit(bucket_rows))), keys


def dense_sequence(
    df: DataFrame,
    order_cols: list[str],
    seq_col: str = "seq",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    partition_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Adds ``seq_col``: 1, 2, 3, ... in ``order_cols`` order, with no gaps.

    Numbering restarts for each value of ``partition_cols``. The last order
    column must be numeric (a line number or row index); rows equal in all
    order columns get distinct, arbitrary-but-adjacent numbers. Rows with a NULL
    in these columns are left out, and their numbers stay unused.
    """
    b, keys = _bucketed(df, list(partition_cols) + list(order_cols), bucket_rows)
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = b.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    # Each of these rows finds its bucket, so a left join changes no result, but lets Spark skip it where ``seq_col`` is not used.
    joined = placed.join(offsets, keys, "left")
    within = Window.partitionBy(*keys).orderBy(order_cols[-1])
    return joined.withColumn(seq_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint")).drop(
        "_bucket", "_offset"
    )


def running_max_before(
    df: DataFrame, order_cols: list[str], value_col: str, out_col: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among strictly earlier rows (NULL for none)."""
    b, keys = _bucketed(df, order_cols, bucket_rows)
    maxima = b.groupBy(*keys).agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select(*keys, F.max("_bmax").over(before).alias("_prior"))
    joined = b.join(prefix, keys, "inner")
    within = Window.partitionBy(*keys).orderBy(order_cols[-1]).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out_col, F.greatest(F.col("_prior"), F.max(value_col).over(within))).drop(
        "_bucket", "_prior"
    )


# File starts are sent to every task up to this many files; beyond it they are joined.
FILES_SENT_TO_TASKS = 100_000


def with_arrival_order(df: DataFrame, seq_col: str = "arrival") -> DataFrame:
    """Numbers the rows of a whole Parquet scan from 1 in storage order (file path, then row index).

    Each file knows the index of its rows, so only the row counts of the files
    are summed up and the rows stay where they are read.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = located.groupBy("_file").agg((F.max("_row") + 1).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    if len(df.inputFiles()) <= FILES_SENT_TO_TASKS:
        starts = F.broadcast(starts)
    return located.join(starts, "_file").withColumn(seq_col, F.col("_start") + F.col("_row") + 1).drop("_file", "_row", "_start")
