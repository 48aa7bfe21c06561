"""Serving tables: readers always find one whole version."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from encore.sinks.tables import ServingTarget, publish_serving_table, read_serving_table, swap_table


def test_publishing_replaces_the_whole_table(spark, tmp_path):
    target = ServingTarget("path", str(tmp_path / "t"))
    first = spark.createDataFrame([(1, ""), (1, ""), (2, None)], "n int, text string")
    assert sorted(map(tuple, publish_serving_table(first, target).collect()), key=str) == [(1, ""), (1, ""), (2, None)]
    second = spark.createDataFrame([(3, "x")], "n int, text string")
    assert [tuple(r) for r in publish_serving_table(second, target, bounded=True).collect()] == [(3, "x")]
    assert publish_serving_table(second.limit(0), target).count() == 0


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    location = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_serving_table(spark, location)
    swap_table(spark.range(5), location)
    # Some tasks have written their rows when the last one fails.
    broken = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error(F.lit("made up"))))
    with pytest.raises(PySparkException):
        swap_table(broken.select(F.col("id").cast("long").alias("id")), location)
    assert read_serving_table(spark, location).count() == 5
    assert swap_table(spark.range(7), location).count() == 7


def test_a_result_can_replace_the_table_it_was_read_from(spark, tmp_path):
    location = str(tmp_path / "t")
    table = swap_table(spark.range(5), location)
    assert swap_table(table.union(table), location).count() == 10
