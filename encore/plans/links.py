"""Reports on the links between the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import links
from encore.plans.common import output_root, sub, tables
from encore.sinks.tables import overwrite_table


def write_broken_links(inputs: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Writes every id that points to nothing to the table ``broken_ids``; returns the counts per link."""
    ids = overwrite_table(links.linked_ids(inputs), sub(out_root, "linked_ids"))
    overwrite_table(links.broken_ids(ids), sub(out_root, "broken_ids"))
    return links.broken_links_report(ids)


def run_broken_links_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = dict(zip(links.LINK_TABLES, tables(spark, data_dir, *links.LINK_TABLES)))
    return write_broken_links(inputs, output_root(spark, "broken_links_report"))
