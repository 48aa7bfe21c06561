"""Catalog change-feed jobs (batch forms): after-images, counts, latest catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import changes
from encore.operators.songs import SONG_DIMENSION_COLUMNS, song_dimension
from encore.operators.statements import licensor_play_statement
from encore.plans.common import output_root, sub, tables
from encore.sinks.tables import overwrite_table


def merge_latest_catalog(current: DataFrame | None, new_changes: DataFrame) -> DataFrame:
    """Merges new change messages into a stored current catalog by song id.

    ``current`` holds (source_id, last_offset, op, after_json); the message
    with the greatest offset per song wins. Deletes stay in the stored table, so
    that an older message read again does not bring a song back.
    """
    incoming = changes.latest_catalog_with_deletes(new_changes)
    merged = incoming if current is None else current.unionByName(incoming)
    best = merged.groupBy("source_id").agg(F.max_by(F.struct("last_offset", "op", "after_json"), "last_offset").alias("_b"))
    return best.select("source_id", "_b.last_offset", "_b.op", "_b.after_json")


def write_current_catalog(changes_df: DataFrame, path: str, current: DataFrame | None = None) -> DataFrame:
    """Replaces the stored catalog at ``path`` and returns the songs that are not deleted."""
    stored = overwrite_table(merge_latest_catalog(current, changes_df), path)
    return stored.filter(~F.col("op").eqNullSafe("d"))


def catalog_song_dimension(current_catalog: DataFrame) -> DataFrame:
    """Song dimension rows of the current catalog, one per song."""
    docs = changes.images_as_documents(current_catalog)
    return song_dimension(docs).select(*SONG_DIMENSION_COLUMNS)


def run_cdc_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.cdc_after_images(tables(spark, data_dir, "song_changes")[0])


def run_change_feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_feed_quality_counts(tables(spark, data_dir, "song_changes")[0])


def run_catalog_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    (feed,) = tables(spark, data_dir, "song_changes")
    return write_current_catalog(feed, sub(output_root(spark, "catalog_latest_snapshot"), "current_catalog"))


def run_catalog_to_song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    (feed,) = tables(spark, data_dir, "song_changes")
    root = output_root(spark, "catalog_to_song_dimension")
    current = write_current_catalog(feed, sub(root, "current_catalog"))
    return overwrite_table(catalog_song_dimension(current), sub(root, "song_dimension"))


def write_song_history(changes_df: DataFrame, path: str) -> DataFrame:
    """Replaces the table of song versions and returns it read back."""
    return overwrite_table(changes.song_versions(changes_df), path)


def run_song_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    (feed,) = tables(spark, data_dir, "song_changes")
    history = write_song_history(feed, sub(output_root(spark, "song_catalog_history"), "song_versions"))
    return history.select("source_id", "version", "msg_offset", "valid_from", "valid_to", "after_json")


def run_licensor_play_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, feed = tables(spark, data_dir, "plays", "song_changes")
    history = write_song_history(feed, sub(output_root(spark, "licensor_play_statement"), "song_versions"))
    return licensor_play_statement(plays, history)
