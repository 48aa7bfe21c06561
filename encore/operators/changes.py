"""Song change-feed operators: after-images, quality counts and the latest catalog.

A change message's value is a JSON envelope ``{before, after, source, op,
ts_ms}``. The index keeps every after-image as a new document (updates append,
deletes are ignored); ``latest_catalog_with_deletes`` instead keeps the newest image per
song, deletes included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from encore.functions.json_text import is_json_object
from encore.sources.schemas import SONG_IMAGE

ENVELOPE_SCHEMA = "struct<op:string>"


def _envelope(changes: DataFrame) -> DataFrame:
    value = F.col("value")
    is_object = is_json_object(value)
    after = F.when(is_object, F.get_json_object(value, "$.after"))
    # get_json_object gives the text 'null' for an explicit null after-image.
    after = F.when(after.isNotNull() & (F.lower(F.trim(after)) != "null"), after)
    return changes.select(
        "*",
        is_object.alias("_is_object"),
        after.alias("after_json"),
        F.when(is_object, F.get_json_object(value, "$.op")).alias("op"),
    )


def cdc_after_images(changes: DataFrame, counts: Observation | None = None) -> DataFrame:
    """The after-image of every envelope that has one (op is not consulted).

    ``counts`` is filled with the quality counts while the images are written.
    """
    env = _envelope(changes)
    if counts:
        env = env.observe(counts, *quality_counts())
    env = env.filter(F.col("after_json").isNotNull() & F.col("after_json").startswith("{"))
    return env.select(
        "msg_offset",
        F.get_json_object("after_json", "$.source_id").alias("source_id"),
        "op",
        "after_json",
    )


def quality_counts() -> list[Column]:
    """Messages in, after-images out, and the rest (null, unparseable, deletes), as aggregates over parsed envelopes."""
    passed = F.col("after_json").isNotNull() & F.col("after_json").startswith("{")
    return [
        F.count(F.lit(1)).alias("in_records"),
        F.count_if(passed).alias("out_records"),
        F.count_if(~F.coalesce(passed, F.lit(False))).alias("null_json"),
    ]


def change_feed_quality_counts(changes: DataFrame) -> DataFrame:
    """Messages in, after-images out, and the rest (null, unparseable, deletes)."""
    return _envelope(changes).agg(*quality_counts())


def _song_messages(changes: DataFrame) -> DataFrame:
    """Parsed envelopes that name a song, as ``source_id``: the message key or, without one, the id in the images."""
    song = F.coalesce(
        "msg_key",
        F.get_json_object("after_json", "$.source_id"),
        F.get_json_object("value", "$.before.source_id"),
    )
    return _envelope(changes).filter("_is_object").withColumn("source_id", song).filter("source_id is not null")


def latest_catalog_with_deletes(changes: DataFrame) -> DataFrame:
    """Per song, its parsed message with the greatest offset, deletes included.

    Envelopes are reduced with ``max_by`` per key, so each song's history
    collapses map-side before the shuffle.
    """
    latest = _song_messages(changes).groupBy("source_id").agg(
        F.max("msg_offset").alias("last_offset"),
        F.max_by(F.struct("op", "after_json"), "msg_offset").alias("_last"),
    )
    return latest.select(
        "source_id", "last_offset", F.col("_last.op").alias("op"), F.col("_last.after_json").alias("after_json")
    )


def song_versions(changes: DataFrame) -> DataFrame:
    """Every version of every song with the time it was valid, and whether a later message ``ended`` it.

    Each message but a delete starts a version, and the song's next message ends
    it. Only offsets and times are put in order per song; the images join by offset.
    """
    messages = _song_messages(changes)
    committed = F.timestamp_millis(F.get_json_object("value", "$.source.ts_ms").try_cast("bigint"))
    slim = messages.select("source_id", "msg_offset", (~F.col("op").eqNullSafe("d")).alias("starts"), committed.alias("valid_from"))
    by_offset = Window.partitionBy("source_id").orderBy("msg_offset")
    so_far = by_offset.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = slim.select(
        "source_id",
        F.count_if("starts").over(so_far).cast("int").alias("version"),
        "msg_offset",
        "valid_from",
        F.lead("valid_from").over(by_offset).alias("valid_to"),
        F.lead("msg_offset").over(by_offset).isNotNull().alias("ended"),
        "starts",
    ).filter("starts")
    return versions.drop("starts").join(messages.select("msg_offset", "after_json"), "msg_offset")


def images_as_documents(images: DataFrame, id_col: str = "source_id") -> DataFrame:
    """Reads after-image JSON as raw song document fields (missing fields NULL)."""
    return images.select(
        F.col(id_col).alias("doc_id"), F.from_json("after_json", SONG_IMAGE).alias("_doc")
    ).select("doc_id", "_doc.*")
