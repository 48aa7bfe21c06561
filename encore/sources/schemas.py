"""Schemas of the raw inputs and of the play event."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 13 fields of a play event, in message order.
PLAY_EVENT = StructType(
    [
        StructField("id", StringType()),
        StructField("songid", StringType()),
        StructField("mid", LongType()),
        StructField("optrate_type", IntegerType()),
        StructField("uid", LongType()),
        StructField("consume_type", IntegerType()),
        StructField("play_time", IntegerType()),
        StructField("dur_time", IntegerType()),
        StructField("session_id", IntegerType()),
        StructField("songname", StringType()),
        StructField("pkg_id", IntegerType()),
        StructField("order_id", StringType()),
        StructField("datetimes", StringType()),
    ]
)
PLAY_FIELDS = [f.name for f in PLAY_EVENT.fields]

# Numeric play fields and their types, in the order they are validated.
PLAY_NUMERIC_FIELDS = [
    ("mid", "bigint"),
    ("optrate_type", "int"),
    ("uid", "bigint"),
    ("consume_type", "int"),
    ("play_time", "int"),
    ("dur_time", "int"),
    ("session_id", "int"),
    ("pkg_id", "int"),
]
PLAY_TEXT_FIELDS = ["songid", "songname", "order_id"]

# Raw song document fields (the catalog index and the change-feed images).
SONG_TEXT_FIELDS = [
    "source_id", "name", "other_name", "source", "album", "product", "language", "video_format",
    "post_time", "pinyin_first", "pinyin", "singer_info", "original_singer", "lyricist", "composer",
    "authorized_company", "publish_to",
]
SONG_INT_FIELDS = [
    "duration", "singing_type", "bpm", "star_level", "video_quality", "video_make", "video_feature",
    "lyric_feature", "image_quality", "subtitles_type", "audio_format", "original_sound_quality",
    "original_track_vol", "accompany_version", "accompany_quality", "acc_track_vol", "accompany_track",
    "width", "height", "video_resolution", "song_version", "status",
]
SONG_DOC = StructType(
    [StructField("doc_id", StringType())]
    + [StructField(n, StringType()) for n in SONG_TEXT_FIELDS]
    + [StructField(n, IntegerType()) for n in SONG_INT_FIELDS]
)
# A song image inside a change envelope has the raw fields but no doc_id.
SONG_IMAGE = StructType(
    [StructField(n, StringType()) for n in SONG_TEXT_FIELDS]
    + [StructField(n, IntegerType()) for n in SONG_INT_FIELDS]
)

ANNOTATED_DOC = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField(
            "entities",
            ArrayType(
                StructType(
                    [
                        StructField("id", LongType()),
                        StructField("label", StringType()),
                        StructField("start_offset", IntegerType()),
                        StructField("end_offset", IntegerType()),
                    ]
                )
            ),
        ),
        StructField(
            "relations",
            ArrayType(
                StructType(
                    [
                        StructField("from_id", LongType()),
                        StructField("to_id", LongType()),
                        StructField("type", StringType()),
                    ]
                )
            ),
        ),
    ]
)
