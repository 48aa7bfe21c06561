"""Song catalog operators: clean raw index documents into the song dimension.

The song dimension has one row per catalog document with a song id. Stale
versions of a song (the index is append-only) stay as separate rows; use
``encore.operators.changes.latest_catalog`` for one row per current song.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import catalog as cat
from encore.functions.times import lenient_datetime_text

# Output columns of the song dimension, in table order.
SONG_DIMENSION_COLUMNS = [
    "NBR", "NAME", "SOURCE", "ALBUM", "PRDCT", "LANG", "VIDEO_FORMAT", "DUR", "SINGER1", "SINGER2",
    "SINGER1ID", "SINGER2ID", "MAC_TIME", "POST_TIME", "PINYIN_FST", "PINYIN", "SING_TYPE", "ORI_SINGER",
    "LYRICIST", "COMPOSER", "BPM_VAL", "STAR_LEVEL", "VIDEO_QLTY", "VIDEO_MK", "VIDEO_FTUR", "LYRIC_FTUR",
    "IMG_QLTY", "SUBTITLES_TYPE", "AUDIO_FMT", "ORI_SOUND_QLTY", "ORI_TRK", "ORI_TRK_VOL", "ACC_VER",
    "ACC_QLTY", "ACC_TRK_VOL", "ACC_TRK", "WIDTH", "HEIGHT", "VIDEO_RSVL", "SONG_VER", "AUTH_CO", "STATE",
    "PRDCT_TYPE",
]

# Dimension columns copied from a raw field of another name (ORI_TRK and
# ORI_TRK_VOL are crossed over in the warehouse's own layout and kept so).
RENAMED_RAW_FIELDS = {
    "SOURCE": "source", "PRDCT": "product", "LANG": "language", "VIDEO_FORMAT": "video_format",
    "DUR": "duration", "PINYIN_FST": "pinyin_first", "PINYIN": "pinyin", "SING_TYPE": "singing_type",
    "ORI_SINGER": "original_singer", "LYRICIST": "lyricist", "COMPOSER": "composer", "BPM_VAL": "bpm",
    "STAR_LEVEL": "star_level", "VIDEO_QLTY": "video_quality", "VIDEO_MK": "video_make",
    "VIDEO_FTUR": "video_feature", "LYRIC_FTUR": "lyric_feature", "IMG_QLTY": "image_quality",
    "SUBTITLES_TYPE": "subtitles_type", "AUDIO_FMT": "audio_format",
    "ORI_SOUND_QLTY": "original_sound_quality", "ORI_TRK": "original_track_vol",
    "ORI_TRK_VOL": "original_sound_quality", "ACC_VER": "accompany_version",
    "ACC_QLTY": "accompany_quality", "ACC_TRK_VOL": "acc_track_vol", "ACC_TRK": "accompany_track",
    "WIDTH": "width", "HEIGHT": "height", "VIDEO_RSVL": "video_resolution", "SONG_VER": "song_version",
    "STATE": "status",
}


def has_song_id(docs: DataFrame) -> DataFrame:
    """Keeps documents whose source_id is neither NULL nor ''."""
    return docs.filter(F.col("source_id").isNotNull() & (F.col("source_id") != ""))


def song_name(docs_name: Column, other_name: Column) -> Column:
    return F.coalesce(docs_name, other_name)


def project_song_catalog(docs: DataFrame) -> DataFrame:
    """Documents with a song id, with the renamed raw columns of the dimension."""
    return has_song_id(docs).select(
        "doc_id",
        F.col("source_id").alias("NBR"),
        song_name(F.col("name"), F.col("other_name")).alias("NAME"),
        F.lit(0).alias("MAC_TIME"),
        F.col("duration").alias("DUR"),
        F.col("status").alias("STATE"),
        F.col("original_track_vol").alias("ORI_TRK"),
        F.col("original_sound_quality").alias("ORI_TRK_VOL"),
    )


def clean_album_names(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", cat.album_name(F.col("album")).alias("ALBUM"))


def flatten_singers(docs: DataFrame) -> DataFrame:
    singers = cat.singer_fields(F.col("singer_info"))
    return docs.select("doc_id", *[singers[k].alias(k) for k in ["SINGER1", "SINGER1ID", "SINGER2", "SINGER2ID"]])


def extract_licensor(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", cat.licensor_name(F.col("authorized_company")).alias("licensor"))


def parse_publish_targets(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", cat.publish_targets(F.col("publish_to")).alias("PRDCT_TYPE"))


def normalize_release_times(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", lenient_datetime_text(F.col("post_time")).alias("POST_TIME"))


def song_dimension_columns(clean_licensor: bool = False) -> dict[str, Column]:
    """Column expressions of the 43-column dimension over raw song fields."""
    singers = cat.singer_fields(F.col("singer_info"))
    exprs: dict[str, Column] = {
        "NBR": F.col("source_id"),
        "NAME": song_name(F.col("name"), F.col("other_name")),
        "ALBUM": cat.album_name(F.col("album")),
        "MAC_TIME": F.lit(0),
        "POST_TIME": lenient_datetime_text(F.col("post_time")),
        "AUTH_CO": cat.licensor_name(F.col("authorized_company")) if clean_licensor else F.col("authorized_company"),
        "PRDCT_TYPE": cat.publish_targets(F.col("publish_to")),
        **singers,
    }
    for out, raw in RENAMED_RAW_FIELDS.items():
        exprs[out] = F.col(raw)
    return exprs


def song_dimension(docs: DataFrame, clean_licensor: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The cleaned 43-column song dimension (one row per document with a song id).

    ``clean_licensor`` replaces the raw licensor JSON in AUTH_CO with its name;
    ``keep`` carries extra input columns (such as doc_id) in front.
    """
    exprs = song_dimension_columns(clean_licensor)
    return has_song_id(docs).select(*(keep or []), *[exprs[c].alias(c) for c in SONG_DIMENSION_COLUMNS])
