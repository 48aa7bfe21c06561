"""Per-song play features over trailing day horizons ending at a report date D.

A horizon of ``n`` days covers the dates D-n .. D inclusive (so 7 spans 8
dates and 0 is D alone). Plays whose ``datetimes`` does not parse count
nowhere. Plays are read once. Each becomes a few (kind, value) entries: its day,
its user and its order. These are reduced to one row per song, kind and value
with its latest date, combined before the shuffle, and that answers every count,
peak and exact distinct count of every horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.times import event_day


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _day_bounds(report_date: str | dt.date, n: int) -> tuple[str, str, str]:
    d = as_date(report_date)
    return (d - dt.timedelta(days=n)).isoformat(), d.isoformat(), (d + dt.timedelta(days=1)).isoformat()


def plays_in_horizon(plays: DataFrame, report_date: str | dt.date, n: int) -> DataFrame:
    """Plays dated D-n .. D, with their ``day``.

    The string range on ``datetimes`` is a superset of the exact parsed-date
    test (the parse is strict and the text sorts like the time), so it is
    pushed down to the Parquet scan and prunes row groups; the exact test
    follows.
    """
    lo, d, hi = _day_bounds(report_date, n)
    text = F.col("datetimes")
    return (
        plays.filter((text >= F.lit(lo)) & (text < F.lit(hi)))
        .withColumn("day", event_day(text))
        .filter(F.col("day").between(F.lit(lo).cast("date"), F.lit(d).cast("date")))
    )


def filter_trailing_days(plays: DataFrame, report_date: str | dt.date, n: int) -> DataFrame:
    """Plays dated D-n .. D inclusive; repeated rows stay; columns unchanged."""
    return plays_in_horizon(plays, report_date, n).drop("day")


def _in_horizon(report_date: str | dt.date, n: int) -> Column:
    lo, _, _ = _day_bounds(report_date, n)
    return F.col("day") >= F.lit(lo).cast("date")


def _entries(report_date: str | dt.date, by_name: bool, by_song: bool) -> Column:
    """What a play adds to its song (``daily`` false) and, on day D, to its song under the logged name."""

    def entries(daily: bool) -> Column:
        kinds = [("day", F.col("day").cast("string")), ("user", F.col("uid").cast("string")), ("order", F.col("order_id"))]
        name = F.col("songname") if daily else F.lit(None).cast("string")
        return F.array(*[F.struct(F.lit(daily).alias("daily"), name.alias("songname"), F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds])

    today = F.when(_in_horizon(report_date, 0), entries(True)).otherwise(F.slice(entries(True), 1, 0))
    return F.concat(*([entries(False)] if by_song else []), *([today] if by_name else []))


def _measures(plays: DataFrame, report_date, horizons: list[tuple[str, int]], by_name: bool = False, by_song: bool = True) -> DataFrame:
    """Per (songid, daily, songname) and horizon: plays, users, orders and those of the busiest day."""
    widest = max(n for _, n in horizons)
    played = plays_in_horizon(plays, report_date, widest).filter(F.col("songid").isNotNull())
    entries = played.select("songid", "day", F.explode(_entries(report_date, by_name, by_song)).alias("e")).select("songid", "day", "e.*")
    # A NULL user or order still stands for a play, but is no value of its own.
    values = entries.filter("value is not null").groupBy("songid", "daily", "songname", "kind", "value").agg(
        F.max("day").alias("day"), F.count(F.lit(1)).alias("n")
    )
    measures = []
    for label, n in horizons:
        here = _in_horizon(report_date, n)
        on_day = F.when(here & (F.col("kind") == "day"), F.col("n"))
        measures += [
            F.sum(on_day).alias(f"plays_{label}"),
            F.max(on_day).alias(f"MAX_{label}_DAYCOUNT"),
            F.count_if(here & (F.col("kind") == "user")).alias(f"users_{label}"),
            F.count_if(here & (F.col("kind") == "order")).alias(f"orders_{label}"),
        ]
    return values.groupBy("songid", "daily", "songname").agg(*measures)


def _named(label: str) -> list[Column]:
    """A horizon's counts under their feature names; all NULL without a play in it."""
    played = F.col(f"plays_{label}").isNotNull()
    return [
        F.when(played, F.lit(0)).cast("int").alias(f"RCT_{label}_SUPP_CNT"),
        F.col(f"plays_{label}").alias(f"RCT_{label}_OrderTimes"),
        F.when(played, F.col(f"users_{label}")).alias(f"RCT_{label}_UID_CNT"),
        F.when(played, F.col(f"orders_{label}")).alias(f"RCT_{label}_ORDR_CNT"),
    ]


def song_daily_stats(plays: DataFrame, report_date: str | dt.date, by_name: bool = True) -> DataFrame:
    """Per (songid, songname) on day D: plays, distinct users, distinct orders, support 0.

    ``by_name=False`` groups by song id alone (one row per song).
    """
    if not by_name:
        return song_trailing_stats(plays, report_date, [DAY])
    found = _measures(plays, report_date, [DAY], by_name=True, by_song=False)
    return found.select(F.col("songid").alias("NBR"), "songname", *_named("1"))


DAY = ("1", 0)
HORIZONS = [("7", 7), ("30", 30)]


def song_horizon_stats(plays: DataFrame, report_date: str | dt.date, horizons=HORIZONS) -> DataFrame:
    """Per song id: plays, distinct users, distinct orders and the daily peak per horizon.

    One row per song with a play in the widest horizon; a horizon without
    plays gives NULL for all of its measures.
    """
    found = _measures(plays, report_date, horizons)
    named = [column for label, _ in horizons for column in _named(label)]
    return found.select(F.col("songid").alias("NBR"), *named, *[f"MAX_{label}_DAYCOUNT" for label, _ in horizons])


def song_trailing_stats(plays: DataFrame, report_date: str | dt.date, horizons=HORIZONS) -> DataFrame:
    """Per song id: plays, distinct users and distinct orders per horizon."""
    return song_horizon_stats(plays, report_date, horizons).drop(*[f"MAX_{label}_DAYCOUNT" for label, _ in horizons])


def song_peak_daily_plays(plays: DataFrame, report_date: str | dt.date, horizons=HORIZONS) -> DataFrame:
    """Per song id: the largest single-day play count within each horizon."""
    played = plays_in_horizon(plays, report_date, max(n for _, n in horizons)).filter(F.col("songid").isNotNull())
    daily = played.groupBy("songid", "day").agg(F.count(F.lit(1)).alias("n"))
    peaks = [F.max(F.when(_in_horizon(report_date, n), F.col("n"))).alias(f"MAX_{label}_DAYCOUNT") for label, n in horizons]
    return daily.groupBy(F.col("songid").alias("NBR")).agg(*peaks)


def song_stats(plays: DataFrame, report_date: str | dt.date) -> DataFrame:
    """``song_horizon_stats`` with the daily stats beside them: one row per name a song was logged under on day D.

    A song that was not played on D has one row, with NULL daily measures.
    """
    found = _measures(plays, report_date, [DAY, *HORIZONS], by_name=True)
    of_song = F.struct(*[c for label, _ in HORIZONS for c in _named(label)], *[f"MAX_{label}_DAYCOUNT" for label, _ in HORIZONS])
    each = found.groupBy(F.col("songid").alias("NBR")).agg(
        F.collect_list(F.when(F.col("daily"), F.struct(*_named("1")))).alias("names"),
        F.any_value(F.when(~F.col("daily"), of_song), True).alias("of_song"),
    )
    return each.select("NBR", F.explode_outer("names").alias("of_name"), "of_song").select("NBR", "of_name.*", "of_song.*")


# The 12 catalog columns a feature row starts with, as (feature name, dimension column).
FEATURE_CATALOG_COLUMNS = [
    ("NBR", "NBR"), ("name", "NAME"), ("source", "SOURCE"), ("album", "ALBUM"), ("prdct", "PRDCT"),
    ("lang", "LANG"), ("dur", "DUR"), ("singer1", "SINGER1"), ("singer1id", "SINGER1ID"),
    ("singer2", "SINGER2"), ("singer2id", "SINGER2ID"), ("post_time", "POST_TIME"),
]
FEATURE_MEASURES = [
    "RCT_1_SUPP_CNT", "RCT_1_OrderTimes", "RCT_1_UID_CNT", "RCT_1_ORDR_CNT",
    "RCT_7_SUPP_CNT", "RCT_7_OrderTimes", "RCT_7_UID_CNT", "RCT_7_ORDR_CNT",
    "RCT_30_SUPP_CNT", "RCT_30_OrderTimes", "RCT_30_UID_CNT", "RCT_30_ORDR_CNT",
    "MAX_7_DAYCOUNT", "MAX_30_DAYCOUNT",
]
FEATURE_COLUMNS = [name for name, _ in FEATURE_CATALOG_COLUMNS] + FEATURE_MEASURES


def join_song_stats(songs: DataFrame, *stats: DataFrame) -> DataFrame:
    """Attaches play aggregates to every catalog song (left joins on NBR).

    Unplayed songs keep NULL measures; stats of song ids absent from the
    catalog vanish; a song with k daily (id, name) groups appears k times.
    """
    joined = songs.select(*[F.col(src).alias(dst) for dst, src in FEATURE_CATALOG_COLUMNS])
    for measures in stats:
        joined = joined.join(measures.drop("songname"), "NBR", "left")
    return joined.select(*FEATURE_COLUMNS)


def song_features(songs: DataFrame, plays: DataFrame, report_date: str | dt.date, daily_by_name: bool = True) -> DataFrame:
    """The 26-column feature table for D over the song dimension ``songs``."""
    if not daily_by_name:
        return join_song_stats(songs, song_horizon_stats(plays, report_date, [DAY, *HORIZONS]))
    return join_song_stats(songs, song_stats(plays, report_date))


def song_reach_approx(plays: DataFrame, report_date: str | dt.date, n: int = 30, lg_config_k: int = 14) -> DataFrame:
    """Exact plays and sketched distinct listeners per song over D-n .. D.

    For catalogs whose exact distinct counts are too costly: an HLL sketch
    (DataSketches, ``2**lg_config_k`` buckets, about 0.8% standard error at
    14) is built map-side and merged, so a hot song costs one small sketch per
    task instead of a shuffle of its users. Below a few hundred listeners the
    sketch keeps exact coupons, so small counts come out exact.
    """
    played = plays_in_horizon(plays, report_date, n).filter(F.col("songid").isNotNull())
    return played.groupBy(F.col("songid").alias("NBR")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k)).cast("bigint").alias("listeners_approx"),
    )
