"""Popularity charts: score, cut to the top k, then dense-rank the kept rows.

Ties are broken deterministically: by the score rounded to 6 decimals
(descending), then by the chart key ascending with NULLs last. The cut is a
distributed top-k (each task keeps its k best rows), and the rank is computed
over at most k rows, so no step gathers the full feature table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.scores import popularity_score
from encore.operators.features import as_date, plays_in_horizon

SCORE_DECIMALS = 6


def rounded(score: str):
    return F.round(F.col(score), SCORE_DECIMALS)


def filter_recently_played(features: DataFrame, horizon: int) -> DataFrame:
    """Feature rows of songs with at least one play in the horizon."""
    return features.filter(F.col(f"RCT_{horizon}_OrderTimes").isNotNull())


def score_popularity(features: DataFrame) -> DataFrame:
    """score_7 = 10*B^2 over 7-day measures; score_30 = B over 30-day ones."""
    recent = filter_recently_played(features, 7)
    return recent.select(
        "NBR",
        "name",
        popularity_score(F.col("RCT_7_OrderTimes"), F.col("MAX_7_DAYCOUNT"), F.col("RCT_7_SUPP_CNT")).alias("score_7"),
        F.when(
            F.col("RCT_30_OrderTimes").isNotNull(),
            popularity_score(F.col("RCT_30_OrderTimes"), F.col("MAX_30_DAYCOUNT"), F.col("RCT_30_SUPP_CNT"), squared=False),
        ).alias("score_30"),
    )


def singer_rollup(features: DataFrame, horizon: int) -> DataFrame:
    """Per first-singer name: total plays, total support and best single-song peak."""
    return (
        filter_recently_played(features, horizon)
        .groupBy("singer1")
        .agg(
            F.sum(f"RCT_{horizon}_OrderTimes").cast("bigint").alias("plays"),
            F.sum(f"RCT_{horizon}_SUPP_CNT").cast("bigint").alias("support"),
            F.max(f"MAX_{horizon}_DAYCOUNT").cast("bigint").alias("peak"),
        )
    )


def top_k_by_score(df: DataFrame, k: int, score: str, keys: list[str]) -> DataFrame:
    """The k highest rows by rounded score, ties broken by ``keys`` ascending, NULLs last."""
    order = [rounded(score).desc()] + [F.col(key).asc_nulls_last() for key in keys]
    return df.orderBy(*order).limit(k)


def dense_rank_chart(top: DataFrame, score: str) -> DataFrame:
    """Dense rank of the rounded score, descending, over the already-cut rows."""
    return top.withColumn("rank", F.dense_rank().over(Window.orderBy(rounded(score).desc())).cast("int"))


def chart_date(report_date) -> str:
    return as_date(report_date).strftime("%Y%m%d")


def song_chart(features: DataFrame, report_date, horizon: int, k: int, squared: bool) -> DataFrame:
    """Top k songs of a horizon by popularity (10*B^2 when ``squared``, else B)."""
    scored = filter_recently_played(features, horizon).select(
        F.col("NBR").alias("nbr"),
        "name",
        popularity_score(
            F.col(f"RCT_{horizon}_OrderTimes"), F.col(f"MAX_{horizon}_DAYCOUNT"), F.col(f"RCT_{horizon}_SUPP_CNT"), squared
        ).alias("index"),
        "singer1",
        "singer2",
    )
    ranked = dense_rank_chart(top_k_by_score(scored, k, "index", ["nbr", "name", "singer1", "singer2"]), "index")
    return ranked.select(
        F.lit(chart_date(report_date)).alias("dates"), "nbr", "name", "index", "singer1", "singer2", "rank"
    )


def singer_chart(features: DataFrame, report_date, filter_horizon: int, measure_horizon: int, k: int, squared: bool = True) -> DataFrame:
    """Top k first singers: songs played in ``filter_horizon``, scored on ``measure_horizon`` sums."""
    h = measure_horizon
    grouped = (
        filter_recently_played(features, filter_horizon)
        .groupBy("singer1")
        .agg(
            F.sum(f"RCT_{h}_OrderTimes").alias("plays"),
            F.max(f"MAX_{h}_DAYCOUNT").alias("peak"),
            F.sum(f"RCT_{h}_SUPP_CNT").alias("support"),
        )
        .select("singer1", popularity_score(F.col("plays"), F.col("peak"), F.col("support"), squared).alias("index"))
    )
    ranked = dense_rank_chart(top_k_by_score(grouped, k, "index", ["singer1"]), "index")
    return ranked.select(F.lit(chart_date(report_date)).alias("dates"), "singer1", "index", "rank")


def song_chart_7d(features: DataFrame, report_date, k: int = 30) -> DataFrame:
    return song_chart(features, report_date, 7, k, squared=True)


def song_chart_30d(features: DataFrame, report_date, k: int = 50) -> DataFrame:
    return song_chart(features, report_date, 30, k, squared=False)


def singer_chart_7d(features: DataFrame, report_date, k: int = 30) -> DataFrame:
    return singer_chart(features, report_date, 7, 7, k)


def singer_chart_30d(features: DataFrame, report_date, k: int = 50) -> DataFrame:
    """30-day measures over singers whose songs were played in the 7-day horizon."""
    return singer_chart(features, report_date, 7, 30, k)


def song_chart_moves(chart: DataFrame, previous: DataFrame) -> DataFrame:
    """How songs moved between two charts of ``song_chart``: new, up, down, same or out.

    A song listed several times in a chart counts with its best rank. The name
    is that of a row in the later chart, else in the earlier one.
    """

    def best(rows: DataFrame, rank: str, name: str) -> DataFrame:
        return rows.groupBy("nbr").agg(F.min("rank").alias(rank), F.min("name").alias(name))

    both = best(chart, "rank", "name").join(best(previous, "previous_rank", "previous_name"), "nbr", "full")
    rank, before = F.col("rank"), F.col("previous_rank")
    move = F.when(before.isNull(), "new").when(rank.isNull(), "out").when(rank < before, "up").when(rank > before, "down").otherwise("same")
    return both.select("nbr", F.coalesce("name", "previous_name").alias("name"), "rank", "previous_rank", move.alias("move"))


def province_song_chart(plays: DataFrame, provinces: DataFrame, report_date, days: int = 7, k: int = 10) -> DataFrame:
    """Top ``k`` songs of the last ``days`` days per province, by plays, then song id.

    ``provinces(mid, province)`` has one row per machine. Plays on a machine
    without one form the chart of province NULL. A song carries the name logged
    most often for it there (ties: the smallest).
    """
    played = plays_in_horizon(plays, report_date, days).filter(F.col("songid").isNotNull())
    # Reduced to what one machine, user and name add, so a busy machine or hot song is small before the joins.
    alike = played.groupBy("mid", "songid", "songname", "uid").agg(F.count(F.lit(1)).alias("plays"))
    alike = alike.join(provinces, "mid", "left")
    by_user = alike.groupBy("province", "songid", "uid").agg(F.sum("plays").alias("plays"))
    songs = by_user.groupBy("province", "songid").agg(F.sum("plays").alias("plays"), F.count("uid").alias("users"))
    order = Window.partitionBy("province").orderBy(F.col("plays").desc(), "songid")
    top = songs.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    names = alike.filter(F.col("songname").isNotNull()).groupBy("province", "songid", "songname").agg(F.sum("plays").alias("n"))
    names = names.groupBy("province", "songid").agg(F.min(F.struct(-F.col("n"), "songname"))["songname"].alias("songname"))
    named = top.alias("t").join(
        names.alias("n"), F.col("t.province").eqNullSafe(F.col("n.province")) & (F.col("t.songid") == F.col("n.songid")), "left"
    )
    return named.select("t.province", "t.rank", "t.songid", "n.songname", "t.plays", "t.users")
