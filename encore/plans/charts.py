"""Nightly song jobs: song dimension, song features and the four charts.

``daily_chart_refresh`` is the production chain. It writes each table once and
reads it back, so the feature table is computed once for all four charts and
every chart starts from materialised input. Dated tables are partitioned by
date and overwritten per partition, so a rerun for the same date replaces its
rows and leaves other dates alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import charts, features, songs
from encore.operators.companions import songs_for_users, songs_sung_together
from encore.operators.machines import machine_provinces
from encore.plans.common import DEFAULT_REPORT_DATE, output_root, sub, tables
from encore.sinks.tables import ServingTarget, overwrite_table, publish_serving_table, replace_partition

CHARTS = {
    "song_7": charts.song_chart_7d,
    "singer_7": charts.singer_chart_7d,
    "song_30": charts.song_chart_30d,
    "singer_30": charts.singer_chart_30d,
}


def write_song_dimension(docs: DataFrame, out_root: str, clean_licensor: bool = False) -> DataFrame:
    """Builds the song dimension and replaces its table whole."""
    return overwrite_table(songs.song_dimension(docs, clean_licensor), sub(out_root, "song_dimension"))


def write_song_features(
    songs_dim: DataFrame, plays: DataFrame, report_date, out_root: str, daily_by_name: bool = True
) -> DataFrame:
    """Builds the features of ``report_date`` and replaces that date's partition."""
    dt_value = charts.chart_date(report_date)
    table = "song_features" if daily_by_name else "song_features_by_id"
    built = features.song_features(songs_dim, plays, report_date, daily_by_name).withColumn("dt", F.lit(dt_value))
    written = replace_partition(built, sub(out_root, table), "dt", dt_value)
    return written.filter(F.col("dt") == dt_value).drop("dt")


def write_chart(chart: DataFrame, name: str, report_date, out_root: str, serving: ServingTarget | None) -> DataFrame:
    """Writes a chart to its dated table and replaces its serving table."""
    written = replace_partition(chart, sub(out_root, f"chart_{name}"), "dates", charts.chart_date(report_date))
    todays = written.filter(F.col("dates") == charts.chart_date(report_date)).select(*chart.columns)
    target = serving or ServingTarget("path", sub(out_root, f"serving_chart_{name}"))
    return publish_serving_table(todays, target, bounded=True)


def daily_chart_refresh(
    plays: DataFrame,
    docs: DataFrame,
    report_date,
    out_root: str,
    serving: dict[str, ServingTarget] | None = None,
) -> DataFrame:
    """Song dimension, features for D and the four charts, as one consistent set.

    Returns the four charts stacked and tagged with ``chart``; singer charts
    carry NULL nbr, name and singer2.
    """
    dim = write_song_dimension(docs, out_root)
    feats = write_song_features(dim, plays, report_date, out_root)
    parts = []
    for name, build in CHARTS.items():
        chart = write_chart(build(feats, report_date), name, report_date, out_root, (serving or {}).get(name))
        parts.append(
            chart.select(
                F.lit(name).alias("chart"),
                "dates",
                (F.col("nbr") if "nbr" in chart.columns else F.lit(None).cast("string")).alias("nbr"),
                (F.col("name") if "name" in chart.columns else F.lit(None).cast("string")).alias("name"),
                "singer1",
                (F.col("singer2") if "singer2" in chart.columns else F.lit(None).cast("string")).alias("singer2"),
                "index",
                "rank",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- entry points


def _features(spark: SparkSession, data_dir: str, job: str, report_date=DEFAULT_REPORT_DATE, by_name=True):
    plays, docs = tables(spark, data_dir, "plays", "song_docs")
    root = output_root(spark, job)
    dim = write_song_dimension(docs, root)
    return write_song_features(dim, plays, report_date, root, by_name), root


def run_song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    (docs,) = tables(spark, data_dir, "song_docs")
    return write_song_dimension(docs, output_root(spark, "song_dimension"))


def run_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "song_features")[0]


def run_song_features_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "song_features_by_id", by_name=False)[0]


def run_join_song_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = _features(spark, data_dir, "join_song_stats")
    return feats.select("NBR", "RCT_1_OrderTimes", "RCT_7_OrderTimes", "RCT_30_OrderTimes", "MAX_7_DAYCOUNT", "MAX_30_DAYCOUNT")


def _chart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    feats, root = _features(spark, data_dir, f"chart_{name}")
    return write_chart(CHARTS[name](feats, DEFAULT_REPORT_DATE), name, DEFAULT_REPORT_DATE, root, None)


def run_song_chart_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "song_7")


def run_song_chart_moves(spark: SparkSession, data_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The 7-day song chart against that of the week before, both over today's catalog."""
    plays, docs = tables(spark, data_dir, "plays", "song_docs")
    root = output_root(spark, "song_chart_moves")
    dim = write_song_dimension(docs, root)
    week_before = (features.as_date(report_date) - dt.timedelta(days=7)).isoformat()
    now, before = (
        write_chart(charts.song_chart_7d(write_song_features(dim, plays, day, root), day), "song_7", day, root, ServingTarget("path", sub(root, day)))
        for day in (report_date, week_before)
    )
    return charts.song_chart_moves(now, before)


def run_province_song_chart(spark: SparkSession, data_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    plays, loc, admin, geo = tables(spark, data_dir, "plays", "mac_locations", "mac_admin", "geo_names")
    return charts.province_song_chart(plays, machine_provinces(loc, admin, geo), report_date)


def run_songs_sung_together(spark: SparkSession, data_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return songs_sung_together(plays, report_date)


def run_songs_for_users(spark: SparkSession, data_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return songs_for_users(plays, report_date)


def run_singer_chart_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "singer_7")


def run_song_chart_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "song_30")


def run_singer_chart_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "singer_30")


def run_daily_chart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, docs = tables(spark, data_dir, "plays", "song_docs")
    return daily_chart_refresh(plays, docs, DEFAULT_REPORT_DATE, output_root(spark, "daily_chart_refresh"))


def run_filter_recently_played(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    feats, _ = _features(spark, data_dir, "filter_recently_played")
    return charts.filter_recently_played(feats, horizon).select(
        "NBR", "name", "singer1", F.col(f"RCT_{horizon}_OrderTimes").alias("plays")
    )


def run_score_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = _features(spark, data_dir, "score_popularity")
    return charts.score_popularity(feats)


def run_singer_rollup(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    feats, _ = _features(spark, data_dir, "singer_rollup")
    return charts.singer_rollup(feats, horizon)


def run_top_k_by_score(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    feats, _ = _features(spark, data_dir, "top_k_by_score")
    scored = charts.score_popularity(feats).select("NBR", "name", "score_7")
    return charts.top_k_by_score(scored, k, "score_7", ["NBR", "name"])


def run_dense_rank_chart(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    top = run_top_k_by_score(spark, data_dir, k)
    return charts.dense_rank_chart(top, "score_7").select("NBR", "score_7", "rank")


def run_filter_trailing_days(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return features.filter_trailing_days(plays, DEFAULT_REPORT_DATE, n).select("id", "songid", "uid", "order_id", "datetimes")


def run_song_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return features.song_daily_stats(plays, DEFAULT_REPORT_DATE)


def run_song_trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return features.song_trailing_stats(plays, DEFAULT_REPORT_DATE)


def run_song_peak_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return features.song_peak_daily_plays(plays, DEFAULT_REPORT_DATE)


def run_song_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    (plays,) = tables(spark, data_dir, "plays")
    return features.song_reach_approx(plays, DEFAULT_REPORT_DATE)
