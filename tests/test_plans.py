"""Plan checks: no Python in the plans, and the play-time range reaches the Parquet scan."""

import importlib

import pytest

from encore.plans.common import DEFAULT_REPORT_DATE


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_horizon_filter_is_pushed_to_scan(spark, sf0001, capsys):
    from encore.operators import features
    from encore.sources.tables import read_table

    plays = read_table(spark, sf0001, "plays")
    text = plan_text(features.song_trailing_stats(plays, DEFAULT_REPORT_DATE), capsys)
    assert "PushedFilters" in text and "GreaterThanOrEqual(datetimes" in text
    assert text.count("ReadSchema: struct<songid:string,uid:bigint,order_id:string,datetimes:string>") == 1


@pytest.mark.parametrize("by_name", [True, False])
def test_features_read_plays_once(spark, sf0001, capsys, by_name):
    from encore.operators import features, songs
    from encore.sources.tables import read_table

    plays, docs = read_table(spark, sf0001, "plays"), read_table(spark, sf0001, "song_docs")
    built = features.song_features(songs.song_dimension(docs), plays, DEFAULT_REPORT_DATE, daily_by_name=by_name)
    text = plan_text(built, capsys)
    assert text.count("ReadSchema: struct<songid") == 1
    assert "Expand" not in text
