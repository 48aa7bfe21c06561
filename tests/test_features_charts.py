"""Features and charts on a hand-built week of plays (report date 2022-04-01)."""

import pytest
from pyspark.sql import functions as F

from encore.operators import charts, features
from encore.operators.songs import song_dimension
from encore.sources.schemas import PLAY_EVENT, SONG_DOC

D = "2022-04-01"


def doc(spark_row_id, song, singer):
    values = {f.name: None for f in SONG_DOC.fields}
    values.update(doc_id=spark_row_id, source_id=song, name=f"name {song}", singer_info=f'[{{"name":"{singer}","id":1}}]')
    return tuple(values[f.name] for f in SONG_DOC.fields)


def play(i, song, day, uid, order):
    return (f"mu_{i}", song, 1, 0, uid, 0, 0, 0, 0, f"name {song}", 0, order, f"{day} 12:00:00")


@pytest.fixture(scope="module")
def example(spark):
    docs = spark.createDataFrame(
        [doc("d1", "s1", "A"), doc("d2", "s2", "A"), doc("d3", "s3", "B"), doc("d4", "s4", "C")], SONG_DOC
    )
    rows = [
        ("s1", "2022-04-02", 5, "o7"),
        ("s1", "2022-04-01", 1, "o1"),
        ("s1", "2022-04-01", 1, "o1"),
        ("s1", "2022-04-01", 2, "o2"),
        ("s1", "2022-03-25", 3, "o3"),
        ("s1", "2022-03-24", 1, "o4"),
        ("s1", "2022-03-02", 4, "o5"),
        ("s1", "2022-03-01", 5, "o6"),
        ("s2", "2022-04-01", 1, "o8"),
        ("s3", "2022-03-10", 2, "o9"),
        (None, "2022-04-01", 9, "o10"),
        ("s1", None, 9, "o11"),
        ("s1", "junk", 9, "o12"),
    ]
    plays = spark.createDataFrame([play(i, *r) for i, r in enumerate(rows)], PLAY_EVENT)
    feats = features.song_features(song_dimension(docs), plays, D).cache()
    return feats


def test_measures(example):
    got = {
        r["NBR"]: tuple(r[c] for c in [
            "RCT_1_OrderTimes", "RCT_1_UID_CNT", "RCT_1_ORDR_CNT", "RCT_7_OrderTimes", "RCT_7_UID_CNT", "RCT_7_ORDR_CNT",
            "RCT_30_OrderTimes", "RCT_30_UID_CNT", "RCT_30_ORDR_CNT", "MAX_7_DAYCOUNT", "MAX_30_DAYCOUNT",
        ])
        for r in example.collect()
    }
    assert got["s1"] == (3, 2, 2, 4, 3, 3, 6, 4, 5, 3, 3)
    assert got["s2"] == (1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1)
    assert got["s3"] == (None, None, None, None, None, None, 1, 1, 1, None, 1)
    assert got["s4"] == (None,) * 11
    supp = {r["NBR"]: (r["RCT_1_SUPP_CNT"], r["RCT_7_SUPP_CNT"], r["RCT_30_SUPP_CNT"]) for r in example.collect()}
    assert supp["s3"] == (None, None, 0) and supp["s1"] == (0, 0, 0)


def chart_rows(df, key):
    return [(r[key], round(r["index"], 6), r["rank"]) for r in df.orderBy("rank", key).collect()]


def test_charts(example):
    assert chart_rows(charts.song_chart_7d(example, D), "nbr") == [("s1", 4.072273, 1), ("s2", 0.742407, 2)]
    assert chart_rows(charts.song_chart_30d(example, D), "nbr") == [
        ("s1", 0.722339, 1), ("s2", 0.272471, 2), ("s3", 0.272471, 2)
    ]
    assert chart_rows(charts.singer_chart_7d(example, D), "singer1") == [("A", 4.651204, 1)]
    assert chart_rows(charts.singer_chart_30d(example, D), "singer1") == [("A", 5.771278, 1)]
    assert charts.song_chart_7d(example, D).first()["dates"] == "20220401"


def test_top_k_cuts_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), (None, 1.0), ("c", 0.5)], "k string, s double")
    top = charts.top_k_by_score(df, 2, "s", ["k"])
    assert [r["k"] for r in top.collect()] == ["a", "b"]
    ranked = charts.dense_rank_chart(charts.top_k_by_score(df, 4, "s", ["k"]), "s")
    assert [(r["k"], r["rank"]) for r in ranked.collect()] == [("a", 1), ("b", 1), (None, 1), ("c", 2)]


def test_horizon_laws(spark, sf001):
    from encore.sources.tables import read_table

    plays = read_table(spark, sf001, "plays")
    stats = features.song_horizon_stats(plays, "2024-04-30")
    bad = stats.filter(
        (F.col("RCT_7_OrderTimes") > F.col("RCT_30_OrderTimes"))
        | (F.col("MAX_30_DAYCOUNT") > F.col("RCT_30_OrderTimes"))
        | (F.col("MAX_7_DAYCOUNT") > F.col("RCT_7_OrderTimes"))
        | (F.col("RCT_7_UID_CNT") > F.col("RCT_30_UID_CNT"))
    )
    assert bad.count() == 0


def test_reach_sketch_accuracy(spark, sf001):
    from encore.sources.tables import read_table

    plays = read_table(spark, sf001, "plays")
    approx = features.song_reach_approx(plays, "2024-04-30")
    exact = features.plays_in_horizon(plays, "2024-04-30", 30).filter(F.col("songid").isNotNull()).groupBy(
        F.col("songid").alias("NBR")
    ).agg(F.count_distinct("uid").alias("exact"))
    rows = approx.join(exact, "NBR").collect()
    assert rows
    for r in rows:
        if r["exact"] < 100:
            assert r["listeners_approx"] == r["exact"]
        assert abs(r["listeners_approx"] - r["exact"]) <= 0.1 * max(r["exact"], 1)


def test_daily_stats_by_id_equal_direct_counts(spark, sf001):
    from encore.sources.tables import read_table

    plays = read_table(spark, sf001, "plays")
    got = features.song_daily_stats(plays, "2024-04-30", by_name=False)
    direct = features.plays_in_horizon(plays, "2024-04-30", 0).filter("songid is not null").groupBy("songid").agg(
        F.lit(0), F.count("*"), F.count_distinct("uid"), F.count_distinct("order_id")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect())) != []
