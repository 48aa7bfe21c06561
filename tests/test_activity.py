"""Activity, forecasts, catalog history and broken links on small hand-worked rows."""

import datetime as dt
import json

from encore.operators import activity, links
from encore.operators.changes import latest_catalog_with_deletes, song_versions
from encore.operators.statements import licensor_play_statement
from encore.plans.links import write_broken_links

PLAYS = "mid long, uid long, songid string, datetimes string"


def at(text):
    return dt.datetime.fromisoformat(text)


def test_users_stay_active_for_the_length_of_a_span(spark):
    plays = spark.createDataFrame(
        [(1, 1, "a", "2024-03-01 10:00:00"), (1, 1, "a", "2024-03-01 10:00:00"), (1, 1, "a", "2024-03-09 00:00:00"),
         (1, None, "a", "2024-03-02 10:00:00"), (1, 3, "a", "soon"), (1, 3, "a", None)], PLAYS)
    logins = spark.createDataFrame([(2, "2024-03-08 23:59:59"), (2, "2024-04-01 00:00:00"), (2, "")], "uid long, login_tm string")
    got = {str(r.day): (r.active_1, r.active_7, r.active_30) for r in activity.active_users_by_day(plays, logins).collect()}
    assert got == {"2024-03-01": (1, 1, 1), "2024-03-08": (1, 2, 2), "2024-03-09": (1, 2, 2), "2024-04-01": (1, 1, 2)}
    assert activity.active_users_by_day(plays.limit(0), logins.limit(0)).collect() == []


def test_periods_continue_over_midnight_and_end_after_the_gap(spark):
    times = ["2024-03-01 23:10:00", "2024-03-01 23:40:00", "2024-03-02 00:10:00", "2024-03-02 00:10:00", "2024-03-02 00:40:01", "2024-03-05 08:00:00"]
    rows = [(7, i % 2, None if i == 0 else "s", t) for i, t in enumerate(times)] + [(None, 1, "s", times[0]), (7, 1, "s", "")]
    got = activity.kiosk_busy_periods(spark.createDataFrame(rows, PLAYS)).orderBy("started").collect()
    assert [tuple(r) for r in got] == [
        (7, at(times[0]), at(times[3]), 4, 2, 1),
        (7, at(times[4]), at(times[4]), 1, 1, 1),
        (7, at(times[5]), at(times[5]), 1, 1, 1),
    ]


def test_forecast_uses_only_the_past_and_beats_repeating_last_week(spark, sf001):
    plays = spark.read.parquet(f"{sf001}/plays.parquet")
    day = "2024-04-23"
    got = {(r.mid, str(r.day)): r.forecast for r in activity.kiosk_play_forecast(plays, day).collect()}
    until = activity.kiosk_play_forecast(plays.filter("datetimes < '2024-04-24'"), day).collect()
    assert got == {(r.mid, str(r.day)): r.forecast for r in until}
    assert len(got) == 7 * plays.filter("mid is not null and datetimes between '2024' and '2024-04-24'").select("mid").distinct().count()
    counts = {(r.mid, r.day): r["count"] for r in plays.selectExpr("mid", "left(datetimes, 10) day").groupBy("mid", "day").count().collect()}
    before = {k: str(dt.date.fromisoformat(k[1]) - dt.timedelta(days=7)) for k in got}
    ours = sum(abs(f - counts.get(k, 0)) for k, f in got.items())
    naive = sum(abs(counts.get((k[0], before[k]), 0) - counts.get(k, 0)) for k in got)
    assert min(got.values()) >= 0 and ours <= 0.85 * naive, (ours, naive)


def change(offset, op, ms, company=None, key="a", song="a"):
    image = {"source_id": song, "authorized_company": company}
    body = {"before": image if op == "d" else None, "after": None if op == "d" else image, "source": {"ts_ms": ms}, "op": op}
    return offset, key, json.dumps(body)


def millis(text):
    return int(at(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def feed(spark):
    march, april, may = map(millis, ("2024-03-10 00:00:00", "2024-04-10 00:00:00", "2024-04-20 00:00:00"))
    rows = [
        change(1, "r", march, '{"name": "One"}'), change(2, "u", april, '{"name": "Two"}', key=None), (3, "a", "null"), (4, "a", None),
        change(5, "d", may), change(6, "c", None, "junk"), change(7, "c", march, "{}", "b", "b"),
    ]
    return spark.createDataFrame(rows, "msg_offset long, msg_key string, value string")


def test_versions_end_with_the_next_message_of_their_song(spark):
    changes = feed(spark)
    got = song_versions(changes).orderBy("msg_offset").collect()
    assert [(r.source_id, r.version, r.msg_offset, r.valid_from, r.valid_to, r.ended) for r in got] == [
        ("a", 1, 1, at("2024-03-10"), at("2024-04-10"), True),
        ("a", 2, 2, at("2024-04-10"), at("2024-04-20"), True),
        ("a", 3, 6, None, None, False),
        ("b", 1, 7, at("2024-03-10"), None, False),
    ]
    current = latest_catalog_with_deletes(changes).filter("op <> 'd'").collect()
    assert {(r.source_id, r.last_offset) for r in current} == {(r.source_id, r.msg_offset) for r in got if not r.ended}


def test_plays_count_for_the_licence_of_their_time(spark):
    rows = [
        (1, 1, "a", "2024-03-09 23:59:59"), (1, 1, "a", "2024-03-10 00:00:00"), (1, 1, "a", "2024-03-10 00:00:00"),
        (1, 2, "a", "2024-04-09 23:59:59"), (1, 2, "a", "2024-04-10 00:00:00"), (1, 2, "a", "2024-04-20 00:00:00"),
        (1, 2, None, "2024-04-20 00:00:00"), (1, 2, "b", "2024-04-20 00:00:00"), (1, 2, "b", "2024-13-20 00:00:00"),
    ]
    got = licensor_play_statement(spark.createDataFrame(rows, PLAYS), song_versions(feed(spark))).collect()
    assert {tuple(r) for r in got} == {
        ("2024-03", None, 1, 1, 1), ("2024-03", "One", 1, 1, 0), ("2024-04", "One", 1, 1, 0), ("2024-04", "Two", 1, 1, 0),
        ("2024-04", None, 3, 2, 2),
    }
    assert licensor_play_statement(spark.createDataFrame([], PLAYS), song_versions(feed(spark))).collect() == []


def test_broken_ids_are_counted_and_listed(spark, sf0001, tmp_path):
    inputs = {t: spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0) for t in links.LINK_TABLES}
    empty = write_broken_links(inputs, str(tmp_path / "none")).collect()
    assert len(empty) == len(links.LINKS) and all(tuple(r)[1:] == (0, 0, 0, 0) for r in empty)
    inputs["plays"] = spark.createDataFrame([(1, 5, s, "") for s in ("x", "x", "X", "", None, "y")], PLAYS)
    inputs["song_docs"] = spark.createDataFrame([("y",), ("y",), (None,)], "source_id string")
    inputs["mac_admin"] = spark.createDataFrame([(1, 10, 10, None)], "mid long, scene_prvc_id long, scene_cty_id long, scene_area_id long")
    inputs["geo_names"] = spark.createDataFrame([(10, "city", "A")], "geo_id long, level string, geo_name string")
    got = {r.link: tuple(r)[1:] for r in write_broken_links(inputs, str(tmp_path / "some")).collect()}
    assert got["plays.songid"] == (6, 2, 3, 2) and got["plays.mid"] == (6, 0, 0, 0) and got["plays.uid"] == (6, 0, 6, 1)
    assert got["mac_admin.scene_prvc_id"] == (1, 0, 1, 1) and got["mac_admin.scene_cty_id"] == (1, 0, 0, 0)
    assert got["mac_admin.scene_area_id"] == (1, 1, 0, 0)
    listed = {tuple(r) for r in spark.read.parquet(str(tmp_path / "some" / "broken_ids")).collect()}
    assert listed == {("plays.songid", "x", 2), ("plays.songid", "X", 1), ("plays.uid", "5", 6), ("mac_admin.scene_prvc_id", "10", 1)}
