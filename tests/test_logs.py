"""Client-log parsing, rejects and dense event ids."""

from collections import Counter

from pyspark.sql import functions as F

from encore.operators import logs
from encore.operators.ordering import dense_sequence, running_max_before

T = "MINIK_CLIENT_SONG_PLAY_OPERATE_REQ"
GOOD = '{"songid":"s1","mid":"7","optrate_type":1,"uid":42,"consume_type":0,"play_time":30,"dur_time":200,"session_id":5,"songname":"Rain","pkg_id":1,"order_id":"o1"}'


def test_parse_and_reject(spark):
    # Made-up log lines for the test, including broken ones.
    lines = [
        ("logs/20220401/a.log", 1, f"1648771200000&h&{T}&{GOOD}"),
        ("logs/20220401/a.log", 2, f"1648771200000&h&OTHER&{GOOD}"),
        ("logs/20220401/a.log", 3, f"1648771200000&h&{T}"),
        ("logs/20220401/a.log", 4, f"1648771200000&h&{T}&{{\"songid\":\"s1\""),
        ("logs/20220401/a.log", 5, f"1648771200000&h&{T}&" + GOOD.replace('"mid":"7",', "")),
        ("logs/20220401/a.log", 6, f"1648771200000&h&{T}&" + GOOD.replace("Rain", "R&B")),
        ("logs/20220401/a.log", 7, ""),
        ("logs/20220401/a.log", 8, f"1648771200000&h&{T}&{GOOD}&extra"),
    ]
    df = spark.createDataFrame(lines, "log_file string, line_no bigint, line string")
    parsed = logs.parse_play_payloads(logs.filter_log_by_type(df))
    reasons = {r["line_no"]: (r["status"], r["reason"]) for r in parsed.collect()}
    assert reasons == {
        1: ("ok", None),
        3: ("rejected", "no_payload"),
        4: ("rejected", "bad_json"),
        5: ("rejected", "bad_number:mid"),
        6: ("rejected", "bad_json"),
        8: ("ok", None),
    }
    events = logs.play_events(parsed, "20220401").orderBy("id").collect()
    assert [(e["id"], e["mid"], e["uid"], e["datetimes"]) for e in events] == [
        ("mu_20220401_1", 7, 42, "2022-04-01 00:00:00"),
        ("mu_20220401_2", 7, 42, "2022-04-01 00:00:00"),
    ]


def test_dense_sequence_matches_brute_force(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("file"), ((F.col("id") * 7919) % 5003).alias("line")
    ).repartition(13)
    numbered = dense_sequence(df, ["file", "line"], "n", bucket_rows=64)
    got = [(r["file"], r["line"], r["n"]) for r in numbered.collect()]
    expected = sorted((r["file"], r["line"]) for r in df.collect())
    assert sorted(got, key=lambda t: t[2]) == [(f, l, i + 1) for i, (f, l) in enumerate(expected)]


def test_dense_sequence_leaves_out_rows_without_a_place(spark):
    rows = [("a", 1), ("a", 1), (None, 2), ("a", None), (None, None), ("", 3)]
    df = spark.createDataFrame(rows, "file string, line bigint")
    numbered = dense_sequence(df, ["file", "line"], "n", bucket_rows=2)
    assert sorted(map(tuple, numbered.collect()), key=lambda r: r[2]) == [("", 3, 3), ("a", 1, 5), ("a", 1, 6)]
    # The same rows stay where the numbers are not used.
    assert Counter(r.file for r in numbered.select("file").collect()) == {"a": 2, "": 1}
    assert dense_sequence(df.limit(0), ["file", "line"], "n").count() == 0


def test_running_max_matches_brute_force(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("pos"), ((F.col("id") * 7919) % 1009).alias("v")).repartition(5)
    got = {r["pos"]: r["m"] for r in running_max_before(df, ["pos"], "v", "m", bucket_rows=50).collect()}
    values = [r["v"] for r in df.orderBy("pos").collect()]
    best = None
    for pos, v in enumerate(values):
        assert got[pos] == best
        best = v if best is None else max(best, v)


def test_text_lines_are_numbered_per_file(spark, tmp_path):
    from encore.sources.text import scan_text_lines

    for name in ["a", "b"]:
        (tmp_path / f"{name}.log").write_text("\n".join(f"{name}{i}" for i in range(1, 301)) + "\n")
    rows = scan_text_lines(spark, str(tmp_path)).collect()
    assert len(rows) == 600
    for r in rows:
        assert r["line"][1:] == str(r["line_no"])


def test_text_lines_are_read_once_where_their_numbers_are_not_used(spark, tmp_path):
    from encore.sources.text import scan_text_lines

    (tmp_path / "a.log").write_text("x\n\nx\n")
    lines = scan_text_lines(spark, str(tmp_path)).groupBy("log_file", "line").count()
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 1 and "Join" not in plan, plan
    assert sorted((r["line"], r["count"]) for r in lines.collect()) == [("", 1), ("x", 2)]


def test_backfill_accounts_for_every_line(spark, tmp_path):
    from encore.operators.logs import PLAY_MESSAGE_TYPE
    from encore.plans.logs import play_log_backfill

    payload = '{"mid":1,"uid":1,"optrate_type":1,"consume_type":1,"play_time":1,"dur_time":1,"session_id":1,"pkg_id":1}'
    play = f"1714435200000&h&{PLAY_MESSAGE_TYPE}&{payload}"
    # Log lines made up for this test.
    files = {
        "20240429/k1.log": [play, "", play, "1&h&HEARTBEAT&{}"],
        "20240430/k1.log": [play, play + " junk"],
        "20240430/k2.log": [f"1&h&{PLAY_MESSAGE_TYPE}", play, "\tx"],
        "20240428/k1.log": ["no play here"],
    }

    def write():
        for name, lines in files.items():
            path = tmp_path / "logs" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(line + "\n" for line in lines))

    def stored(table):
        return Counter(r.day for r in spark.read.schema("id string, day string").parquet(str(tmp_path / "out" / table)).collect())

    write()
    expected = [("20240428", 1, 1, 0, 0, 1), ("20240429", 1, 4, 2, 0, 2), ("20240430", 2, 5, 2, 2, 1)]
    for _ in range(2):
        counts = play_log_backfill(spark, str(tmp_path / "logs/*"), str(tmp_path / "out"))
        assert sorted(map(tuple, counts.collect())) == expected
        assert stored("play_index") == {"20240429": 2, "20240430": 2} and stored("play_log_rejects") == {"20240430": 2}
    files["20240429/k1.log"] = ["no play any more"]
    write()
    play_log_backfill(spark, str(tmp_path / "logs/*"), str(tmp_path / "out"))
    assert stored("play_index") == {"20240430": 2}


def test_backfill_takes_the_days_from_the_counted_files(spark, tmp_path, monkeypatch):
    from encore.plans import logs as jobs

    # Log files made up for this test: one empty, one with a blank line only, one outside a day's folder.
    for name, text in {"20240429/a.log": "", "20240430/a.log": "\n", "other/a.log": "no play\n"}.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_text(text)
    read, days_of = [], jobs.days_of

    def noted(files):
        read.extend(files.inputFiles())
        return days_of(files)

    monkeypatch.setattr(jobs, "days_of", noted)
    counts = jobs.play_log_backfill(spark, str(tmp_path / "logs/*"), str(tmp_path / "out"))
    assert list(map(tuple, counts.collect())) == [("20240430", 1, 1, 0, 0, 1)]
    assert read and not [f for f in read if f.endswith(".log")]
